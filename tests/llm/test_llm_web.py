"""Web operators on small pages made up for the tests, and the pipeline on the smallest tables."""

import gzip
import uuid

import corpus_pipeline
from pyspark.sql import functions as F

from souq.llm import url_filter, warc

PAGES = "page_id long, url string, html string, record string"


def test_archives_hold_every_page(spark, tmp_path):
    htmls = ["<p>same</p>", None, "<p>é</p>", "<p>same</p>", "", "x" * 300_000, "a\r\n\r\nb", "<p>same</p>"]
    rows = [(i, f"http://h/{i}\n", html, "x") for i, html in enumerate(htmls)]
    pages = spark.createDataFrame([*rows, rows[2], (None, None, "<p>é</p>", None)], PAGES)
    got = warc.archive_pages(pages, f"file://{tmp_path}/{uuid.uuid4().hex}").collect()
    assert len(got) == 10
    for r in got:
        payload = (htmls[r.page_id] or "" if r.page_id is not None else "<p>é</p>").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
    first = {0: None, 3: 0, 7: 0, 1: None, 4: 1, 5: None, 6: None}
    assert {r.page_id: r.refers_to for r in got if r.page_id in first} == first
    assert sorted((r.page_id or -1, r.record_type) for r in got if r.page_id in (2, None)) == [(-1, "revisit"), (2, "response"), (2, "revisit")]
    # Every record is a gzip member of its own at its offset.
    big = next(r for r in got if r.page_id == 5)
    with open(big.archive.removeprefix("file://"), "rb") as file:
        file.seek(big.offset)
        assert gzip.decompress(file.read(big.length)).rstrip().endswith(b"x" * 300_000)
    assert warc.archive_pages(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_url_rules_and_links(spark):
    rule = url_filter.Rule
    rules = [rule("allow", "com"), rule("block", "bad.org"), rule("block", "a.com", "/x/"), rule("allow", "www.a.com", "/x/")]
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/p">' for h in hosts)
    rows = [
        (1, "http://WWW.A.com/x/1?q#f", link("friend.net"), None),
        (2, "http://m.a.com/x/1", "", None),
        (3, "http://spam.net/1", link("bad.org", "more.bad.org"), None),
        (4, "http://friend.net", None, None),
        (5, "https://bad.org/", link("friend.net"), None),
        (6, None, None, None),
        (7, "no url", "", None),
        (8, "http://lonely.net/a", "<img src='https://bad.org/i'><link href='https://bad.org/c'>", None),
        (8, "http://lonely.net/a", "", None),
    ]
    got = url_filter.judge_urls(spark.createDataFrame(rows, PAGES), rules)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got.count() == len(rows)
    assert found == {
        1: ("www.a.com", "/x/1", "www.a.com/x/", "allow"),
        2: ("m.a.com", "/x/1", "a.com/x/", "block"),
        3: ("spam.net", "/1", None, "block"),
        4: ("friend.net", "", None, "allow"),
        5: ("bad.org", "/", "bad.org/", "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("lonely.net", "/a", None, "allow"),
    }
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES), rules).count() == 0


def test_partly_blocked_hosts_spread_distrust(spark):
    rules = [url_filter.Rule("block", "mixed.org", "/bad/")]
    link = '<a href="http://mixed.org/">'
    rows = [(1, "http://mixed.org/bad/1", "", None), (2, "http://mixed.org/good", "", None), (3, "http://fan.net/", link, None), (4, "http://other.net/", "", None)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, PAGES), rules)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_distrust_travels_along_long_chains(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">' if i else "", None) for i in range(18)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, PAGES), [url_filter.Rule("block", "h0.net")])
    assert {r.verdict for r in got.collect()} == {"block"}


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, small_dir)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= left.count()
        left = spark.createDataFrame(kept.collect(), docs.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, left, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in left.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_any_gzip_layout_is_read_in_little_memory(tmp_path):
    """Archives made up for the test: one member for each record, one for all, and cuts within records."""
    payloads = [b"%d " % i + b"x" * (i % 4000) for i in range(2000)]
    records = [warc.record_bytes(i, "u", "2026-01-01T00:00:00Z", payload, warc.payload_digest(payload)) for i, payload in enumerate(payloads)]
    assert len({line for record in records for line in record.split(b"\r\n") if line.startswith(b"WARC-Record-ID")}) == len(records)
    whole = b"".join(records)
    layouts = {"each": records, "one": [whole], "cut": [whole[i : i + 3001] for i in range(0, len(whole), 3001)]}
    for name, members in layouts.items():
        path = tmp_path / name
        path.write_bytes(b"".join(gzip.compress(member, 1) for member in members))
        with open(path, "rb") as file:
            reader, held = warc.Records(file), 0
            for (_, block), payload in zip(reader, payloads, strict=True):
                assert block.endswith(b"\r\n\r\n" + payload)
                held = max(held, len(reader.held) + len(reader.rest) + len(reader.inflater.unused_data))
        assert held < 400_000, name
