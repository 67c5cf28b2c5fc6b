"""Corpus operators against plain versions that try everything, on rows made up for the tests."""

import base64
import hashlib
import math
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from souq.llm import decontamination, packing, quality_rules, simhash, url_filter, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_each_piece_takes_the_tightest_open_bin(open_bins):
    rng = random.Random(open_bins)
    lengths = [rng.choice((1, 5, 50, rng.randint(1, 100))) for _ in range(3000)]
    places = packing.best_fit(lengths, 100, open_bins)
    free, offsets = [], []  # free space of the open bins
    for length in lengths:
        fitting = [space for space in free if space >= length]
        if fitting:
            space = min(fitting)
            free.remove(space)
        else:
            if len(free) == open_bins:
                free.remove(min(free))
            space = 100
        offsets.append(100 - space)
        if space > length:
            free.append(space - length)
    assert [offset for _, offset in places] == offsets
    filled = defaultdict(int)
    for (number, offset), length in zip(places, lengths):
        assert filled[number] == offset
        filled[number] += length
    assert max(filled.values()) <= 100 and sorted(filled) == list(range(len(filled)))


def _plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_bit_by_bit():
    rng = random.Random(2)
    texts = [None, "", " \t\x0b", "One", "one TWO", "É é x ß y K", "a b c a b c a b c"]
    texts += [" ".join(rng.choices(("The", "cat", "sat\n", "\x1cx", "Ünder", "z"), k=rng.randint(1, 60))) for _ in range(200)]
    assert [simhash.text_fingerprint(t) for t in texts] == [_plain_fingerprint(t) for t in texts]


def _least_edits(item, words):
    """Least word edits between ``item`` and any stretch of ``words``, by the full table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for word in words:
        above, row = row, [0]
        for i, own in enumerate(item):
            row.append(min(above[i] + (own != word), above[i + 1] + 1, row[i] + 1))
        best = min(best, row[-1])
    return best


def test_leaks_equal_a_search_of_every_text(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    items = {i: rng.choices(vocabulary, k=rng.randint(5, 70)) for i in range(25)}
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        for item in rng.sample(sorted(items), 2):
            # Up to a third of the words change, so some copies are too far off to count.
            changed = [w if rng.random() > 0.33 * rng.random() else rng.choice(("", "new", "w1")) for w in items[item]]
            at = rng.randint(0, len(words))
            words[at:at] = [w for w in changed if w]
        texts.append(words)
    want = {(d, i): edits for d, words in enumerate(texts) for i, item in items.items() if 5 * (edits := _least_edits(item, words)) <= len(item)}
    docs = spark.createDataFrame([(d, " ".join(words)) for d, words in enumerate(texts)], "doc_id long, text string")
    got = decontamination.find_leaks(docs, spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.edits for r in got.collect()}
    assert len(want) > 60
    assert got.items() <= want.items()
    assert len(got) >= 0.98 * len(want)


def test_archived_digests(spark, tmp_path):
    htmls = {1: "<p>é</p>", 2: None, 3: "long " * 50_000, 4: "a\r\n\r\nWARC/1.0\r\n"}
    pages = spark.createDataFrame([(i, f"http://h/{i}", html) for i, html in htmls.items()], "page_id long, url string, html string")
    got = {r.page_id: r.payload_digest for r in warc.archive_pages(pages, f"file://{tmp_path}/{uuid.uuid4().hex}").collect()}
    assert got == {i: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for i, html in htmls.items()}


def test_flow_solves_the_page_rank_equations(spark):
    rng = random.Random(6)
    edges = {(rng.randrange(12), rng.randrange(12)): rng.randint(1, 5) for _ in range(30)}
    edges = {(a, b): n for (a, b), n in edges.items() if a != b and a != 11}
    seeds = {0: 1.0, 3: 0.25, 11: 0.5}
    moves, start = np.zeros((12, 12)), np.zeros(12)
    for (a, b), n in edges.items():
        moves[a, b] = n
    moves /= np.maximum(moves.sum(axis=1, keepdims=True), 1)
    for host, weight in seeds.items():
        start[host] = 0.15 * weight / sum(seeds.values())
    want = start @ np.linalg.inv(np.eye(12) - 0.85 * moves) - start
    got = url_filter._flow(
        spark.createDataFrame([(f"h{a}", f"h{b}", n) for (a, b), n in edges.items()], "src string, dst string, n long"),
        spark.createDataFrame([(f"h{host}", weight) for host, weight in seeds.items()], "host string, weight double"),
        0.85,
        1e-6,
    )
    got = {r.host: r.score for r in got.collect()}
    assert [got.get(f"h{i}", 0.0) for i in range(12)] == pytest.approx(want.tolist(), rel=1e-3, abs=1e-12)


def _measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    counts = len(re.findall(r"[#*$%&|<>]", text)), len(repeated), len(lines) - len(set(lines)), sum(map(len, words))
    return len(words), [count / max(1, len(words)) for count in counts]


def test_kept_documents_follow_exact_quantiles(spark):
    rng = random.Random(9)
    rows = []
    for i in range(160):
        source = rng.choice("ab")
        words = ["w" * rng.randint(2, 9) + str(rng.randrange(500)) for _ in range(rng.randint(30, 120))]
        messy = rng.random() ** (1 if source == "a" else 4)
        words = [w + "#" if rng.random() < messy / 3 else w for w in words]
        if i % 10 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words) + "\nend" * (rng.randint(0, 3) + 12 * (i % 17 == 0)), rng.choice(("en", None)), source))
    measured = {i: (_measures(text), lang, source) for i, text, lang, source in rows}
    passed = [(values, lang, source) for (n, values), lang, source in measured.values() if n >= 50 and 2 * values[1] <= 1]

    def usual(group, number):
        ordered = sorted(values[number] for values, *_ in group)
        return np.array([ordered[math.ceil(q * len(ordered)) - 1] for q in (0.2, 0.5, 0.8)])

    want, close = {}, set()
    for i, ((n, values), lang, source) in measured.items():
        language = [row for row in passed if row[1] == lang]
        own = [row for row in language if row[2] == source]
        want[i] = n >= 50 and 2 * values[1] <= 1
        for number, (below, above) in enumerate(quality_rules._MEASURES.values()):
            at = usual(passed, number)
            for group in (language, own):
                at = at + (usual(group, number) - at) * len(group) / (len(group) + 200)
            high = at[1] + above + 5 * (at[2] - at[1])
            low = -math.inf if below is None else at[1] - below - 5 * (at[1] - at[0])
            want[i] &= bool(low <= values[number] <= high)
            if min(abs(values[number] - low), abs(values[number] - high)) < 1e-9:
                close.add(i)
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality_rules.judge(frame).collect()}
    assert not close and got == want
    assert 10 < sum(n >= 50 and not want[i] for i, ((n, _), *_) in measured.items()) < 80
