"""Text operators against brute force, their libraries and held-out accuracy, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souq.llm import decontamination, extraction, packing, quality_classifier, quality_rules, simhash, token_counts, toxicity
from souq.llm.vocabularies import tokenizer_file

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b", "x " * 9000, "é́ 　\x00 ▁ <s> 😀", "one\nline\none\nline", "A  <|endoftext|> b\t\r"]
DOCS = "doc_id long, text string, lang string, source string, label string"


def _docs(spark, texts):
    """Documents with a null id, a repeated row and a column whose name operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "s", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "null id", None, None, None)], DOCS)


def test_fingerprints_link_like_all_pairs(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre} | {centre ^ sum(1 << b for b in set(rng.choices(range(10), k=4))) for _ in range(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    # A small bucket limit makes large buckets take every further level.
    got = {r.node: r.root for r in simhash.components(simhash.near_links(frame, 3, bucket_limit=8)).collect()}
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert {p: got.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_near_duplicates_on_odd_texts(spark):
    got = simhash.near_duplicates(_docs(spark, ODD_TEXTS)).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got}[2] == ("0" * 16, 0)
    assert simhash.near_duplicates(_docs(spark, ODD_TEXTS).limit(0)).count() == 0


def test_packed_pieces_are_the_documents(spark):
    docs = _docs(spark, ODD_TEXTS)
    file = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(packing.token_pieces(docs, file, 64), 64, open_bins=4).collect()
    reference = Tokenizer.from_file(file)
    for doc_id, text in enumerate(ODD_TEXTS[:-1]):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids)
        assert [r.ids_crc32 for r in own] == [packing.zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
        assert all(r.length == 64 for r in own[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), file, 64), 64).count() == 0


def test_token_counts_equal_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("ab. ▁é́😀\x00\r\n\tﬁ中文　​then<s>0", k=rng.randint(0, 40))) for _ in range(500)]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = _docs(spark, texts).where("doc_id IS NOT NULL").select("doc_id", token_counts.token_count("text", model).alias("n")).distinct().collect()
    assert {r.doc_id: r.n for r in got} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_rule_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices(["a", "b", "c#", " ", " ", "\n", "\x0b"], k=rng.randint(0, 80))) for _ in range(200)]
    got = {r.doc_id: r for r in quality_rules.judge(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_rules_reject_outliers_only(spark):
    rng = random.Random(4)
    words = ["w%03d" % i for i in range(400)]
    good = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    noisy = [" ".join(w + "###" for w in rng.choices(words, k=120)) for _ in range(8)]
    got = {r.doc_id: r.kept for r in quality_rules.judge(_docs(spark, good + noisy)).where("doc_id IS NOT NULL").collect()}
    assert all(got[i] for i in range(60)) and not any(got[60 + i] for i in range(8))


def test_leaks_are_found_under_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(20)] + [(90, None), (91, "too short")]
    texts = []
    for i, text in items[:20]:
        own = text.split()
        own[7], own[15] = "changed", "Changed,"
        del own[22]
        texts.append(" ".join(rng.choices(words, k=200)) + " " + " ".join(own) + " " + " ".join(rng.choices(words, k=50)))
    clean = [" ".join(rng.choices(words, k=300)) for _ in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_leaks(_docs(spark, texts + clean + ODD_TEXTS), benchmark, items_at_once=12).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in rows} == {(i, i, 3) for i in range(20)}
    assert decontamination.find_leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_are_found_without_an_items_start(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=(5, 20, 30, 45, 59, 150)[i % 6]))) for i in range(60)]
    texts = []
    for i, text in items:
        own = text.split()
        most = len(own) // 5
        # The start is missing at a document's start, missing inside one, or replaced.
        before = [[], rng.choices(words, k=40), rng.choices(words, k=40) + ["changed"] * most][i // 6 % 3]
        texts.append(" ".join(before + own[most:] + rng.choices(words, k=40)))
    rows = decontamination.find_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(60)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(0, "Blue whale"), (1, "水の沸点は標準気圧で何度ですか"), (2, "Paris"), (3, "blue, WHALE!"), (4, "?!")]
    texts = ["The blue whale sings. A blue whale!", "blue big whale", "問題：水の沸点は標準気圧では何度ですか。答え", "In Paris", "Parisian whale", "whale", "blue"]
    rows = decontamination.find_leaks(_docs(spark, texts).coalesce(1), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.last_word) for r in rows) == [(0, 0, 0, 3), (0, 3, 0, 3), (2, 1, 1, 18), (3, 2, 0, 2)]


def test_main_text_leaves_out_what_stands_beside_it(spark):
    words = "Long enough words of an article that tells a story "
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        f"<article><h1>Head &amp; line</h1><p>{words}<b>one</b>\n two</p><aside>Buy now</aside><form>Name <input></form><p>{words * 3}</p>"
        "<div class='comments'><p>First!</p></div></article><footer>&copy; Site</footer></body></html>"
    )
    pages = spark.createDataFrame([(page,), (None,), ("",), ("plain text",), ("<p",)], "html string")
    weights = extraction.learn_weights(pages)
    got = [r[0] for r in pages.select(extraction.extracted_text("html", weights)).collect()]
    assert got[0] == f"Head & line\n{words}one two\n{(words * 3).strip()}"
    assert got[1:4] == ["", "", "plain text"]
    assert extraction.learn_weights(pages.limit(0)) == {}


def test_marks_on_wrappers_do_not_remove_the_article():
    words = "Long enough words of an article that tells a story. " * 5
    text = f"<p>{words}</p><div class='ad'>Buy now</div><p>{words}</p>"
    body = f"{words.strip()}\n{words.strip()}"
    assert extraction.main_text(f"<body class='has-sidebar'>{text}</body>", {}) == body
    assert extraction.main_text(f"<body><div>Site name</div><div id='content' class='comments-open'>{text}</div></body>", {}).endswith(body)
    assert extraction.main_text(f"<article><div class='entry-header'><h1>Headline</h1></div>{text}</article>", {}) == f"Headline\n{body}"
    assert extraction.main_text(f"<article><h1>Headline</h1><div class='has-sidebar'>{text}</div></article>", {}) == f"Headline\n{body}"
    assert extraction.main_text(f"<div>{text}</div><div class='comments'><p>{words * 3}</p></div>", {}) == body


def test_formulas_stay_and_empty_drawings_end_at_once():
    page = "<article><p>An icon <svg class='i'/> and <math/> then <math><mi>x</mi><mo>=</mo><mn>2</mn></math> in a line <svg><text>no</text></svg></p><p>More text</p></article>"
    assert extraction.main_text(page, {}) == "An icon and then x=2 in a line\nMore text"


def _labelled(spark, marked):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(2000)]
    rows = [(i, int(i % 3 == 0)) for i in range(600)]
    texts = [marked(" ".join(rng.choices(words, k=100)), rng) if bad else " ".join(rng.choices(words, k=100)) for _, bad in rows]
    docs = _docs(spark, texts + ODD_TEXTS)
    return docs, spark.createDataFrame([*rows, (None, 1), (5, None)], "doc_id long, bad int"), dict(rows)


def test_quality_scores_hold_on_unseen_documents(spark):
    docs, labels, truth = _labelled(spark, lambda text, rng: text.upper().replace(" ", "!! "))
    labels = labels.withColumn("quality", 1 - F.col("bad"))
    model = quality_classifier.fit_quality(docs, labels.where("doc_id < 400"))
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_classifier.quality_score(model, "text").alias("s")).collect()}
    assert all((got[i] >= 0.3) != truth[i] for i in range(400, 600)) and all(0 <= s <= 1 for s in got.values())
    alone = quality_classifier.fit_quality(docs, labels.limit(0))
    assert docs.select(quality_classifier.quality_score(alone, "text")).distinct().count() == 1


def test_toxicity_scores_hold_on_unseen_documents(spark):
    # "zzbad..." stands for insults.
    docs, labels, truth = _labelled(spark, lambda text, rng: text.replace(" ", f" zzbad{rng.choice('xyz')} ", 3))
    model = toxicity.fit_toxicity(docs, labels.withColumnRenamed("bad", "toxic").where("doc_id < 450"), trees=5)
    scored = toxicity.with_toxicity(docs, model, "label")
    assert sorted(scored.columns) == sorted(docs.columns)
    got = {r.doc_id: r.label for r in scored.collect()}
    assert all((got[i] >= 0.7) == truth[i] for i in range(450, 600)) and len(got) == docs.select("doc_id").distinct().count()


def test_score_curve_settles_between_separate_classes():
    rng = np.random.default_rng(8)
    margins = np.concatenate([rng.normal(-9, 1, 2000), rng.normal(4, 0.3, 14000)])
    slope, offset = quality_classifier._logistic(margins, (margins > 0).astype(float))
    middle = -offset / slope
    assert slope > 0 and margins[margins < 0].max() < middle < margins[margins > 0].min()


def test_thresholds_follow_each_source(spark):
    """Made-up measures of a tidy and a messy source, and of a few documents from a third."""
    rng, measures = np.random.default_rng(4), list(quality_rules._MEASURES)
    habits = {"tidy": (4000, 0.01), "messy": (4000, 0.3), "few": (20, 0.6)}
    rows = [("en", source, False, *map(float, rng.gamma(2, scale, 4))) for source, (n, scale) in habits.items() for _ in range(n)]
    frame = spark.createDataFrame([*rows, ("en", "tidy", True, 9.0, 9.0, 9.0, 9.0)], f"lang string, source string, base_failed boolean, {', '.join(m + ' double' for m in measures)}")
    got = {r.source: r for r in quality_rules.thresholds(frame.repartition(6), 200).collect()}
    values = {source: np.array([r[3:] for r in rows if r[1] == source]) for source in habits}
    everything = np.concatenate(list(values.values()))
    for number, (measure, (below, above)) in enumerate(quality_rules._MEASURES.items()):
        wide = np.quantile(everything[:, number], (0.2, 0.5, 0.8))
        for source, own in values.items():
            low, middle, high = wide + (np.quantile(own[:, number], (0.2, 0.5, 0.8)) - wide) * len(own) / (len(own) + 200)
            assert abs(got[source][f"{measure}_high"] - (middle + above + 5 * (high - middle))) < 0.15 * high
            if below is not None:
                assert abs(got[source][f"{measure}_low"] - (middle - below - 5 * (middle - low))) < 0.15 * high
        assert got["tidy"][f"{measure}_high"] + 0.3 < min(got["few"][f"{measure}_high"], got["messy"][f"{measure}_high"])


def test_articles_stay_whole(spark):
    """Pages made up for the test: lists, tables and short blocks at the edges, and stray quotes."""
    text = "Words of an article that tells a long story to the end. " * 8
    menu = "<ul>" + "<li><a href='/x'>Menu entry</a></li>" * 9 + "</ul>"
    page = lambda body: f"<html><body><nav>{menu}</nav>{body}<footer>Imprint</footer></body></html>"
    pages = spark.createDataFrame([(page(f"<article><h1>Head {i}</h1><p>{text}</p></article>"),) for i in range(30)], "html string")
    weights = extraction.learn_weights(pages)
    words = text.strip()
    cases = {
        f"<article><h1>T</h1><p>{text}</p><ul><li>one</li><li>two</li></ul></article>": ["T", words, "one", "two"],
        f"<article><h1>T</h1><p>{text}</p><div><div><div><p>End.</p></div></div></div></article>": ["T", words, "End."],
        f"<div><h1>T</h1><p>{text}</p><ul>{'<li>x</li>' * 9}</ul><p>{text}</p><table><tr><td>1</td><td>2</td></tr></table></div>": ["T", words, *"x" * 9, words, "1", "2"],
        f"<article><p class='a''>One</p><img alt=it's><p>{text}</p><p title=\"a>b\">Last</p></article>": ["One", words, "Last"],
        f"<div>{menu}</div><div><p>{text}</p><p>{text}</p><ol><li>End</li></ol></div><div>{menu}</div>": [words, words, "End"],
        f"<main><article><p>{text}</p></article><section class='comments'><p>No</p></section></main>": [words],
    }
    for body, blocks in cases.items():
        assert extraction.main_text(page(body), weights).split("\n") == blocks, body
    # Deep nesting and stray end tags take linear time.
    deep = "<div>" * 100_000 + "<p>deep</p>" + "</span>" * 100_000 + "</div>" * 100_000
    assert extraction.main_text(deep, {}) == "deep"
