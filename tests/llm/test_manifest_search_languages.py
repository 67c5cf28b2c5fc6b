"""The dataset manifest, ranked search and language identification on small made-up rows."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from souq.llm import languages, lexical_search, manifest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """Root and, for every leaf, its siblings level by level."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for i in range(len(run)):
                for leaf in spans[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(_hash("".join(run)))
        spans = [sum(spans[at : at + 8], []) for at in range(0, len(nodes), 8)]
        nodes = above
    return nodes[0], paths


def test_manifest_is_the_tree_of_sorted_rows(spark):
    rng = random.Random(1)
    ids = {None: [7], "a": [*range(-70, 75)], "b": [rng.getrandbits(64) - 2**63 for _ in range(90)], "é": [-(2**63), 2**63 - 1], **{f"g{i}": [i] for i in range(7)}}
    rows = [(part, i, _hash(f"{part}{i}")) for part, group in ids.items() for i in group]
    got = manifest.build_manifest(spark.createDataFrame(rng.sample(rows, len(rows)), "part string, doc_id long, leaf string").repartition(5))
    got = manifest.verify(got, F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.col("leaf")))
    got = {(r.leaf, r.doc_id): r for r in got.collect()}
    parts = sorted(ids, key=lambda part: (part is not None, (part or "").encode()))
    trees = {part: _tree([_hash(f"{part}{i}") for i in sorted(ids[part])]) for part in parts}
    root, upper = _tree([trees[part][0] for part in parts])
    assert len(got) == len(rows)
    for part, top in zip(parts, upper):
        for i, path in zip(sorted(ids[part]), trees[part][1]):
            row = got[_hash(f"{part}{i}"), i]
            assert (row.subroot, row.root) == (trees[part][0], root)
            assert [tuple(step) for step in row.path] == path + top
            assert row.verified == (i != 3)


def test_manifest_of_odd_rows(spark):
    schema = "part string, doc_id long, leaf string, text string"
    rows = [("a", 1, "x", "t"), ("a", 1, "x", "t"), ("a", None, "z", None), ("a", None, "y", None), ("a", 2, "v", ""), ("a", 2, "w", "")]
    got = manifest.verify(manifest.build_manifest(spark.createDataFrame(rows, schema)), "leaf").collect()
    assert {r.root for r in got} == {_hash("yxv")}
    assert sorted((r.leaf, r.verified) for r in got) == [("v", True), ("w", False), ("x", True), ("x", True), ("y", True), ("z", False)]
    alone = manifest.build_manifest(spark.createDataFrame(rows[:1], schema)).first()
    assert (alone.root, alone.subroot, alone.path, alone.text) == ("x", "x", [], "t")
    assert manifest.build_manifest(spark.createDataFrame([], schema)).count() == 0


def test_leaf_digest_tells_nulls_from_texts(spark):
    row = spark.createDataFrame([(5, None, "é-")], "a long, b string, c string").select(manifest.leaf_digest("a", "b", "c").alias("d")).first()
    assert row.d == _hash("1:5-3:é-")


def _ranked(documents, items, top):
    """Score every document for every item."""
    texts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in documents]
    texts = [(i, counts) for i, counts in texts if counts]
    n, length = len(texts), sum(counts.total() for _, counts in texts)
    held = Counter(word for _, counts in texts for word in counts)
    for item, text in items:
        found = []
        for i, counts in texts:
            norm = 25 + 75 * counts.total() * n // length
            parts = (
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[word] + 1))) * (10**9 * counts[word] // (1000 * counts[word] + 8 * norm))
                for word, times in Counter(TERM.findall((text or "").translate(LOWER))).items()
                if word in counts
            )
            if score := sum(parts):
                found.append((-score, i is None, i))
        yield from ((item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:top]))


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = ["The", "the", "çà", "X1", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda size: rng.choice((" ", "-", "\n")).join(rng.choices(words, weights, k=size))
    documents = [(i, text(rng.randint(1, 60))) for i in range(900)]
    # Copies tie with each other; odd rows must neither fail nor count.
    documents += [(1000 + i, documents[3][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (None, text(30)), (2003, "w1 " * 400_000)]
    items = [(i, text(rng.randint(1, 25))) for i in range(40)] + [(50, None), (51, " "), (52, "unheard"), (53, "w59 w59 the")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    want = sorted(_ranked(documents, items, 10))
    for size in (1 << 24, 2000):
        got = lexical_search.search(docs, asked, bytes_at_once=size)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want
    assert lexical_search.search(docs.limit(0), asked).count() == 0
    assert lexical_search.search(docs, asked.limit(0)).count() == 0


def test_accumulators_stop_when_no_new_document_can_win():
    gains = {0: (np.array([4]), np.array([900])), 1: (np.array([2, 4]), np.array([500, 400])), 2: (np.arange(6), np.full(6, 100))}
    bounds = np.array([900, 500, 100])
    scores = lexical_search.accumulate([(0, 1), (1, 1), (2, 1)], gains.__getitem__, bounds, 6, 1, 0)
    assert scores.tolist() == [0, 0, 0, 0, 1400, 0] or scores.tolist() == [0, 0, 600, 0, 1400, 0]
    assert lexical_search.accumulate([(2, 1)], gains.__getitem__, bounds, 6, 1, 0).tolist() == [100] * 6


# Short texts made up for the test, in languages of two families and one of neither.
SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog and then it goes to sleep with the other animals of this house",
    "de": "der schnelle braune fuchs springt über den faulen hund und dann geht er mit den anderen tieren dieses hauses schlafen",
    "es": "el rápido zorro marrón salta sobre el perro perezoso y luego se va a dormir con los otros animales de esta casa",
    "fr": "le rapide renard brun saute par dessus le chien paresseux et puis il va dormir avec les autres animaux de cette maison",
    "el": "η γρήγορη καφέ αλεπού πηδά πάνω από το τεμπέλικο σκυλί και μετά πάει για ύπνο με τα άλλα ζώα του σπιτιού",
}


def _sentences(count, seed):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(text.split(), k=12))) for lang, text in SENTENCES.items() for _ in range(count)]


def test_languages_of_unseen_texts(spark):
    train = [(i, text, lang) for i, (lang, text) in enumerate(_sentences(40, 1))] + [(900, None, "en"), (901, "...", "de"), (None, "la la", "en"), (902, "le la", None)]
    model = languages.fit_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    assert set(model.choices) == {"", "family germanic", "family romance", "el"}
    unseen = _sentences(20, 2) + [("und", None), ("und", ""), ("und", "12 !"), ("en", "THE DOG " * 200_000)]
    frame = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(unseen)], "i long, lang string, text string")
    rows = frame.select("lang", languages.language(model, "text").alias("f")).select("lang", "f.*").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= len(rows) - 1
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in rows)


def _counted(text):
    """Unit vector of a text's letter sequences, one at a time."""
    counts = np.zeros(4096)
    for at in range(0, len(text), 2**20):
        part = text[at : at + 2**20].lower().encode("utf-32-le", "replace").decode("utf-32-le")
        codes = [ord(c) if c.isalpha() else 32 for c in f" {part} "]
        for size in (1, 2, 3):
            for gram in zip(*(codes[i:] for i in range(size))):
                if gram[1] != 32 if size == 3 else set(gram) != {32}:
                    value = gram[0]
                    for code, factor in zip(gram[1:], (0x9E3779B1, 0x85EBCA6B)):
                        value = (value * factor + code) % 2**32
                    value = value * 0xC2B2AE35 % 2**32
                    counts[(value ^ value >> 15) % 4096] += 1
    return np.sqrt(counts / counts.sum()) if counts.any() else None


def test_profile_counts_every_sequence():
    """Made-up texts with odd characters, also as long as the stretches and parts that texts are read in."""
    rng, letters = random.Random(3), languages._letters()
    characters = "abc ÄßİΣσς .,7\n\ud800\U0001f600漢字कि" + chr(0x10FFFF)
    for size in (0, 1, 2, 3, 40, 2**16 - 3, 2**16 - 2, 2**16 - 1, 2**16, 2**17 + 1, 2**20 + 2):
        text = "".join(rng.choices(characters, k=size))
        assert np.array_equal(languages.profile(text, letters), _counted(text)), size
    assert all(languages.profile(text, letters) is None for text in (None, "", " ", "7 ."))


def test_profile_of_a_long_text_needs_little_memory():
    letters, text = languages._letters(), "word " * 200_000
    tracemalloc.start()
    languages.profile(text, letters)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20 * len(text)


def test_no_language_to_learn(spark):
    nothing = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    model = languages.fit_languages(nothing)
    assert nothing.select(languages.language(model, "text").alias("f")).select("f.*").first() == ("und", 0.0)
    one = languages.fit_languages(nothing.withColumn("lang", F.lit("en")))
    assert nothing.select(languages.language(one, "text").alias("f")).first().f.lang_pred == "en"


def test_separator_matches_the_smallest_loss():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(60, 5))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    sides = np.where(rows[:, 0] + 0.3 * rng.normal(size=60) > 0, 1.0, -1.0)
    loss = lambda w: w @ w / 2 + 10 * (np.maximum(0, 1 - sides * (rows @ w)) ** 2).sum()
    best = languages.separator(rows, sides, passes=300)
    assert all(loss(best) <= loss(best + 0.02 * rng.normal(size=5)) + 1e-6 for _ in range(300))
