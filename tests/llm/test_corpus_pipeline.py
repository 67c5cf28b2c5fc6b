"""Pipeline stages on small tables with missing and repeated ids."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(words))


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    copied, other, third = _prose(1), _prose(2), _prose(3)
    docs = _documents(spark, [(1, copied), (2, copied), (2, other), (3, third), (3, third), (None, copied), (None, None), (9, "")])
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, copied), (2, other), (3, third), (9, "")])
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").count() == 0


def test_leaking_rows_go_alone(spark, tmp_path):
    item = _prose(4, 12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaking, clean = f"{_prose(5)} {item} {_prose(6)}", _prose(7)
    docs = _documents(spark, [(1, leaking), (1, clean), (None, leaking), (None, clean), (3, None)])
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, clean), (1, clean), (3, "")])


def test_stages_keep_columns_and_odd_rows(spark, tmp_path):
    """Every name that a stage might use itself is taken; labels are too few to reject anything."""
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _prose(4, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _documents(spark, [(1, _prose(1)), (2, _prose(2)), (None, None), (4, _prose(3)), (4, _prose(3))])
    for name in ("_a", "_b", "_row", "row", "mark", "score", "features", "_toxicity"):
        docs = docs.withColumn(name, F.lit(name))
    for stage, kept in ((corpus_pipeline.drop_toxic, 5), (corpus_pipeline.drop_poor, 5), (corpus_pipeline.drop_copies, 4), (corpus_pipeline.drop_leaks, 5)):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns and got.count() == kept
        assert {(r._a, r._row, r.mark, r.score) for r in got.collect()} == {("_a", "_row", "mark", "score")}
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert len(packed) == 5 and min(r.length for r in packed) == 1
