"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key written as text, modulo ``folds`` (null key: null)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts with a 0/1 label: ``text, label, pick`` for at most ``max_rows`` labelled ids.

    Which ids are taken depends on a hash of the id alone, so reruns agree.
    ``pick`` (0 to 999) is another hash of the id, for splitting the sample.
    Ids labelled twice count once, with the smaller label; null labels and
    null ids are left out.  The sample is broadcast: its size is bounded.
    """
    sample = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .where("_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    return texts.join(F.broadcast(sample), "_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label", F.pmod(F.hash("_id", F.lit("pick")), F.lit(1000)).alias("pick")
    )
