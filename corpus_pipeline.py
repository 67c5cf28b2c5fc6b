"""A training corpus from raw documents: filter, de-duplicate, decontaminate and pack.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps with all their columns; the last returns the
packed sequences.  ``run`` writes the result of every stage as Parquet and
reads it again for the next, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.functions.checkpoints import checkpoint_root
from souq.llm import decontamination, jobs, quality_classifier, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic; a null text scores like an empty one."""
    model = jobs.fit_toxicity(docs, jobs.table(spark, data_dir, "labels"))
    scored = toxicity.with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") < jobs.TOXICITY_THRESHOLD).select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null text scores like an empty one."""
    model = jobs.fit_quality(docs, jobs.table(spark, data_dir, "labels"))
    return docs.where(quality_classifier.quality_score(model, "text") >= jobs.QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Ids may be missing or repeated: rows are told apart by id and text, and of
    rows that agree in both one stays.  Null and empty texts are copies of each other.
    """
    marks = {"_a": F.xxhash64("doc_id", "text"), "_b": F.xxhash64("text", "doc_id", F.lit("b"))}
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *(mark.alias(name) for name, mark in marks.items()))
    found = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id._a", "doc_id._b")
    marked = docs.select(F.struct("*").alias("row"), *(mark.alias(name) for name, mark in marks.items()))
    return marked.join(first, list(marks), "left_semi").dropDuplicates(list(marks)).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; rows are told apart by id and text, and a null text holds none."""
    row = F.xxhash64("doc_id", "text")
    leaks = decontamination.find_leaks(docs.select(row.alias("doc_id"), "text"), jobs.table(spark, data_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("mark")).distinct()
    return docs.select(F.struct("*").alias("row"), row.alias("mark")).join(leaking, "mark", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents in training sequences, a row for every piece; a null text is an empty one."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
