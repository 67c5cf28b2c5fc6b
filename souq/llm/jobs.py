"""Corpus preparation over a folder of Parquet tables, with production parameters.

Every job takes ``(spark, data_dir)`` and reads the whole tables it needs:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.functions.checkpoints import checkpoint_root
from souq.llm import (
    decontamination,
    extraction,
    languages,
    lexical_search,
    manifest,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from souq.llm.labelled import fold
from souq.llm.vocabularies import tokenizer_file

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 4096
RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """The quality model, fitted without the fifth of the labels that is held out."""
    return quality_classifier.fit_quality(docs, labels.where(fold("doc_id", 5) != 0))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, fitted without the third of the labels that is held out."""
    return toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 3) != 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_classifier.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    scored = toxicity.with_toxicity(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, a row for every piece."""
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the adaptive quality rules keep it."""
    return quality_rules.judge(table(spark, data_dir, "documents"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages archived and read back: payload size, digest and record type of every page."""
    folder = f"{checkpoint_root(spark)}/web-archives-{uuid.uuid4().hex}"
    records = warc.archive_pages(table(spark, data_dir, "pages"), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edits and place."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = table(spark, data_dir, "pages")
    weights = extraction.learn_weights(pages)
    texts = pages.select("page_id", "url", extraction.extracted_text("html", weights).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``."""
    text = F.coalesce("text", F.lit(""))
    counted = table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count("text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), RULES)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against texts of which a third lost their capitals."""
    docs = table(spark, data_dir, "documents")
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.when(fold("doc_id", 3) == 0, manifest.leaf_digest(*values, F.translate("text", capitals, capitals.lower())))
    leaves = docs.select(F.col("lang").alias("part"), "doc_id", manifest.leaf_digest(*values, F.col("text")).alias("leaf"), found.alias("found"))
    proofs = manifest.verify(manifest.build_manifest(leaves), F.coalesce("found", "leaf"))
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), "folded_root", "verified")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: ``item_id, rank, doc_id, score``."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``; a fifth of the documents is held out of the fit."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(fold("doc_id", 5) != 0))
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), languages.language(model, "text").alias("found")).select("doc_id", "held_out", "found.*")
