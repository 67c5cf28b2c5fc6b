"""Toxicity from gradient-boosted trees over dense text features.

Insults differ by language and community, so the lexicon is learned: word
beginnings that occur in many toxic and hardly any other labelled documents.
Boosted trees are trained on lexicon densities, second-person proximity,
capitals, punctuation and obfuscation rates.  For that, each half of the
labelled sample is described with the lexicon of the other half, so the trees
learn how well the lexicon does on unseen texts.  Rows kept from the trees
calibrate their margin by isotonic regression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.llm.labelled import labelled_texts

_WORD = re.compile(r"[^\W\d_]+")
# Letters broken up or replaced inside a word, as in "i.d.i.o.t" or "tr4sh".
_OBFUSCATED = re.compile(r"\b(?:[^\W\d_][.*_-]){2,}[^\W\d_]\b|[^\W\d_][0-9@$!*#]+[^\W\d_]")
_PREFIX_LENGTHS = range(3, 9)
# Words for "you" in English, German, French and Spanish.
_SECOND_PERSON = frozenset("you your you're yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WINDOW = 8
N_FEATURES = 10


def _prefixes(words: set[str]) -> set[str]:
    """Beginnings of 3 to 8 letters of the words; a trailing blank marks a whole word."""
    found = {word[:k] for word in words for k in _PREFIX_LENGTHS if len(word) >= k}
    return found | {word + " " for word in words}


def learn_lexicons(sample: DataFrame, *, min_documents: int = 3, min_ratio: float = 25.0) -> tuple[dict[str, float], ...]:
    """Word beginnings with their log odds of toxicity: from half 0, from half 1 and from all.

    ``sample`` has ``text, label, half``.  A beginning is taken if it occurs in
    at least ``min_documents`` toxic texts and ``min_ratio`` times as often
    there as in the others.  Texts are counted in Spark; the driver gets only the
    lexicons, which the size of the sample bounds.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for half, rows in batch.groupby("half"):
                seen = {0: Counter(), 1: Counter()}
                for text, label in zip(rows["text"], rows["label"]):
                    seen[label].update(_prefixes(set(_WORD.findall(text.lower()))))
                if keys := list(seen[0].keys() | seen[1].keys()):
                    yield pd.DataFrame({"entry": keys, "half": half, "toxic": [seen[1][k] for k in keys], "clean": [seen[0][k] for k in keys]})

    sizes = {(row["half"], row["label"]): row["count"] for row in sample.groupBy("half", "label").count().collect()}
    column = lambda label, half: F.coalesce(F.sum(F.when(F.col("half") == half, F.col(label))), F.lit(0)).alias(f"{label}{half}")
    entries = (
        sample.select("text", "label", "half")
        .mapInPandas(counted, "entry string, half int, toxic long, clean long")
        .groupBy("entry")
        .agg(*(column(label, half) for label in ("toxic", "clean") for half in (0, 1)))
        .where(F.col("toxic0") + F.col("toxic1") >= min_documents)
    )
    lexicons = []
    for halves in ((0,), (1,), (0, 1)):
        toxic, clean = (sum(sizes.get((half, label), 0) for half in halves) for label in (1, 0))
        both = [sum(F.col(f"{label}{half}") for half in halves) for label in ("toxic", "clean")]
        weight = F.log(((both[0] + 0.5) / (toxic + 1)) / ((both[1] + 0.5) / (clean + 1)))
        lexicons.append(
            entries.where(both[0] >= min_documents)
            .select("entry", weight.alias("weight"), F.lit(len(lexicons)).alias("lexicon"))
            .where(F.col("weight") >= math.log(min_ratio))
        )
    found: tuple[dict[str, float], ...] = ({}, {}, {})
    entries.persist()
    for row in lexicons[0].unionAll(lexicons[1]).unionAll(lexicons[2]).collect():
        found[row["lexicon"]][row["entry"]] = float(row["weight"])
    entries.unpersist()
    return found


def toxic_features(text: str | None, lexicon: dict[str, float], heads: frozenset[str]) -> list[float]:
    """Dense features of one whole text (null counts as empty); ``heads`` are the entries' first three letters."""
    text = text or ""
    lowered = text.lower()
    words = _WORD.findall(lowered)
    n = max(1, len(words))
    weights, places = [], []
    for i, word in enumerate(words):
        if word[:3] in heads:
            best = max([lexicon.get(word + " ", 0.0), *(lexicon.get(word[:k], 0.0) for k in _PREFIX_LENGTHS)])
            if best:
                weights.append(best)
                places.append(i)
    near = sum(1 for i in places if not _SECOND_PERSON.isdisjoint(words[max(0, i - _WINDOW) : i + _WINDOW + 1]))
    data = text.encode("utf-8", "replace")
    size = max(1, len(data))
    return [
        float(len(places)),
        100 * len(places) / n,
        max(weights, default=0.0),
        float(len({words[i] for i in places})),
        100 * sum(weights) / n,
        100 * near / n,
        (len(data) - len(data.translate(None, _CAPITALS))) / size,
        (data.count(b"!") + data.count(b"?")) / size,
        100 * len(_OBFUSCATED.findall(text)) / n,
        math.log1p(len(words)),
    ]


@dataclass
class ToxicityModel:
    """Lexicon, boosted trees and the calibration curve (margins and their probabilities)."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    margins: list[float]
    chances: list[float]


def _heads(lexicon: dict[str, float]) -> frozenset[str]:
    return frozenset(entry[:3].strip() for entry in lexicon)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = 40_000, trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Fit on the ``toxic`` labels of ``docs`` (``doc_id, text``), at most ``max_rows`` of them.

    Without labels of both classes in each part of the sample the model scores
    every text alike, by the share of toxic labels.
    """
    sample = labelled_texts(docs, labels, "toxic", max_rows).withColumn("half", F.col("pick") % 2)
    *halves, lexicon = learn_lexicons(sample)
    heads = [_heads(half) for half in halves]

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series, half: pd.Series) -> pd.Series:
        return pd.Series([toxic_features(text, halves[1 - k], heads[1 - k]) for text, k in zip(texts, half)])

    # Ten numbers a row for a bounded sample: a few partitions hold it.
    rows = cut_lineage(sample.select(described("text", "half").alias("x"), F.col("label").cast("double").alias("label"), (F.col("pick") < 700).alias("training")).coalesce(8))
    rows = rows.withColumn("features", array_to_vector("x"))
    training, held = rows.where("training"), rows.where("NOT training")
    counts = rows.groupBy("training", "label").count().collect()
    if len(counts) < 4:
        toxic, total = (sum(row["count"] for row in counts if row["label"] >= least) for least in (1, 0))
        return ToxicityModel(lexicon, None, [0.0], [(toxic + 0.5) / (total + 1)])
    booster = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, minInstancesPerNode=5, seed=7, maxMemoryInMB=64)
    model = booster.fit(training)
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    curve = IsotonicRegression(featuresCol="margin", labelCol="label").fit(model.transform(held).select(margin, "label"))
    return ToxicityModel(lexicon, model, curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist())


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``docs`` with a toxicity ``score`` of each whole ``text``, 0..1, higher for toxic texts.

    Null and empty texts score alike.  Every other column is kept as it is.
    """
    if model.trees is None:
        return docs.withColumn(score, F.lit(float(model.chances[0])))
    lexicon, heads = model.lexicon, _heads(model.lexicon)

    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: toxic_features(text, lexicon, heads))

    kept = [docs[f"`{c}`"] for c in docs.columns if c != score]
    rows = docs.select(F.struct(*kept).alias("_row"), array_to_vector(dense(docs["text"])).alias("features"))
    scored = model.trees.setFeaturesCol("features").transform(rows)
    x = np.array(model.margins)
    y = np.array(model.chances)

    @F.pandas_udf("double")
    def calibrated(margins: pd.Series) -> pd.Series:
        # A trace of the margin keeps the order among equal chances.
        return pd.Series(np.clip(np.interp(margins, x, y) * 0.98 + 0.01 + 0.0099 * np.tanh(margins), 0, 1))

    return scored.select("_row.*", calibrated(vector_to_array("rawPrediction")[1]).alias(score))
