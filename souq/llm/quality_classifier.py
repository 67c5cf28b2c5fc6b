"""Text quality from a regularised quadratic discriminant.

Every document is described by a dozen transformed statistics (word shape,
repetition, capitals, symbols, lines).  Each class gets a mean and a
covariance shrunk towards the pooled diagonal; the score compares the two
Mahalanobis log densities through Cholesky factors that are computed once and
sent with the model, then maps the difference to 0..1 with a logistic curve.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.llm.labelled import labelled_texts

# Characters whose share of a text is a feature of its own.
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]\\^~=+_@"
_STOPS = b".!?"
_COMMAS = b",;:"
_LETTER_RUN = re.compile(rb"([A-Za-z])\1\1")


def _share(data: bytes, characters: bytes) -> float:
    """Square root of the share of bytes that are one of ``characters``."""
    return math.sqrt((len(data) - len(data.translate(None, characters))) / max(1, len(data)))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text (null counts as empty)."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    lengths = np.fromiter(map(len, words), np.float64, n) if n else np.zeros(1)
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = max(1, n - 2)
    return [
        math.log1p(n),
        math.log1p(lengths.mean()),
        math.log1p(lengths.std()),
        math.sqrt((lengths <= 3).mean()),
        math.log((len(set(words)) + 1) / (n + 1)) / math.log(n + 2),
        math.sqrt(1 - min(1.0, len(set(zip(words, words[1:], words[2:]))) / triples)) if n > 2 else 0.0,
        math.sqrt(1 - len(set(lines)) / max(1, len(lines))) if lines else 0.0,
        math.log1p(n / max(1, len(lines))),
        _share(data, _CAPITALS),
        _share(data, _DIGITS),
        _share(data, _SYMBOLS),
        _share(data, _STOPS),
        _share(data, _COMMAS),
        math.sqrt(len(_LETTER_RUN.findall(data)) / max(1, n)),
    ]


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors and log determinants, and the logistic curve."""

    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log density under class 1 minus that under class 0, with large values compressed."""
        logs = []
        for mean, whitener, log_det in zip(self.means, self.whiteners, self.log_dets):
            away = (rows - mean) @ whitener.T
            logs.append(-0.5 * (np.einsum("ij,ij->i", away, away) + log_det))
        return np.arcsinh(logs[1] - logs[0])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.offset, -35, 35)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic curve through (x, y).

    Newton steps are halved until they lower the loss: on classes that separate
    cleanly, full steps would overshoot and never settle.
    """
    design, at, ridge = np.column_stack([x, np.ones_like(x)]), np.zeros(2), 1e-2

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((np.logaddexp(0, z) - y * z).sum() + ridge / 2 * w @ w)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -35, 35)))
        gradient = design.T @ (p - y) + ridge * at
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), gradient)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_matrix(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.05) -> QualityModel:
    """Fit on feature rows; with fewer than two rows of a class the score is the share of label 1."""
    width = rows.shape[1]
    if min((labels == 0).sum(), (labels == 1).sum()) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        flat = np.zeros((2, width)), np.zeros((2, width, width)), np.zeros(2)
        return QualityModel(*flat, 0.0, float(np.log(share / (1 - share))))
    groups = [rows[labels == c] for c in (0, 1)]
    pooled = sum(((g - g.mean(0)) ** 2).sum(0) for g in groups) / len(rows) + 1e-4
    whiteners, log_dets = [], []
    for g in groups:
        spread = (1 - shrinkage) * np.cov(g.T, bias=True) + shrinkage * np.diag(pooled)
        factor = np.linalg.cholesky(spread)
        whiteners.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    model = QualityModel(np.array([g.mean(0) for g in groups]), np.array(whiteners), np.array(log_dets), 1.0, 0.0)
    model.slope, model.offset = _logistic(model.margins(rows), labels.astype(float))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, *, max_rows: int = 40_000, shrinkage: float = 0.05) -> QualityModel:
    """Fit on the ``quality`` labels of ``docs`` (``doc_id, text``).

    At most ``max_rows`` labelled documents are used; their statistics (14
    numbers each) are all that reaches the driver.
    """
    sample = labelled_texts(docs, labels, "quality", max_rows)

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    got = sample.select(described("text").alias("x"), "label").toPandas()
    rows = np.array(got["x"].tolist(), dtype=float).reshape(len(got), len(statistics("")))
    return fit_matrix(rows, got["label"].to_numpy(int), shrinkage)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Score 0..1 of each whole text, higher for label 1; null and empty texts score alike."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.scores(np.array([statistics(t) for t in texts])))

    return score(text)
