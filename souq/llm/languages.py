"""Language of a text by hierarchical discrimination: the family first, then the language within it.

A text is described by the frequencies of its one- to three-letter sequences.
One-versus-one linear support vector machines choose the language family, and
others, trained on that family alone, tell its closely related languages apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

# Language codes (ISO 639-1) of the larger families; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt rm ro sc",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv kw",
    "uralic": "et fi hu se",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indo-aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "bantu": "ln lg rn rw sn sw xh zu",
    "austronesian": "id jv mg mi ms su tl",
    "chinese": "zh yue",
}

# A power of two.
_WIDTH = 4096
_STEP = 1 << 20
# Characters whose sequences are counted at a time.
_STRETCH = 1 << 16
_SPACE = 32


def _letters() -> np.ndarray:
    """Each code point itself if it is a letter, else a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.char.isalpha(codes.view("U1")), codes, np.uint32(_SPACE))


def profile(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """Unit vector of root frequencies of letter sequences, or None for a text without letters.

    Whole texts are read, about a million characters at a time; each such part
    starts a new word.
    """
    counts = np.zeros(_WIDTH, np.int64)
    for at in range(0, len(text or ""), _STEP):
        part = f" {text[at : at + _STEP].lower()} ".encode("utf-32-le", "replace")
        codes = letters.take(np.frombuffer(part, np.uint32))
        for start in range(0, len(codes), _STRETCH):
            # Two characters more complete the sequences that begin at the end of the stretch.
            ones = codes[start : start + _STRETCH + 2]
            is_letter = ones != _SPACE
            pairs = ones[:-1] * np.uint32(0x9E3779B1) + ones[1:]
            triples = pairs[:-1] * np.uint32(0x85EBCA6B) + ones[2:]
            sequences = ((ones, is_letter), (pairs, is_letter[:-1] | is_letter[1:]), (triples, is_letter[1:-1]))
            mixed = np.concatenate([grams[:_STRETCH][used[:_STRETCH]] for grams, used in sequences])
            mixed *= np.uint32(0xC2B2AE35)
            mixed ^= mixed >> np.uint32(15)
            mixed &= np.uint32(_WIDTH - 1)
            counts += np.bincount(mixed, minlength=_WIDTH)
    total = counts.sum()
    return np.sqrt(counts / total) if total else None


def separator(rows: np.ndarray, sides: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    ``rows`` are unit vectors and ``sides`` are 1 or -1.
    """
    weights, duals = np.zeros(rows.shape[1]), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = sides[i] * (rows[i] @ weights) - 1 + duals[i] / (2 * cost)
            step = max(-duals[i], -gradient / (1 + 1 / (2 * cost)))
            if step:
                duals[i] += step
                weights += step * sides[i] * rows[i]
    return weights


@dataclass
class Choice:
    """One-versus-one decisions between ``labels``; positive margins speak for a pair's first label."""

    labels: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def best(self, row: np.ndarray) -> tuple[str, float]:
        """The label that wins most pairs, and the logistic value of its weakest margin.

        Ties go to the larger sum of margins, then to the first label.
        """
        wins, sums, weakest = ([start] * len(self.labels) for start in (0, 0.0, np.inf))
        for (a, b), margin in zip(self.pairs, (self.weights @ row).tolist()):
            wins[a if margin >= 0 else b] += 1
            for label, signed in ((a, margin), (b, -margin)):
                sums[label] += signed
                weakest[label] = min(weakest[label], signed)
        first = max(range(len(self.labels)), key=lambda i: (wins[i], sums[i], -i))
        return self.labels[first], float(1 / (1 + np.exp(-3 * min(weakest[first], 10.0))))


@dataclass
class LanguageModel:
    """The choice between families (under the key ``""``) and between the languages of each."""

    choices: dict[str, Choice]

    def predict(self, row: np.ndarray | None) -> tuple[str, float]:
        if row is None or not self.choices:
            return UNKNOWN, 0.0
        family, sure = self.choices[""].best(row)
        language, surer = self.choices[family].best(row)
        return language, min(sure, surer)


def _family(lang: Column) -> Column:
    known = F.create_map(*(F.lit(part) for family, codes in FAMILIES.items() for code in codes.split() for part in (code, "family " + family)))
    return F.coalesce(F.try_element_at(known, F.lower(lang)), lang)


def fit_languages(docs: DataFrame, *, rows_per_language: int = 1_000, max_rows: int = 10_000) -> LanguageModel:
    """Fit on ``docs`` (``doc_id, text, lang``); rows without an id or language are left out.

    At most ``rows_per_language`` documents of each language and ``max_rows`` in
    all are used, picked by a hash of their id, so reruns agree.  Each family is
    trained in a task of its own, and only the weights reach the driver.
    """
    keys = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL").select("lang", F.xxhash64("doc_id").alias("pick"))
    sizes = keys.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(max_rows)
    # Hashes are even: about twice the rows asked for lie below this share of their range.
    low = F.col("pick") / 2.0**64 + 0.5 <= 2 * rows_per_language / F.col("n")
    ranked = keys.join(F.broadcast(sizes), "lang").where(low).select("lang", "pick").distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("pick"))).where(F.col("place") <= rows_per_language)
    sample = ranked.orderBy("place", "lang").limit(max_rows).select("lang", "pick")
    texts = docs.select("lang", F.xxhash64("doc_id").alias("pick"), "text").join(F.broadcast(sample), ["lang", "pick"])

    @F.pandas_udf("binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        letters = _letters()
        for texts in batches:
            rows = (profile(text, letters) for text in texts)
            yield pd.Series([None if row is None else row.astype(np.float32).tobytes() for row in rows], dtype=object)

    rows = texts.select(_family("lang").alias("family"), "lang", described("text").alias("row"))
    levels = F.inline(F.array(F.struct(F.lit("").alias("level"), F.col("family").alias("label")), F.struct(F.col("family").alias("level"), F.col("lang").alias("label"))))

    def trained(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        group = group[group["row"].notna()]
        x = np.frombuffer(b"".join(group["row"]), np.float32).reshape(-1, _WIDTH)
        labels = sorted(group["label"].unique())
        found = []
        for i, a in enumerate(labels):
            # A label without a partner still has to be known.
            for b in labels[i + 1 :] or ([None] if len(labels) == 1 else []):
                used = group["label"].isin([a, b]).to_numpy()
                weights = np.zeros(_WIDTH) if b is None else separator(x[used], np.where(group["label"][used] == a, 1.0, -1.0))
                found.append((key[0], a, b, weights.astype(np.float32).tobytes()))
        return pd.DataFrame(found, columns=["level", "a", "b", "weights"])

    decided = rows.select("row", levels).groupBy("level").applyInPandas(trained, "level string, a string, b string, weights binary").collect()
    choices = {}
    for level in {row.level for row in decided}:
        own = [row for row in decided if row.level == level]
        labels = sorted({label for row in own for label in (row.a, row.b) if label is not None})
        own = [row for row in own if row.b is not None]
        weights = np.frombuffer(b"".join(row.weights for row in own), np.float32).reshape(-1, _WIDTH)
        choices[level] = Choice(labels, [(labels.index(row.a), labels.index(row.b)) for row in own], weights)
    return LanguageModel(choices)


def language(model: LanguageModel, text: Column | str) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of each whole text.

    Null texts, texts without letters and all texts under a model that learned
    no language give ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for texts in batches:
            yield pd.DataFrame([model.predict(profile(text, letters)) for text in texts], columns=["lang_pred", "score"])

    return predicted(text)
