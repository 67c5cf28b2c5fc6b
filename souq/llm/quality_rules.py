"""Quality rules whose thresholds follow the data of each language and source.

Documents are measured with built-in functions.  Documents that pass two fixed
base rules feed quantile sketches per language and source.  A threshold lies
beyond the usual values of its group by several times their spread.  Sketches
merge, so the fewer documents a source has, the more its thresholds lean on those
of its language, and a language's on the corpus's.  The thresholds are joined
back to reject outliers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"

# Quantiles that show what is usual, and how many of their distances from the median are still accepted.
_USUAL = (0.2, 0.5, 0.8)
_SPREADS = 5
# Measure: (lower slack, upper slack) beyond that, for groups whose documents are all alike; None leaves that side open.
_MEASURES = {
    "symbols_per_word": (None, 0.1),
    "repeat_share": (None, 0.4),
    "dup_lines_per_word": (None, 0.05),
    "mean_word_chars": (1.5, 2.0),
}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice in ``words``."""

    def covered(hashes: Column) -> Column:
        def marked(order: Column) -> Column:
            same = lambda s, j, by: F.get(order, j + by)["h"].eqNullSafe(s["h"])
            places = F.sort_array(F.transform(F.filter(order, lambda s, j: same(s, j, -1) | same(s, j, 1)), lambda s: s["i"]))
            # Each window covers three words, less those the next one covers too.
            new = lambda p: F.transform(p, lambda i, j: F.least(F.get(p, j + 1) - i, F.lit(3)))
            return F.aggregate(_let(places, new), F.lit(0), lambda total, n: total + n)

        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(order, marked))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(windows, covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return docs.select(
        "doc_id",
        "lang",
        "source",
        _let(F.array_remove(F.split(text, f"{_SPACE}+"), ""), counts).alias("w"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "w.*", "n_symbols", "n_dup_lines")


def _quantiles(prefix: str) -> list[Column]:
    """For every measure the values at ``_USUAL``, as ``<prefix><measure>``."""
    at = lambda m: F.array(*(F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in _USUAL))
    return [at(m).alias(f"{prefix}{m}") for m in _MEASURES]


def _leaning(own: Column, n: Column, wider: Column, fewest: int) -> Column:
    """``own`` quantiles of ``n`` documents, moved towards the ``wider`` ones the fewer they are."""
    return F.zip_with(own, wider, lambda a, b: b + (a - b) * n / (n + fewest))


def thresholds(rated: DataFrame, fewest: int) -> DataFrame:
    """``lang, source, <measure>_low, <measure>_high`` for every pair present, from merged sketches.

    ``rated`` has ``lang, source, base_failed`` and the measures.  At ``fewest``
    documents a group's own values count as much as those of the wider group.
    """
    sketches = rated.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in _MEASURES))
    sketches = cut_lineage(sketches)
    merged = lambda *keys: sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in _MEASURES))
    corpus = merged().select(*_quantiles("corpus_"))  # one row
    languages = merged("lang").select(F.col("lang").alias("_lang"), F.col("n").alias("lang_n"), *_quantiles("lang_"))
    own = sketches.select("lang", "source", "n", *_quantiles("own_"))
    wide = own.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(corpus))
    for m in _MEASURES:
        wide = wide.withColumn(m, _leaning(F.col(f"own_{m}"), F.col("n"), _leaning(F.col(f"lang_{m}"), F.col("lang_n"), F.col(f"corpus_{m}"), fewest), fewest))

    bounds = []
    for m, (below, above) in _MEASURES.items():
        low, middle, high = (F.col(m)[i] for i in range(3))
        bounds.append((F.lit(None).cast("double") if below is None else middle - below - _SPREADS * (middle - low)).alias(f"{m}_low"))
        bounds.append((middle + above + _SPREADS * (high - middle)).alias(f"{m}_high"))
    return wide.select("lang", "source", *bounds)


def judge(docs: DataFrame, *, fewest_words: int = 50, most_repeated: int = 50, fewest_documents: int = 200) -> DataFrame:
    """Counts and verdict of every document.

    ``docs`` has ``doc_id, text, lang, source``.  Returns ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``.
    ``base_failed``: fewer than ``fewest_words`` words, or over ``most_repeated``
    percent of them in repeated windows.  ``kept``: no base rule failed and
    every measure lies within the thresholds of the document's language and
    source.  Null languages and sources are groups of their own; a pair with
    ``fewest_documents`` documents leans on its language's thresholds by half.
    """
    rated = cut_lineage(measure(docs))
    words = F.greatest("n_words", F.lit(1))
    rated = rated.withColumns(
        {
            "base_failed": (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")),
            "symbols_per_word": F.col("n_symbols") / words,
            "repeat_share": F.col("n_repeat_words") / words,
            "dup_lines_per_word": F.col("n_dup_lines") / words,
            "mean_word_chars": F.col("word_chars") / words,
        }
    )
    limits = thresholds(rated, fewest_documents).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = rated.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    outside = reduce(
        lambda a, b: a | b,
        (F.coalesce((F.col(m) < F.col(f"{m}_low")) | (F.col(m) > F.col(f"{m}_high")), F.col(m) > F.col(f"{m}_high"), F.lit(False)) for m in _MEASURES),
    )
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~outside).alias("kept")
    )
