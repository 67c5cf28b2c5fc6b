"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Rows of a group stand in ascending order of their id.  No sort finds that
order: the ids of each group are merged into bitmaps of 64 ids, a directory of
population counts is laid over them in steps of 15 bits, and the rank of an id is
the count before its bitmap plus the bits below its own.  Nodes are then reduced
eight at a time: a node's position names its parent and its slot there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage

SLOTS = 8
_WORD_BITS = 6
_DIRECTORY_BITS = 15
# The bitmap of rows without an id comes before that of the smallest id.
_NO_ID = -(1 << (63 - _WORD_BITS)) - 1


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)))


def _group(value: Column) -> Column:
    """A group's value as a text that is never null; null comes first, others stay in byte order."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def _bitmap(doc_id: Column) -> Column:
    return F.coalesce(F.shiftright(doc_id, _WORD_BITS), F.lit(_NO_ID))


def _bit(doc_id: Column) -> Column:
    return F.coalesce(doc_id.bitwiseAND((1 << _WORD_BITS) - 1), F.lit(0)).cast("int")


def rank_directory(rows: DataFrame) -> DataFrame:
    """Bitmaps of the ids in each group: ``part, word, bits, before, size``.

    ``rows`` has ``part, doc_id``.  ``before`` counts the distinct ids of the
    group in earlier bitmaps, ``size`` those of the whole group.  Each count is
    summed within its directory entry, which has at most 32,768 bitmaps or
    entries below it.
    """
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("doc_id")))
    words = rows.groupBy("part", _bitmap(F.col("doc_id")).alias("word")).agg(F.bit_or(one).alias("bits"))
    levels = [cut_lineage(words.withColumn("n", F.bit_count("bits").cast("long")))]
    for _ in range(3):
        levels.append(levels[-1].groupBy("part", F.shiftright("word", _DIRECTORY_BITS).alias("word")).agg(F.sum("n").alias("n")))
    earlier = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = levels.pop().select("part", "word", earlier("part").alias("before"), F.sum("n").over(Window.partitionBy("part")).alias("size"))
    for level in reversed(levels):
        above = counted.select("part", F.col("word").alias("above"), F.col("before").alias("base"), "size")
        inner = level.withColumn("above", F.shiftright("word", _DIRECTORY_BITS)).withColumn("within", earlier("part", "above"))
        counted = inner.join(above, ["part", "above"]).withColumn("before", F.col("base") + F.col("within")).drop("above", "base", "within", "n")
    return counted


def with_positions(rows: DataFrame) -> DataFrame:
    """``rows`` (``part, doc_id, ...``) with ``position`` of the id in its group, from 0, and the group's ``size``."""
    below = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), _bit(F.col("doc_id")))))
    ranked = rows.withColumn("word", _bitmap(F.col("doc_id"))).join(rank_directory(rows), ["part", "word"])
    return ranked.withColumn("position", F.col("before") + F.bit_count(below)).drop("word", "bits", "before")


@dataclass
class Tree:
    """``roots``: ``part, node``.  ``levels``: the runs of each level from the leaves up, ``part, run, slots, size``."""

    roots: DataFrame
    levels: list[DataFrame]


def build_tree(nodes: DataFrame) -> Tree:
    """Reduce ``nodes`` (``part, position, node, size``) by eights until each group has one node.

    Of several nodes at one position the smallest digest counts.
    """
    levels = []
    while levels == [] or not nodes.where("size > 1").isEmpty():
        slot = F.pmod("position", F.lit(SLOTS))
        slots = [F.min(F.when(slot == i, F.col("node"))).alias(f"slot{i}") for i in range(SLOTS)]
        runs = nodes.groupBy("part", F.shiftright("position", 3).alias("run")).agg(F.first("size").alias("size"), *slots)
        runs = cut_lineage(runs.select("part", "run", "size", F.array_compact(F.array(*(f"slot{i}" for i in range(SLOTS)))).alias("slots")))
        levels.append(runs)
        # A group that is down to one node keeps it as it is.
        parent = F.when(F.col("size") > 1, digest(F.array_join("slots", ""))).otherwise(F.col("slots")[0])
        nodes = runs.select("part", F.col("run").alias("position"), parent.alias("node"), F.ceil(F.col("size") / SLOTS).alias("size"))
    return Tree(nodes.select("part", "node"), levels)


def _step(position: Column) -> Column:
    """The siblings before and after the node at ``position`` of its run, or an empty list where it has no parent."""
    slot = F.pmod(position, F.lit(SLOTS)).cast("int")
    sides = F.struct(F.array_join(F.slice("slots", F.lit(1), slot), "").alias("left"), F.array_join(F.slice("slots", slot + 2, F.lit(SLOTS)), "").alias("right"))
    return F.when(F.col("size") > 1, F.array(sides)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))


def add_paths(nodes: DataFrame, tree: Tree, tops: DataFrame) -> DataFrame:
    """``nodes`` (``part, position, ...``) with ``path``, the siblings on the way up from the leaves to the root.

    ``tops`` has ``part, path`` and further columns, which are handed down: what
    follows above each group's root.
    """
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for level in reversed(tree.levels[1:]):
        here = level.join(above, ["part", "run"])
        place = F.explode(F.sequence(F.lit(0), F.size("slots") - 1))
        kept = [c for c in above.columns if c not in ("part", "run", "path")]
        here = here.select("part", "run", "size", "slots", "path", *kept, place.alias("slot")).withColumn("run", F.col("run") * SLOTS + F.col("slot"))
        above = here.select("part", "run", F.concat(_step(F.col("slot")), "path").alias("path"), *kept)
    first = tree.levels[0].join(above, ["part", "run"])
    joined = nodes.drop("size").withColumn("run", F.shiftright("position", 3)).join(first, ["part", "run"])
    return joined.withColumn("path", F.concat(_step(F.col("position")), "path")).drop("run", "slots", "size")


def build_manifest(rows: DataFrame) -> DataFrame:
    """``rows`` (``part, doc_id, leaf, ...``) with their group's ``subroot``, the ``root`` of all and the ``path`` there.

    ``part`` may be null and comes first then.  An id is one leaf: rows repeated
    in full share it, and of rows that differ under one id, or lack an id, only
    the one with the smallest digest can be verified.
    """
    placed = cut_lineage(with_positions(rows.withColumn("part", _group(F.col("part")))))
    tree = build_tree(placed.select("part", "position", F.col("leaf").alias("node"), "size"))
    # One row for each group.
    groups = tree.roots.select("part", F.col("node").alias("subroot"), (F.row_number().over(Window.orderBy("part")) - 1).cast("long").alias("position"))
    groups = cut_lineage(groups.withColumn("size", F.count("*").over(Window.partitionBy())))
    upper = groups.select(F.lit("").alias("part"), "position", F.col("subroot").alias("node"), "size", F.col("part").alias("group"))
    forest = build_tree(upper)
    top = forest.roots.select("part", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = add_paths(upper, forest, top).select(F.col("group").alias("part"), F.col("node").alias("subroot"), "root", "path")
    return add_paths(placed, tree, tops)


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf and its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(path: Column | str = "path") -> Column:
    """Digest of all siblings of a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def verify(manifest: DataFrame, changed: Column | str) -> DataFrame:
    """``manifest`` with ``folded_root``, which a leaf as found (``changed``) leads to, and whether it is the root."""
    return manifest.withColumn("folded_root", fold(changed)).withColumn("verified", F.col("folded_root") == F.col("root"))
