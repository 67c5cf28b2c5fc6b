"""Batch uniqueness: decide which changes in a batch may claim unique values.

A change claims one value per unique key (a name, a slug, an email ...).  It
is refused when a value is already held in the opening table by another
row, or was claimed by an *earlier accepted* change of the same batch.  A
refused change claims nothing, so later changes may still take its values.

Because acceptance depends on earlier acceptances, this is decided in
rounds, all as set operations: per key value, find the earliest accepted
and the earliest still-open claimant.  An open change is refused as soon as
an earlier accepted change holds one of its values, and accepted once no
earlier accepted or open change shares any of its values.  The earliest
open change always settles, so the rounds end; each round's state is
checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage


def _claims(changes: DataFrame, order: str, keys: list[str]) -> DataFrame:
    """Unpivot to ``(order, key, value)`` rows, one per non-null claimed value."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("value")) for k in keys])
    ).alias("claim")
    return changes.select(F.col(order).alias("_order"), stack).select(
        "_order", F.col("claim.key").alias("key"), F.col("claim.value").alias("value")
    ).where(F.col("value").isNotNull())


def resolve_claims(
    changes: DataFrame,
    order: str,
    keys: list[str],
    opening_clash: Column | None = None,
) -> DataFrame:
    """``(order, accepted, clash_keys)`` for every change.

    ``order`` is a unique column giving the batch order.  ``opening_clash`` is
    a boolean column on ``changes`` that is true when the change collides
    with the opening table (such changes are refused outright).
    ``clash_keys`` lists, for refused changes, the keys whose value was held
    in the opening table or by an earlier accepted change.
    """
    base = changes.select(
        F.col(order).alias("_order"),
        (F.coalesce(opening_clash, F.lit(False)) if opening_clash is not None else F.lit(False)).alias("_opening"),
    )
    claims = cut_lineage(_claims(changes, order, keys))
    has_claim = claims.select("_order").distinct().withColumn("_has_claim", F.lit(True))
    # Refused outright on an opening clash; a change claiming nothing is accepted.
    state = base.join(has_claim, "_order", "left").select(
        "_order",
        F.when(F.col("_opening"), F.lit("rejected"))
        .when(F.col("_has_claim").isNull(), F.lit("accepted"))
        .alias("decision"),
    )
    state = cut_lineage(state)
    open_before = None
    while open_count := state.where(F.col("decision").isNull()).count():
        if open_count == open_before:
            raise RuntimeError(f"batch uniqueness settled none of {open_count} changes in a round")
        open_before = open_count
        live = claims.join(state.where(F.coalesce(F.col("decision"), F.lit("open")) != "rejected"), "_order")
        firsts = live.groupBy("key", "value").agg(
            F.min(F.when(F.col("decision") == "accepted", F.col("_order"))).alias("_acc_min"),
            F.min(F.when(F.col("decision").isNull(), F.col("_order"))).alias("_open_min"),
        )
        earlier_accepted = F.coalesce(F.col("_acc_min") < F.col("_order"), F.lit(False))
        earlier_open = F.coalesce(F.col("_open_min") < F.col("_order"), F.lit(False))
        verdict = (
            live.where(F.col("decision").isNull())
            .join(firsts, ["key", "value"])
            .groupBy("_order")
            .agg(F.max(earlier_accepted).alias("_blocked"), F.max(earlier_accepted | earlier_open).alias("_waiting"))
        )
        step = verdict.select(
            "_order",
            F.when(F.col("_blocked"), F.lit("rejected")).when(~F.col("_waiting"), F.lit("accepted")).alias("_new"),
        )
        state = state.join(step, "_order", "left").select(
            "_order", F.coalesce(F.col("decision"), F.col("_new")).alias("decision")
        )
        state = cut_lineage(state)
    accepted = state.where(F.col("decision") == "accepted").select("_order")
    return _explain(claims, state, accepted, base, order)


def _explain(claims: DataFrame, state: DataFrame, accepted: DataFrame, base: DataFrame, order: str) -> DataFrame:
    """Attach, for refused changes, the keys held by an earlier accepted change."""
    acc_claims = claims.join(accepted, "_order").groupBy("key", "value").agg(F.min("_order").alias("_holder"))
    blocked = (
        claims.join(state.where(F.col("decision") == "rejected"), "_order")
        .join(acc_claims, ["key", "value"])
        .where(F.col("_holder") < F.col("_order"))
        .groupBy("_order")
        .agg(F.collect_set("key").alias("_batch_keys"))
    )
    out = state.join(blocked, "_order", "left").join(base, "_order")
    return out.select(
        F.col("_order").alias(order),
        (F.col("decision") == "accepted").alias("accepted"),
        F.coalesce(F.col("_batch_keys"), F.array().cast("array<string>")).alias("clash_keys"),
    )
