"""Resolve unique-name conflicts in an ordered log where rows claim and release names.

Whether a claim is accepted depends on which earlier claims were, so the problem is sequential. It
is parallelized by splitting the log into slices of bounded size and iterating to a fixed point.
Each pass derives every slice's starting state from the current decisions, then replays each slice
in order within a single task. Iteration stops when no decision changes, usually after a few passes.

A dependency chain that spans the whole log would need one pass per slice, so when the passes stop
converging, a sequential sweep takes over. Slices up to and including the first changed one are
final and are excluded from later passes. Each pass covers at most twice as many slices as the
previous one finalized, which keeps the total work linear.

To limit skew, a hot row or name is spread across slices and aggregated to one row per slice before
any window function is applied.
"""

from collections import defaultdict
from math import ceil, inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.plans.joins import semi_join, skew_join
from reelframe.plans.merging import last_per_key, union_all
from reelframe.plans.numbering import number_rows_after
from reelframe.plans.staging import stage, stage_with_metrics

# Sentinels: the ``gone_at`` of a row that is never deleted, and a ``seq`` before all others.
MAX_SEQ = (1 << 63) - 1
_MIN_SEQ = -(1 << 63)

MIN_SLICE_CLAIMS = 2_000
MAX_SLICE_CLAIMS = 200_000


def _find_conflicting_claims(claims: DataFrame, initial: DataFrame) -> DataFrame:
    """Return the claims of rows that share a claimed or held name with another row.

    All other claims are always accepted.
    """
    name_usages = claims.drop("seq").unionByName(initial)
    duplicate_names = name_usages.groupBy("name_key").count().where("count > 1")
    return semi_join(
        claims, skew_join(name_usages, duplicate_names, "name_key", "semi"), "holder"
    )


def _with_slice_start_state(claims: DataFrame, initial: DataFrame) -> DataFrame:
    """Add the state at the start of each claim's slice, based on the ``accepted`` claims.

    ``name_before`` is the name held by the claiming row. ``taken_until`` is the ``seq`` until which
    the claimed name is held by rows that make no claim in this slice.
    """
    events = claims.unionByName(
        initial.selectExpr("*", "-1 AS slice", "0 AS seq", "true AS accepted")
    )
    holder_slices = events.groupBy("holder", "slice", "gone_at").agg(
        F.expr("max_by(name_key, seq) FILTER (WHERE accepted) AS won")
    )
    holder_window = "PARTITION BY holder ORDER BY slice"
    holder_slices = holder_slices.selectExpr(
        "*",
        f"lag(won) IGNORE NULLS OVER ({holder_window}) AS name_before",
        f"lead(slice) OVER ({holder_window}) AS next_visit",
    )
    hold_intervals = holder_slices.selectExpr(
        "coalesce(won, name_before) AS name_key",
        "slice + 1 AS slice",
        "next_visit",
        "if(next_visit IS NULL, gone_at, NULL) AS gone_at",
    )
    name_slices = (
        hold_intervals.unionByName(
            claims.select("name_key", "slice"), allowMissingColumns=True
        )
        .groupBy("name_key", "slice")
        .agg(F.expr("max(next_visit) AS next_visit"), F.expr("max(gone_at) AS gone_at"))
    )
    running_window = "OVER (PARTITION BY name_key ORDER BY slice)"
    name_state = name_slices.selectExpr(
        "name_key",
        "slice",
        f"""CASE WHEN max(next_visit) {running_window} > slice THEN {MAX_SEQ}L
                 ELSE coalesce(max(gone_at) {running_window}, {_MIN_SEQ}L)
            END AS taken_until""",
    )
    holder_state = holder_slices.select("holder", "slice", "name_before")
    return claims.join(holder_state, ["holder", "slice"]).join(
        name_state, ["name_key", "slice"]
    )


def _resolve_slice(claims: pd.DataFrame) -> pd.DataFrame:
    claims = claims.sort_values("seq")
    name_by_holder = dict(zip(claims.holder, claims.name_before, strict=True))
    holders_by_name = defaultdict(dict)
    for claim in claims.itertuples():
        holders_by_name[claim.name_before][claim.holder] = claim.gone_at
    decisions = []
    for claim in claims.itertuples():
        holders = holders_by_name[claim.name_key]
        is_free = claim.taken_until <= claim.seq and all(
            end < claim.seq for end in holders.values()
        )
        decisions.append(is_free or claim.holder in holders)
        if is_free:
            del holders_by_name[name_by_holder[claim.holder]][claim.holder]
            name_by_holder[claim.holder] = claim.name_key
            holders_by_name[claim.name_key] = {claim.holder: claim.gone_at}
    return claims.assign(accepted=decisions)


def _decide_pass(
    claims: DataFrame, initial: DataFrame, slices: range
) -> tuple[DataFrame, int, int]:
    """Run one pass over ``slices``.

    Returns the re-evaluated claims, the number of changed decisions and the first unresolved slice.
    """
    with_state = _with_slice_start_state(claims, initial).withColumn(
        "assumed", F.col("accepted")
    )
    by_slice = with_state.repartition(len(slices), "slice").groupBy("slice")
    evaluated, metrics = stage_with_metrics(
        by_slice.applyInPandas(_resolve_slice, with_state.schema),
        overturned="count_if(accepted <> assumed)",
        unsure=f"coalesce(min(if(accepted <> assumed, slice + 1, NULL)), {slices.stop})",
    )
    return evaluated.select(*claims.columns), metrics["overturned"], metrics["unsure"]


def _update_name_holders(holders: DataFrame, resolved_claims: DataFrame) -> DataFrame:
    """Return each holder's name after applying the accepted ``resolved_claims``."""
    initial_events = holders.withColumn("seq", F.lit(_MIN_SEQ))
    events = initial_events.unionByName(
        resolved_claims.where("accepted").select(*initial_events.columns)
    )
    return last_per_key(events, "holder", "seq").drop("seq")


def _resolve_slices_in_order(
    claims: DataFrame, initial: DataFrame, slices: range
) -> list[DataFrame]:
    """Resolve the slices in a sequential sweep.

    A held name is loaded when the sweep reaches its first use and dropped after its last, so each
    pass reads only its own slices and the names that are still needed.
    """
    name_ranges = claims.groupBy("name_key").agg(
        F.expr("min(slice) AS first_wanted"), F.expr("max(slice) AS last_wanted")
    )
    holder_starts = claims.groupBy("holder").agg(F.expr("min(slice) AS first_active"))
    pending_holders = (
        skew_join(initial, name_ranges, "name_key")
        .join(holder_starts, "holder", "left")
        .selectExpr(
            *initial.columns,
            "last_wanted",
            "least(first_wanted, first_active) AS slice",
        )
    )
    pending_holders = stage(pending_holders, partition_by="slice")
    claims = stage(
        skew_join(claims, name_ranges.drop("first_wanted"), "name_key"),
        partition_by="slice",
    )

    holders = pending_holders.drop("slice").limit(0)
    resolved = []
    start = slices.start
    batch_size = 2
    while start < slices.stop:
        batch = range(start, min(start + batch_size, slices.stop))
        in_batch = f"slice >= {batch.start} AND slice < {batch.stop}"
        new_holders = pending_holders.where(in_batch)
        evaluated, _, first_unresolved = _decide_pass(
            claims.where(in_batch),
            holders.unionByName(new_holders.drop("slice")),
            batch,
        )
        resolved.append(evaluated.where(f"slice < {first_unresolved}"))
        loaded_holders = holders.unionByName(
            new_holders.where(f"slice < {first_unresolved}").drop("slice")
        )
        holders = stage(
            _update_name_holders(loaded_holders, resolved[-1]).where(
                f"last_wanted >= {first_unresolved}"
            )
        )
        start, batch_size = first_unresolved, 2 * (first_unresolved - start)
    return resolved


def find_rejected_claims(
    claims: DataFrame, initial: DataFrame, max_slice_claims: int = MAX_SLICE_CLAIMS
) -> DataFrame:
    """Return the ``seq`` of each claim to a name held only by other live rows at that point.

    Args:
        claims: ``seq``, the claiming ``holder``, the requested ``name_key``, and ``gone_at``, the
            later ``seq`` at which the holder is deleted.
        initial: ``holder``, ``name_key`` and ``gone_at`` of the names held before the first claim.
            It is read in every pass.
    """
    numbered, num_claims = number_rows_after(
        _find_conflicting_claims(claims, initial), ["seq"], "turn", 0
    )
    parallelism = claims.sparkSession.sparkContext.defaultParallelism
    slice_size = min(
        max(ceil(num_claims / parallelism), MIN_SLICE_CLAIMS), max_slice_claims
    )
    slices = range(ceil(num_claims / slice_size))
    claims = numbered.selectExpr(
        "* EXCEPT (turn)", f"(turn - 1) DIV {slice_size} AS slice", "true AS accepted"
    )
    first_unresolved = 0
    num_changed = inf
    prev_num_changed = inf
    while first_unresolved < slices.stop and 2 * num_changed <= prev_num_changed:
        prev_num_changed = num_changed
        claims, num_changed, first_unresolved = _decide_pass(claims, initial, slices)
    resolved = [claims.where(f"slice < {first_unresolved}")]
    if first_unresolved < slices.stop:
        unresolved = claims.where(f"slice >= {first_unresolved}")
        resolved += _resolve_slices_in_order(
            unresolved,
            _update_name_holders(initial, resolved[0]),
            slices[first_unresolved:],
        )
    return union_all([df.where("NOT accepted").select("seq") for df in resolved])
