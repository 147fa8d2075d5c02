"""Distributed row numbers and running totals that never move a table or hot group into one task.

Rows are range-partitioned, numbered within each partition and offset by the size of the preceding
partitions. The sorted rows are checkpointed, so executor loss cannot change partition boundaries.
Every ``order_by`` must define a total order, with no ties between rows.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.plans.joins import Keys, as_key_list, skew_join
from reelframe.plans.staging import freeze_measured, stage

Order = Sequence[str | Column]

# Groups with more rows than this are numbered across tasks instead of in one window partition.
HOT_GROUP_THRESHOLD = 50_000

# If hot groups exceed this fraction of all rows, staging them costs more than a second scan.
_MAX_STAGED_SHARE = 1 / 3

# monotonically_increasing_id() puts the row counter in this many low bits, below the partition ID.
_COUNTER_BITS = 33
_RANGE_ID_SQL = f"int(shiftright(_slot, {_COUNTER_BITS}))"


def _range_partition_with_offsets(
    df: DataFrame, order_by: Order, weights: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str], dict[str, int]]:
    """Return the sorted rows and, per weight, SQL for its partition offset and its grand total."""
    sum_exprs = {
        name: f"coalesce(sum({weight}), 0)" for name, weight in weights.items()
    }
    sorted_df, metrics = freeze_measured(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id()),
        last_range=f"max({_RANGE_ID_SQL})",
        **sum_exprs,
    )
    preceding_partitions = range(metrics["last_range"] or 0)
    sizes = {}
    if preceding_partitions:
        partition_sums_df = sorted_df.groupBy(F.expr(f"{_RANGE_ID_SQL} AS _range")).agg(
            *(F.expr(f"{sum_expr} AS {name}") for name, sum_expr in sum_exprs.items())
        )
        sizes = {row["_range"]: row for row in partition_sums_df.collect()}
    offsets = {}
    for name in weights:
        prefix_sums = accumulate(
            (sizes[i][name] if i in sizes else 0 for i in preceding_partitions),
            initial=0,
        )
        offsets[name] = (
            f"array({', '.join(f'{offset}L' for offset in prefix_sums)})[{_RANGE_ID_SQL}]"
        )
    return sorted_df, offsets, {name: metrics[name] for name in weights}


def number_rows_after(
    df: DataFrame, order_by: Order, output_col: str, start_after: int
) -> tuple[DataFrame, int]:
    """Add bigint row numbers from ``start_after + 1``. Also return the last number assigned."""
    sorted_df, offsets, totals = _range_partition_with_offsets(
        df, order_by, {output_col: "1"}
    )
    row_number_sql = (
        f"{offsets[output_col]} + _slot % {1 << _COUNTER_BITS} + {start_after + 1}"
    )
    return (
        sorted_df.withColumn(output_col, F.expr(row_number_sql)).drop("_slot"),
        start_after + totals[output_col],
    )


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, starting at 1."""
    return number_rows_after(df, order_by, output_col, 0)[0]


def with_running_totals(
    df: DataFrame, order_by: Order, weights: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive running total for each named SQL weight. Also return the grand totals."""
    sorted_df, offsets, totals = _range_partition_with_offsets(df, order_by, weights)
    window = (
        f"OVER (PARTITION BY {_RANGE_ID_SQL} ORDER BY _slot ROWS UNBOUNDED PRECEDING)"
    )
    running_total_exprs = [
        f"{offsets[name]} + sum({weight}) {window} - ({weight}) AS {name}"
        for name, weight in weights.items()
    ]
    return sorted_df.selectExpr("* EXCEPT (_slot)", *running_total_exprs), totals


def number_rows_per_group(
    df: DataFrame,
    keys: Keys,
    order_by: Order,
    output_col: str = "position",
    *,
    row_count: int | None = None,
    sizes: DataFrame | None = None,
    hot_group_rows: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Add a bigint row number within each group, starting at 1. Keys must not be null.

    Regular groups use a window function; hot groups are detected by a pre-aggregated count and
    range-partitioned. ``df`` is read more than once, so checkpoint it first if it is expensive to
    compute. Passing its ``row_count`` skips the count when no group can be hot.

    For a table too large to checkpoint, also pass ``sizes``, the staged ``count`` of each group.
    This avoids recounting, and hot groups that are a small fraction of the table are read only once.
    """
    keys = as_key_list(keys)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    if row_count is not None and row_count <= hot_group_rows:
        return df.withColumn(output_col, row_number)
    counts_df = df.groupBy(*keys).count() if sizes is None else sizes
    hot_groups_df, metrics = freeze_measured(
        counts_df.filter(f"count > {hot_group_rows}")
    )
    if not metrics["rows"]:
        return df.withColumn(output_col, row_number)

    offsets_df, totals = with_running_totals(hot_groups_df, keys, {"_start": "count"})
    offsets_df = stage(offsets_df.drop("count"))
    regular_df = skew_join(df, offsets_df, keys, "anti").withColumn(
        output_col, row_number
    )
    hot_df = skew_join(df, offsets_df, keys)
    if (
        sizes is not None
        and row_count
        and totals["_start"] <= _MAX_STAGED_SHARE * row_count
    ):
        # Range partitioning reads its input twice, first to sample the partition boundaries.
        hot_df = stage(hot_df)
    numbered_hot_df = number_rows(hot_df, [*keys, *order_by], output_col)
    return regular_df.unionByName(
        numbered_hot_df.withColumn(output_col, F.expr(f"{output_col} - _start")).drop(
            "_start"
        )
    )
