"""Skew-safe joins.

These helpers never force a broadcast. Spark broadcasts a side only after checking its size against
``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans.parallel import estimate_size_bytes, estimate_task_count

Keys = str | Sequence[str]

# Buckets larger than this are self-joined in tiles of about this many members per side.
MEMBERS_PER_TILE = 500


def as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join ``left_df``, which may be skewed on the join key, to ``right_df``.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides
    come directly from a shuffle and no downstream operator relies on the join's partitioning. An
    aggregation on the join key, before or after the join, silently disables this. Also joining on
    the key's hash gives the join its own partitioning, so the split is always possible. The hash
    condition is omitted when ``right_df`` is known to be small enough to broadcast.
    """
    keys = as_key_list(on)
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [f"{key} = {right_aliases[key]}" for key in keys]
    if not is_broadcastable(right_df):
        hash_inputs = [keys[0], right_aliases[keys[0]]]
        if (
            len(
                {
                    df.schema[keys[0]].dataType.simpleString()
                    for df in (left_df, right_df)
                }
            )
            > 1
        ):
            # Equal values of different numeric types (e.g. int and bigint) hash differently.
            hash_inputs = [f"string({expr})" for expr in hash_inputs]
        conditions.append(" = ".join(f"hash({expr})" for expr in hash_inputs))
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def semi_join(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``, which may contain duplicates."""
    return skew_join(df, keys_df.select(*as_key_list(on)).distinct(), on, "semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``keys_df``."""
    return skew_join(df, keys_df.select(*as_key_list(on)).distinct(), on, "anti")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def prefilter_by_keys(table_df: DataFrame, batch_df: DataFrame, on: Keys) -> DataFrame:
    """Filter a large table to the join keys of a small batch during the scan.

    An outer join from the batch would otherwise shuffle the whole table. If the table is small or
    the batch is large there is no benefit, and the table is returned unchanged. The batch is read
    one extra time, so it should be stored, staged or checkpointed.
    """
    if is_broadcastable(table_df):
        return table_df
    keys_df = batch_df.select(*as_key_list(on)).distinct()
    return (
        skew_join(table_df, keys_df, on, "semi")
        if is_broadcastable(keys_df)
        else table_df
    )


def generate_candidate_pairs(
    signatures_df: DataFrame,
    signature_col: str,
    member_col: str,
    lower_if: str = "true",
    tile_members: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Pair members that share a signature, as structs ``a`` and ``b`` ordered by ``member_col``.

    This is the candidate generation step of a similarity join. Callers prefix-filter the signatures
    first, and the SQL predicate ``lower_if`` on ``a`` can shorten that side's prefixes further.
    Large buckets are split into tiles that are processed by separate tasks.
    """
    bucket_sizes_df = signatures_df.groupBy(signature_col).count().filter("count > 1")
    bands_df = bucket_sizes_df.selectExpr(
        signature_col, f"int(ceil(count / {tile_members})) AS _bands"
    )
    tiled_df = skew_join(signatures_df, bands_df, signature_col).selectExpr(
        signature_col,
        f"struct({', '.join(signatures_df.columns)}) AS entry",
        f"pmod(hash({member_col}), _bands) AS own_band",
        "explode(sequence(0, _bands - 1)) AS other_band",
    )
    tile_keys = [signature_col, "band_a", "band_b"]
    left_df = tiled_df.toDF(signature_col, "a", "band_a", "band_b").filter(lower_if)
    right_df = tiled_df.toDF(signature_col, "b", "band_b", "band_a")
    pairs_df = left_df.repartition(estimate_task_count(signatures_df), *tile_keys).join(
        right_df.hint("merge"), tile_keys
    )
    return pairs_df.filter(f"a.{member_col} < b.{member_col}").select("a", "b")
