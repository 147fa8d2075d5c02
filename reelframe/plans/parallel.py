"""Helpers for running Spark actions concurrently and choosing partition counts."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8
MIN_BYTES_PER_TASK = 1 << 20
SHARD_BYTES_SETTING = "spark.reelframe.shard.bytes"
SHARD_BYTES = 8 << 20

# Spark creates an input split for every core once the input reaches this many bytes per core.
_SPLIT_BYTES = 4 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given Spark actions concurrently."""
    return map_concurrently(spark, lambda action: action(), actions)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    Input that is large, or that already has a partition per core, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # getNumPartitions() executes any shuffle in the plan, so only call it on small input.
    if (
        estimate_size_bytes(df) >= num_cores * _SPLIT_BYTES
        or df.rdd.getNumPartitions() >= num_cores
    ):
        return df
    return df.repartition(num_cores, key)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which Spark uses to pick join strategies."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for a compute-heavy stage that should not be coalesced by input size.

    Uses ``spark.sql.shuffle.partitions``, or fewer for small input, but at least one task per core.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    task_count = min(shuffle_partitions, estimate_size_bytes(df) // MIN_BYTES_PER_TASK)
    return max(task_count, spark.sparkContext.defaultParallelism)


def estimate_shard_count(df: DataFrame) -> int:
    """Estimate the task count for a stage that expands its input in memory, such as an explode.

    Uses one task per ``spark.reelframe.shard.bytes`` of the source tables of ``df``, and at least
    one per core, so larger input increases the number of tasks rather than their size. Falls back
    to ``estimate_task_count`` if the input size is unknown.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    if input_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return estimate_task_count(df)
    bytes_per_shard = int(spark.conf.get(SHARD_BYTES_SETTING, str(SHARD_BYTES)))
    return max(
        ceil(input_bytes / bytes_per_shard), spark.sparkContext.defaultParallelism
    )
