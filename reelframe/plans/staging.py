"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelframe.session import overriding
from reelframe.sources.filesystem import SharedPath
from reelframe.sources.tables import read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_lock = threading.Lock()
_staged_in_scope: ContextVar[list[SharedPath] | None] = ContextVar(
    "staged", default=None
)


def get_staging_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelframe-"))
        return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def freeze(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, truncating its lineage."""
    get_staging_dir(rows.sparkSession)
    # A checkpoint keeps its source's attribute IDs, which can break a join back to that source.
    return rows.toDF(*rows.columns).checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    This is slightly more expensive than ``freeze``, but later reads benefit from column pruning,
    and Spark gets accurate size statistics for broadcast decisions. The table is deleted when the
    enclosing ``scratch_scope`` exits or, outside a scope, when the application ends.
    """
    spark = rows.sparkSession
    location = new_staging_path(spark, "staged")
    rows.write.parquet(location, partitionBy=partition_by)
    staged_path = SharedPath(spark, location)
    scope_paths = _staged_in_scope.get()
    if scope_paths is None:
        staged_path.delete_on_exit()
    else:
        scope_paths.append(staged_path)
    return read_parquet(spark, [location], rows.schema)


def freeze_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``freeze``, collecting the row count (``"rows"``) and SQL aggregates in the same pass."""
    return _save_with_metrics(freeze, rows, aggregates)


def stage_with_metrics(
    rows: DataFrame, partition_by: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``stage``, collecting the row count (``"rows"``) and SQL aggregates in the same pass."""
    return _save_with_metrics(
        partial(stage, partition_by=partition_by), rows, aggregates
    )


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_exprs = (
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **aggregates}.items()
    )
    return save(rows.observe(observation, *metric_exprs)), observation.get


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as each action ends, rather than on garbage collection.

    Use this for actions whose results are staged, since their shuffle output is never read again.
    """
    return overriding(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables staged inside the block on exit, so they do not accumulate in long-running jobs.

    Yields a variant of ``stage`` for results that must outlive the block.
    """
    stage_in_outer_scope = partial(copy_context().run, stage)
    staged_paths: list[SharedPath] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield stage_in_outer_scope
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            path.delete()
