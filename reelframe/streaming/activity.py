"""Hourly counts of write requests, deduplicated by ``seq``.

Late requests always count toward their event-time hour, so state cannot be evicted by a watermark.
To keep it small, the state is a set of ``seq`` values per hour, request type and block of
consecutive values: about eight bytes per request, in groups of bounded size, stored on disk. Unlike
``dropDuplicates``, set aggregation also removes duplicates of a hot key before the shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelframe.operators.requests import IS_INVALID
from reelframe.plans.joins import semi_join
from reelframe.plans.merging import build_upsert
from reelframe.plans.staging import stage
from reelframe.schemas import BIGINT, STRING, TIMESTAMP, struct_of
from reelframe.sources.snapshots import Snapshot
from reelframe.streaming.runner import start_merge_query

HOURLY_ACTIVITY = "hourly_activity"
BLOCK_ACTIVITY = "block_activity"

SEQS_PER_BLOCK = 1 << 16

ACTIVITY_SCHEMA = struct_of(
    hour_start=TIMESTAMP,
    request_type=STRING,
    **dict.fromkeys(("requests", "invalid", "first_seq", "last_seq"), BIGINT),
)

_ACTIVITY_KEY_COLUMNS = ["hour_start", "request_type"]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Built from timestamp fields because date_trunc would convert through the session time zone.
_HOUR_START_EXPR = """make_timestamp_ntz(
    year(requested_at), month(requested_at), day(requested_at), hour(requested_at), 0, 0)"""


def _aggregate_block_activity(requests: DataFrame) -> DataFrame:
    keyed_requests = requests.selectExpr(
        f"{_HOUR_START_EXPR} AS hour_start",
        "request_type",
        f"seq DIV {SEQS_PER_BLOCK} AS block",
        "seq",
        f"if({IS_INVALID}, seq, NULL) AS invalid_seq",
    )
    return keyed_requests.groupBy(*_ACTIVITY_KEY_COLUMNS, "block").agg(
        F.expr("size(collect_set(seq)) AS requests"),
        F.expr("size(collect_set(invalid_seq)) AS invalid"),
        F.expr("min(seq) AS first_seq"),
        F.expr("max(seq) AS last_seq"),
    )


def _upsert_activity(snapshot: Snapshot, updated: DataFrame) -> Snapshot:
    """Upsert the blocks changed by a micro-batch and recompute the affected hourly totals."""
    updated = stage(updated)
    block_upsert = build_upsert(updated, [*_ACTIVITY_KEY_COLUMNS, "block"])
    existing_blocks = semi_join(
        snapshot.read(BLOCK_ACTIVITY, updated.schema), updated, _ACTIVITY_KEY_COLUMNS
    )
    by_hour = block_upsert.apply(existing_blocks).groupBy(*_ACTIVITY_KEY_COLUMNS)
    hourly_totals = by_hour.agg(
        F.expr("sum(requests) AS requests"),
        F.expr("sum(invalid) AS invalid"),
        F.expr("min(first_seq) AS first_seq"),
        F.expr("max(last_seq) AS last_seq"),
    )
    return snapshot.commit(
        {
            BLOCK_ACTIVITY: block_upsert,
            HOURLY_ACTIVITY: build_upsert(hourly_totals, _ACTIVITY_KEY_COLUMNS),
        }
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def stream_change_activity(
    requests: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_activity``, updating only the hours affected by each micro-batch."""
    with _use_rocksdb_state_store(requests.sparkSession):
        block_activity = _aggregate_block_activity(requests)
        return start_merge_query(
            block_activity,
            location,
            "change_activity",
            _upsert_activity,
            trigger_interval,
            "update",
        )
