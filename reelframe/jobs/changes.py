"""Apply write requests to a stored catalog.

Each run atomically commits the changed tables and two audit logs: ``rejected_requests``, with each
rejection reason, and ``affected_rows``, with the row affected by each accepted request.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelframe.catalog import Catalog, commit_catalog, utc_now
from reelframe.operators.changes import affected_rows, build_change_set
from reelframe.operators.decisions import Decisions, assign_ids, decide_requests
from reelframe.operators.replay import settle_in_order
from reelframe.plans.merging import TableChange
from reelframe.plans.staging import eager_shuffle_cleanup, scratch_scope
from reelframe.sources.snapshots import Snapshot

REJECTED_REQUESTS = "rejected_requests"
AFFECTED_ROWS = "affected_rows"
RESERVED_IDS = "reserved_ids"


@dataclass(frozen=True)
class ChangeResult:
    """The catalog before and after a run, the resulting snapshot, and each request's outcome."""

    before: Catalog
    after: Catalog
    snapshot: Snapshot
    decisions: Decisions


def _commit(
    snapshot: Snapshot,
    catalog: Catalog,
    decisions: Decisions,
    batch_time: datetime | None,
    **properties,
) -> ChangeResult:
    if decisions.last_seq is None:
        return ChangeResult(catalog, catalog, snapshot, decisions)
    with eager_shuffle_cleanup(catalog.spark), scratch_scope():
        changes, watermarks = build_change_set(
            catalog, decisions, batch_time or utc_now()
        )
        audit_logs = {
            REJECTED_REQUESTS: TableChange(inserts=decisions.rejected()),
            AFFECTED_ROWS: TableChange(
                inserts=affected_rows(catalog, decisions, changes)
            ),
        }
        new_snapshot = commit_catalog(
            snapshot, changes | audit_logs, watermarks, **properties
        )
    return ChangeResult(
        catalog, Catalog.from_snapshot(new_snapshot), new_snapshot, decisions
    )


def apply_changes(
    spark: SparkSession,
    requests: DataFrame,
    location: str,
    request_types: Sequence[str] | None = None,
    batch_time: datetime | None = None,
) -> ChangeResult:
    """Apply requests to the stored rows as one batch, optionally filtered by ``request_types``."""
    snapshot = Snapshot.open(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    return _commit(
        snapshot, catalog, decide_requests(catalog, requests, request_types), batch_time
    )


def replay_changes(
    spark: SparkSession,
    change_log: DataFrame,
    location: str,
    batch_time: datetime | None = None,
) -> ChangeResult:
    """Replay a change log with sequential semantics, resuming after the last committed ``seq``."""
    snapshot = Snapshot.open(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    committed_seq = snapshot.properties.get("last_seq")
    pending = (
        change_log
        if committed_seq is None
        else change_log.filter(change_log.seq > committed_seq)
    )
    decisions = decide_requests(
        catalog, pending, settle=partial(settle_in_order, catalog)
    )
    return _commit(
        snapshot, catalog, decisions, batch_time, last_seq=decisions.last_seq
    )


def reserve_ids(spark: SparkSession, requests: DataFrame, location: str) -> DataFrame:
    """Reserve ids for create requests that another system will insert; later batches skip them.

    Ids start after the stored watermarks, or after each table's maximum id if none are stored yet.
    """
    snapshot = Snapshot.open(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    ids, watermarks = assign_ids(
        requests, snapshot.properties.get("id_marks") or catalog.highest_ids
    )
    watermarks = {
        table: max(watermark, catalog.id_marks[table])
        for table, watermark in watermarks.items()
    }
    changes = {RESERVED_IDS: TableChange(inserts=ids, truncate=True)}
    return commit_catalog(snapshot, changes, watermarks).read(RESERVED_IDS)
