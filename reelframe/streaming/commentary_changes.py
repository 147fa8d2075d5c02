"""Update the commentaries table from requests that may be duplicated or arrive out of order.

State is stored alongside the catalog in the narrow ``seen_requests`` table, which records every
processed ``seq``, the commentary it targeted and the fields it set.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelframe.catalog import Catalog, commit_catalog, utc_now
from reelframe.jobs.changes import REJECTED_REQUESTS
from reelframe.operators.changes import build_change_set
from reelframe.operators.decisions import Decisions, decide_requests
from reelframe.operators.requests import is_type_sql
from reelframe.plans.joins import skew_join, prefilter_by_keys
from reelframe.plans.merging import TableChange, last_non_null_per_key
from reelframe.plans.staging import stage
from reelframe.schemas import COMMENTARY_FIELDS
from reelframe.sources.snapshots import Snapshot
from reelframe.streaming.runner import start_merge_query

SEEN_REQUESTS = "seen_requests"

_COMMENTARY_REQUEST_TYPES = (
    "create_commentary",
    "patch_commentary",
    "delete_commentary",
)
_STARTED_AT_KEY = "commentary_stream_started_at"


def _build_seen_requests(decisions: Decisions) -> DataFrame:
    is_accepted_patch = "outcome = 'ok' AND request_type = 'patch_commentary'"
    return decisions.requests.selectExpr(
        "seq",
        "request_type",
        "row_id AS commentary_id",
        *(
            f"{is_accepted_patch} AND {field} IS NOT NULL AS sets_{field}"
            for field in COMMENTARY_FIELDS
        ),
    )


def _drop_stale_patch_fields(
    decisions: Decisions, seen_requests: DataFrame
) -> DataFrame:
    """Return the batch's patches, nulling fields set by a higher ``seq`` in an earlier batch."""
    patches = decisions.accepted("patch_commentary")
    latest_seqs = (
        prefilter_by_keys(seen_requests, patches, "commentary_id")
        .groupBy("commentary_id")
        .agg(
            *(
                F.expr(f"max(if(sets_{field}, seq, NULL)) AS {field}_seq")
                for field in COMMENTARY_FIELDS
            )
        )
    )
    effective_patches = skew_join(
        patches, latest_seqs, "commentary_id", "left"
    ).withColumns(
        {
            field: F.expr(f"if({field}_seq > seq, NULL, {field})")
            for field in COMMENTARY_FIELDS
        }
    )
    return stage(
        last_non_null_per_key(
            effective_patches, "commentary_id", COMMENTARY_FIELDS, "seq"
        )
    )


def merge_requests(snapshot: Snapshot, requests: DataFrame) -> Snapshot:
    """Apply the commentary requests that have not been processed yet.

    Requests are validated against the commentaries table as of the start of the stream, so the
    result is independent of arrival order: deletes are final, and rows created by the stream
    cannot be patched or deleted.
    """
    start_version = snapshot.properties.get(_STARTED_AT_KEY, snapshot.version)
    initial_catalog = Catalog.from_snapshot(
        Snapshot.open(snapshot.spark, snapshot.location, start_version)
    )
    current_catalog = Catalog.from_snapshot(snapshot)
    rollback = {
        "commentaries": TableChange(inserts=initial_catalog.commentaries, truncate=True)
    }
    catalog = current_catalog.after(rollback, current_catalog.id_marks)
    seen_requests = (
        snapshot.read(SEEN_REQUESTS) if SEEN_REQUESTS in snapshot.tables else None
    )
    if seen_requests is not None:
        requests = requests.join(
            prefilter_by_keys(seen_requests, requests, "seq"), "seq", "anti"
        )

    decisions = decide_requests(catalog, requests, _COMMENTARY_REQUEST_TYPES)
    changes, id_marks = build_change_set(catalog, decisions, utc_now())
    if seen_requests is not None and "patch_commentary" in decisions.accepted_types:
        changes["commentaries"] = replace(
            changes["commentaries"],
            patches=_drop_stale_patch_fields(decisions, seen_requests),
        )
    log_changes = {
        SEEN_REQUESTS: TableChange(inserts=_build_seen_requests(decisions)),
        REJECTED_REQUESTS: TableChange(inserts=decisions.rejected()),
    }
    return commit_catalog(
        snapshot, changes | log_changes, id_marks, **{_STARTED_AT_KEY: start_version}
    )


def stream_commentary_changes(
    requests: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge incoming commentary creates, patches and deletes into the stored catalog."""
    commentary_requests = requests.filter(is_type_sql(_COMMENTARY_REQUEST_TYPES))
    return start_merge_query(
        commentary_requests,
        location,
        "commentary_changes",
        merge_requests,
        trigger_interval,
    )
