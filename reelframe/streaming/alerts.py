"""Alerts for incoming commentaries that match a saved search."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelframe.catalog import Catalog
from reelframe.operators.saved_searches import find_matching_commentaries
from reelframe.plans.merging import TableChange
from reelframe.schemas import BIGINT, STRING, TIMESTAMP, struct_of
from reelframe.sources.snapshots import Snapshot
from reelframe.streaming.runner import start_merge_query

SEARCH_ALERTS = "search_alerts"

ALERT_SCHEMA = struct_of(
    search_id=BIGINT, commentary_id=BIGINT, movie_name=STRING, created_at=TIMESTAMP
)


def stream_search_alerts(
    commentaries: DataFrame,
    catalog: Catalog,
    searches: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one row to ``search_alerts`` for each matching (saved search, commentary) pair."""
    commentary_searches = searches.filter("route = 'commentaries' AND term <> ''")

    def append_alerts(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        alerts = find_matching_commentaries(
            catalog, batch_df, commentary_searches
        ).select(*ALERT_SCHEMA.names)
        return snapshot.commit({SEARCH_ALERTS: TableChange(inserts=alerts)})

    return start_merge_query(
        commentaries, location, "search_alerts", append_alerts, trigger_interval
    )
