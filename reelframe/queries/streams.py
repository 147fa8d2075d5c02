"""Queries that run a streaming job until all available input is processed and return its output.

Rerunning a job with the same ``out`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from reelframe.catalog import Catalog, init_catalog_from_export
from reelframe.jobs.loading import build_load_summary
from reelframe.jobs.records import record_tables
from reelframe.operators.details import with_song_names
from reelframe.plans.staging import new_staging_path
from reelframe.queries.records import adopt_stored_table, for_stored_table
from reelframe.schemas import BIGINT, COMMENTARY_FIELDS, STRING, struct_of
from reelframe.sources.record_files import DEFAULT_TABLE
from reelframe.sources.snapshots import Snapshot
from reelframe.sources.tables import read_table, stream_table
from reelframe.streaming import (
    activity,
    alerts,
    commentary_changes,
    movie_files,
    records,
)


def stream_movie_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream movie files into a new catalog and return one summary row per title."""
    location = out or new_staging_path(spark, "catalog")
    files = stream_table(spark, data_dir, "movie_files")
    movie_files.stream_movie_files(files, location).awaitTermination()
    snapshot = Snapshot.open(spark, location)
    return with_song_names(
        Catalog.from_snapshot(snapshot), build_load_summary(snapshot)
    ).select(
        "movie_name",
        "release_date",
        "director",
        "files",
        "cast_links",
        "song_names",
        "commentaries",
    )


def stream_record_upserts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert streamed record files into ``yaml_data`` and return the table in its original schema."""
    location = adopt_stored_table(spark, data_dir, out).location
    files = for_stored_table(stream_table(spark, data_dir, "record_files"))
    records.stream_record_upserts(files, location).awaitTermination()
    original = record_tables(Snapshot.open(spark, location, version=1))[DEFAULT_TABLE]
    return record_tables(Snapshot.open(spark, location))[DEFAULT_TABLE].to(
        original.schema
    )


def stream_commentary_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply streamed commentary changes; return each commentary with its stored id or create request."""
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    requests = stream_table(spark, data_dir, "change_requests")
    commentary_changes.stream_commentary_changes(requests, location).awaitTermination()
    snapshot = Snapshot.open(spark, location)
    processed_requests = snapshot.read(
        commentary_changes.SEEN_REQUESTS,
        struct_of(seq=BIGINT, request_type=STRING, commentary_id=BIGINT),
    )
    create_requests = processed_requests.filter(
        "request_type = 'create_commentary'"
    ).select("commentary_id", "seq")
    return (
        snapshot.read("commentaries")
        .join(create_requests, "commentary_id", "left")
        .selectExpr(
            "if(seq IS NULL, commentary_id, NULL) AS stored_commentary_id",
            "seq AS created_by",
            "movie_id",
            "song_id",
            *COMMENTARY_FIELDS,
        )
    )


def stream_change_activity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate streamed change requests into hourly counts by request type."""
    location = out or new_staging_path(spark, "activity")
    requests = stream_table(spark, data_dir, "change_requests")
    activity.stream_change_activity(requests, location).awaitTermination()
    return Snapshot.open(spark, location).read(
        activity.HOURLY_ACTIVITY, activity.ACTIVITY_SCHEMA
    )


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match streamed commentaries against saved searches; return one alert per search and match."""
    location = out or new_staging_path(spark, "alerts")
    alerts.stream_search_alerts(
        stream_table(spark, data_dir, "commentaries"),
        Catalog.from_folder(spark, data_dir),
        read_table(spark, data_dir, "saved_searches"),
        location,
    ).awaitTermination()
    return Snapshot.open(spark, location).read(
        alerts.SEARCH_ALERTS, alerts.ALERT_SCHEMA
    )
