"""Incrementally load movie files into a catalog as they arrive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelframe.catalog import Catalog, commit_catalog
from reelframe.functions.paths import ARRIVAL_ORDER, is_yaml
from reelframe.jobs.loading import (
    LOADED_FILES,
    build_file_log_changes,
    filter_unprocessed_files,
)
from reelframe.operators.loading import CatalogLoad, LoadOptions, stage_files
from reelframe.plans.joins import prefilter_by_keys
from reelframe.plans.merging import TableChange, first_per_key
from reelframe.plans.staging import stage
from reelframe.sources.folders import scan_folder
from reelframe.sources.movie_files import accepted
from reelframe.sources.snapshots import Snapshot
from reelframe.streaming.runner import start_merge_query


def _apply_late_movie_files(
    change: TableChange, catalog: Catalog, load: CatalogLoad, history: DataFrame
) -> TableChange:
    """Overwrite a file-created movie when a late file predates all files already loaded for it."""
    movie_history = history.groupBy("movie_id").agg(
        F.expr(f"min({ARRIVAL_ORDER}) AS earliest"),
        F.expr("any(created_movie) AS from_files"),
    )
    first_docs = first_per_key(load.documents, "movie_id", "load_order")
    late_docs = first_docs.join(movie_history, "movie_id").filter(
        f"from_files AND {ARRIVAL_ORDER} < earliest"
    )
    creation_times = prefilter_by_keys(
        catalog.movies, load.documents, "movie_id"
    ).select("movie_id", "created_at")
    replacements = stage(
        late_docs.join(creation_times, "movie_id").select(*catalog.movies.columns)
    )
    inserts = change.inserts.select(*replacements.columns).unionByName(replacements)
    return TableChange(inserts=inserts, deletes=[replacements.select("movie_id")])


def _drop_stale_song_moves(
    change: TableChange, load: CatalogLoad, history: DataFrame
) -> TableChange:
    """Drop position updates for songs already ordered by a newer file than this batch's."""

    def get_latest_arrival_per_song(files: DataFrame, output_col: str) -> DataFrame:
        exploded = files.withColumn("song_name", F.explode("songs_order"))
        return exploded.groupBy(*song_keys).agg(
            F.expr(f"max({ARRIVAL_ORDER}) AS {output_col}")
        )

    song_keys = ["movie_id", "song_name"]
    arrivals = get_latest_arrival_per_song(load.documents, "now").join(
        get_latest_arrival_per_song(history, "before"), song_keys
    )
    stale_ids = load.songs.join(arrivals.filter("now < before"), song_keys).select(
        "song_id"
    )
    return replace(
        change, patches=stage(change.patches.join(stale_ids, "song_id", "anti"))
    )


def merge_arrivals(
    snapshot: Snapshot, files: DataFrame, nested_songs: bool = True
) -> Snapshot:
    """Load unprocessed files as if all files so far had arrived in ``modified_at`` order."""
    options = LoadOptions(nested_songs=nested_songs)
    catalog = Catalog.from_snapshot(snapshot)
    new_files = first_per_key(
        filter_unprocessed_files(snapshot, files.filter(is_yaml())),
        "origin",
        "modified_at",
    )
    staged_files, metrics = stage_files(catalog, new_files, options)
    if not metrics["rows"]:
        return snapshot
    load = CatalogLoad(
        catalog, accepted(staged_files), ["modified_at", "file_path"], options
    )
    changes = load.changes()
    if LOADED_FILES in snapshot.tables:
        history = prefilter_by_keys(
            snapshot.read(LOADED_FILES), load.documents, "movie_id"
        )
        changes["movies"] = _apply_late_movie_files(
            changes["movies"], catalog, load, history
        )
        changes["songs"] = _drop_stale_song_moves(changes["songs"], load, history)
    return commit_catalog(
        snapshot, changes | build_file_log_changes(load, staged_files), load.id_marks
    )


def stream_movie_files(
    files: DataFrame,
    location: str,
    trigger_interval: str | None = None,
    nested_songs: bool = True,
) -> StreamingQuery:
    """Load each incoming path exactly once, regardless of lateness or micro-batch boundaries."""
    merge_fn = partial(merge_arrivals, nested_songs=nested_songs)
    return start_merge_query(files, location, "movie_files", merge_fn, trigger_interval)


def watch_movie_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    trigger_interval: str | None = None,
    nested_songs: bool = True,
) -> StreamingQuery:
    """Watch a directory tree and load the same files that a batch scan would find.

    Spark's file source skips empty files and names starting with ``_`` or ``.``, so a rate source
    is used as a timer instead. On each trigger, the executors list the directory tree and read the
    new files.
    """

    def merge_new_files(snapshot: Snapshot, _tick: DataFrame) -> Snapshot:
        return merge_arrivals(snapshot, scan_folder(spark, folder), nested_songs)

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_merge_query(
        rate_stream, location, "movie_folder", merge_new_files, trigger_interval
    )
