"""Load movie YAML files into a stored catalog.

A ``source`` is a directory, or a DataFrame of ``file_path``, ``modified_at`` and ``file_bytes``.
Each commit includes the five tables and two audit logs, ``loaded_files`` and ``rejected_files``, so
each file loads atomically and a failed run leaves the previous catalog unchanged.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, commit_catalog
from reelframe.functions.paths import (
    DEPTHS,
    is_yaml_at_depth,
    folder_depth,
    is_yaml_in_base_folder,
    path_sort_key,
)
from reelframe.operators.loading import CatalogLoad, LoadOptions, stage_files
from reelframe.operators.summaries import build_movie_overview, count_table_rows
from reelframe.plans.joins import prefilter_by_keys
from reelframe.plans.merging import TableChange, union_all
from reelframe.plans.numbering import number_rows_after
from reelframe.plans.staging import scratch_scope, stage
from reelframe.schemas import BIGINT, STRING, struct_of
from reelframe.sources.folders import Source, read_source_files, with_origin
from reelframe.sources.movie_files import accepted, get_quarantined_files
from reelframe.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

LOADED_FILES = "loaded_files"
REJECTED_FILES = "rejected_files"

# Default number of commits that a resumable load is split into.
DEFAULT_NUM_COMMITS = 10

# Tables truncated by a full refresh: movies and their dependent tables. Actors are retained.
_MOVIE_TABLES = (
    "movies",
    "movie_cast",
    "songs",
    "commentaries",
    LOADED_FILES,
    REJECTED_FILES,
)


@dataclass(frozen=True)
class LoadResult:
    """The snapshot committed by a load, and the load's file and movie counts."""

    snapshot: Snapshot
    files_found: int
    files_loaded: int
    new_movies: int

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_snapshot(self.snapshot)

    @cached_property
    def report(self) -> dict[str, int]:
        """The load's counts and the row count of each table after the load."""
        return {
            "files_found": self.files_found,
            "files_loaded": self.files_loaded,
            "new_movies": self.new_movies,
            **count_table_rows(self.catalog).first().asDict(),
        }


def build_file_log_changes(
    load: CatalogLoad, staged_files: DataFrame
) -> dict[str, TableChange]:
    """Build a load's inserts into ``loaded_files`` and ``rejected_files``."""
    loaded_files = load.documents.select(
        "file_path", "modified_at", "movie_id", "created_movie", "songs_order", "origin"
    )
    return {
        LOADED_FILES: TableChange(inserts=loaded_files),
        REJECTED_FILES: TableChange(
            inserts=get_quarantined_files(staged_files, "origin")
        ),
    }


def build_load_summary(snapshot: Snapshot) -> DataFrame:
    """Return each movie with its counts of loaded ``files``, links, songs and commentaries."""
    files = snapshot.read(LOADED_FILES, struct_of(movie_id=BIGINT))
    return build_movie_overview(Catalog.from_snapshot(snapshot), files=files)


def filter_unprocessed_files(snapshot: Snapshot, files: DataFrame) -> DataFrame:
    """Return the files whose ``origin`` has not been loaded or rejected by an earlier commit."""
    files = with_origin(files)
    file_logs = (
        snapshot.read(name, struct_of(origin=STRING))
        for name in (LOADED_FILES, REJECTED_FILES)
    )
    processed = union_all(
        [with_origin(file_log).select("origin") for file_log in file_logs]
    )
    return files.join(prefilter_by_keys(processed, files, "origin"), "origin", "anti")


def load_files(
    snapshot: Snapshot, files: DataFrame, options: LoadOptions | None = None
) -> LoadResult:
    """Load the ``.yaml`` files in ``files``, in path order, as one commit on ``snapshot``."""
    options = options or LoadOptions()
    with scratch_scope():
        catalog = Catalog.from_snapshot(snapshot)
        staged_files, metrics = stage_files(catalog, with_origin(files), options)
        load = CatalogLoad(catalog, accepted(staged_files), [path_sort_key()], options)
        new_snapshot = commit_catalog(
            snapshot,
            load.changes() | build_file_log_changes(load, staged_files),
            load.id_marks,
        )
    return LoadResult(new_snapshot, metrics["rows"], load.files_loaded, load.new_movies)


def _log_load_result(result: LoadResult) -> LoadResult:
    if log.isEnabledFor(logging.INFO):
        log.info("loaded into %s: %s", result.snapshot.location, result.report)
    return result


def load_folder(
    spark: SparkSession,
    source: Source,
    location: str,
    options: LoadOptions | None = None,
) -> LoadResult:
    """Load a directory's YAML files non-recursively, creating the catalog if it does not exist."""
    files = read_source_files(spark, source, max_folders=0).filter(
        is_yaml_in_base_folder()
    )
    return _log_load_result(load_files(Snapshot.open(spark, location), files, options))


def _list_tree_files(spark: SparkSession, source: Source, depth: int) -> DataFrame:
    depth_filter = is_yaml_at_depth(depth)
    return read_source_files(spark, source, max_folders=depth + 1).filter(depth_filter)


def load_tree(
    spark: SparkSession,
    source: Source,
    location: str,
    depth: int,
    options: LoadOptions | None = None,
) -> LoadResult:
    """Load a directory tree whose base holds one movie (depth 0), one year (1) or all years (2)."""
    files = _list_tree_files(spark, source, depth)
    return _log_load_result(load_files(Snapshot.open(spark, location), files, options))


def _build_path_range_filters(files: DataFrame, max_ranges: int) -> list[Column]:
    """Build filters that split files evenly into at most ``max_ranges`` contiguous path ranges."""
    numbered, count = number_rows_after(
        files.select(path_sort_key().alias("key")), ["key"], "number", 0
    )
    range_size = max(1, ceil(count / max_ranges))
    boundary_rows = numbered.filter(
        f"number % {range_size} = 0 OR number = {count}"
    ).collect()
    bounds = [
        "",
        *(row.key for row in sorted(boundary_rows, key=lambda row: row.number)),
    ]
    return [
        (path_sort_key() > low) & (path_sort_key() <= high)
        for low, high in pairwise(bounds)
    ]


def load_in_commits(
    spark: SparkSession,
    source: Source,
    location: str,
    depth: int,
    commits: int,
    options: LoadOptions | None = None,
) -> Iterator[LoadResult]:
    """Load a tree's unprocessed files in up to ``commits`` batches, yielding after each commit."""
    if commits < 1:
        raise ValueError(f"commits must be at least 1, got {commits}")
    options = options or LoadOptions()
    snapshot = Snapshot.open(spark, location)
    pending = filter_unprocessed_files(snapshot, _list_tree_files(spark, source, depth))
    batch_filters = _build_path_range_filters(pending, commits)
    # A directory source opens only the files in range, but a table would need a full scan for every
    # commit, so stage it partitioned by batch.
    if isinstance(source, DataFrame) and len(batch_filters) > 1:
        batch_id = F.coalesce(
            *(F.when(batch_filter, i) for i, batch_filter in enumerate(batch_filters))
        )
        pending = stage(pending.withColumn("turn", batch_id), partition_by="turn")
        batch_filters = [F.col("turn") == i for i in range(len(batch_filters))]
    for batch_filter in batch_filters:
        result = load_files(snapshot, pending.filter(batch_filter), options)
        snapshot = result.snapshot
        yield result


def resume_load(
    spark: SparkSession,
    source: Source,
    location: str,
    depth: int,
    commits: int = DEFAULT_NUM_COMMITS,
    options: LoadOptions | None = None,
) -> list[LoadResult]:
    """Run a resumable load of a directory tree, processing each file exactly once.

    An interruption loses at most the commit in progress. A run with no pending files is a no-op.
    Files are identified by absolute path, so a corrected rejected file is only retried under a new
    path, and a moved tree is treated as new.
    """
    with scratch_scope():
        return list(load_in_commits(spark, source, location, depth, commits, options))


def _with_truncation(
    snapshot: Snapshot, changes: Mapping[str, TableChange]
) -> dict[str, TableChange]:
    tables_to_truncate = (
        name for name in _MOVIE_TABLES if name in changes or name in snapshot.tables
    )
    return {
        **changes,
        **{
            name: replace(changes.get(name, TableChange()), truncate=True)
            for name in tables_to_truncate
        },
    }


def truncate_catalog(spark: SparkSession, location: str) -> Snapshot:
    """Truncate movies and their links, songs and commentaries. Keep actors and id watermarks."""
    snapshot = Snapshot.open(spark, location)
    watermarks = Catalog.from_snapshot(snapshot).id_marks
    return commit_catalog(snapshot, _with_truncation(snapshot, {}), watermarks)


def rebuild_catalog(
    spark: SparkSession,
    source: Source,
    location: str,
    depths: Sequence[int] = DEPTHS,
    options: LoadOptions | None = None,
) -> dict[int, LoadResult]:
    """For each depth in order, truncate the catalog except for actors and reload it from the tree.

    The truncate and reload are one atomic commit, so readers never see an empty catalog. A file
    selected at several depths is decoded only once.
    """
    options = options or LoadOptions()
    depth_filters = {depth: is_yaml_at_depth(depth) for depth in depths}
    files = read_source_files(spark, source, max(depths) + 1).withColumn(
        "folders", folder_depth()
    )
    snapshot = Snapshot.open(spark, location)
    results = {}
    with scratch_scope():
        catalog = Catalog.from_snapshot(snapshot)
        all_staged_files, metrics = stage_files(
            catalog,
            files.filter(f"folders BETWEEN {min(depths)} AND {max(depths) + 1}"),
            options,
            **{
                f"at_{depth}": f"count_if(folders - {depth} IN (0, 1))"
                for depth in depths
            },
        )
        for depth, depth_filter in depth_filters.items():
            truncated_catalog = catalog.after(
                _with_truncation(snapshot, {}), catalog.id_marks
            )
            staged_files = all_staged_files.filter(depth_filter)
            load = CatalogLoad(
                truncated_catalog, accepted(staged_files), [path_sort_key()], options
            )
            changes = _with_truncation(
                snapshot, load.changes() | build_file_log_changes(load, staged_files)
            )
            snapshot = commit_catalog(snapshot, changes, load.id_marks)
            counts = (metrics[f"at_{depth}"], load.files_loaded, load.new_movies)
            results[depth] = LoadResult(snapshot, *counts)
            catalog = results[depth].catalog
    return results
