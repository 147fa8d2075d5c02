"""Queries that run end-to-end loads of ``movie_files`` and summarize the tables written."""

from pyspark.sql import DataFrame, SparkSession

from reelframe.catalog import Catalog, init_catalog_from_export
from reelframe.jobs import loading
from reelframe.operators.details import with_song_names
from reelframe.operators.listings import cast_names
from reelframe.operators.summaries import (
    build_catalog_report,
    count_table_rows,
    with_child_counts,
)
from reelframe.plans.joins import skew_join
from reelframe.plans.merging import union_all
from reelframe.plans.staging import new_staging_path
from reelframe.sources.tables import read_table

COUNT_COLUMNS = ("cast_links", "songs", "commentaries")


def with_stored_movie_id(movies: DataFrame, data_dir: str) -> DataFrame:
    """Add ``stored_movie_id``: the movie's id if it exists in ``data_dir``, or null if it is new."""
    existing_movies = read_table(movies.sparkSession, data_dir, "movies")
    existing_ids = existing_movies.selectExpr("movie_id", "movie_id AS stored_movie_id")
    return skew_join(movies, existing_ids, "movie_id", "left")


def load_catalog_dir(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the base folder's files into a new catalog and return one summary row per title."""
    files = read_table(spark, data_dir, "movie_files")
    catalog = loading.load_folder(
        spark, files, out or new_staging_path(spark, "catalog")
    ).catalog
    movies_with_counts = with_child_counts(
        with_song_names(catalog, catalog.movies).join(
            cast_names(catalog), "movie_id", "left"
        ),
        movie_texts=catalog.commentaries.filter("song_id IS NULL"),
        song_texts=catalog.commentaries.filter("song_id IS NOT NULL"),
    )
    return movies_with_counts.selectExpr(
        "movie_name",
        "release_date",
        "director",
        "coalesce(cast_names, array()) AS cast_names",
        "song_names",
        "movie_texts",
        "song_texts",
    )


def load_catalog_tree(
    spark: SparkSession, data_dir: str, depth: int = 2, out: str | None = None
) -> DataFrame:
    """Load a folder tree into the stored catalog and return one row per movie with its counts."""
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    result = loading.load_tree(
        spark, read_table(spark, data_dir, "movie_files"), location, depth
    )
    return with_stored_movie_id(
        loading.build_load_summary(result.snapshot), data_dir
    ).select(
        "stored_movie_id",
        "movie_name",
        "release_date",
        "director",
        "files",
        *COUNT_COLUMNS,
    )


def report_loaded_catalog(
    spark: SparkSession, data_dir: str, depth: int = 2, out: str | None = None
) -> DataFrame:
    """Load a folder tree into the stored catalog, then reopen the catalog and return its report."""
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    loading.load_tree(
        spark, read_table(spark, data_dir, "movie_files"), location, depth
    )
    return build_catalog_report(Catalog.open(spark, location))


def rebuild_catalog_by_depth(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Truncate and reload the catalog at each depth and return one row of statistics per depth."""
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    results = loading.rebuild_catalog(
        spark, read_table(spark, data_dir, "movie_files"), location
    )
    return union_all(
        [
            count_table_rows(result.catalog).selectExpr(
                f"{depth} AS depth",
                f"{result.files_found}L AS files_found",
                f"{result.files_loaded}L AS files_loaded",
                "movies",
                "movie_cast AS cast_links",
                "songs",
                "cast_members",
                "commentaries",
            )
            for depth, result in results.items()
        ]
    )


def truncate_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Truncate all catalog tables except ``cast_members``; return row counts before and after."""
    before = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    )
    snapshots = {
        "before": before,
        "after": loading.truncate_catalog(spark, before.location),
    }
    return union_all(
        [
            count_table_rows(Catalog.from_snapshot(snapshot)).selectExpr(
                f"'{label}' AS moment", "*"
            )
            for label, snapshot in snapshots.items()
        ]
    )
