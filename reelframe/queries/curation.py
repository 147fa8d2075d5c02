"""Cleanup queries and data quality reports for the stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, init_catalog_from_export
from reelframe.functions.patterns import contains
from reelframe.jobs import curation as jobs
from reelframe.operators import curation
from reelframe.operators.summaries import with_child_counts
from reelframe.plans.merging import union_all
from reelframe.plans.staging import new_staging_path
from reelframe.schemas import PRIMARY_KEYS
from reelframe.sources.tables import read_table


def dedupe_commentaries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Remove duplicate commentaries appended by reloads; return retained rows with removal counts."""
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    snapshot = jobs.deduplicate_commentaries(spark, location)
    deduplicated = snapshot.read("commentaries").drop("created_at")
    with_counts = deduplicated.join(
        snapshot.read(jobs.DEDUPED_COMMENTARIES), "commentary_id", "left"
    )
    return with_counts.fillna(0, ["removed", "removed_different"])


def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge duplicate movies and return each retained movie with its merged ids, songs and counts."""
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    snapshot = jobs.fold_duplicate_movies(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    duplicates = (
        snapshot.read(jobs.MERGED_MOVIES)
        .toDF("merged_id", "movie_id")
        .groupBy("movie_id")
    )
    songs = catalog.songs.groupBy("movie_id")
    return (
        with_child_counts(
            catalog.movies,
            cast_links=catalog.movie_cast,
            commentaries=catalog.commentaries,
        )
        .join(
            duplicates.agg(F.collect_list("merged_id").alias("merged_ids")),
            "movie_id",
            "left",
        )
        .join(
            songs.agg(F.collect_list("song_id").alias("song_ids")), "movie_id", "left"
        )
        .selectExpr(
            "movie_id",
            "movie_name",
            "release_date",
            "coalesce(sort_array(merged_ids), array()) AS merged_ids",
            "coalesce(sort_array(song_ids), array()) AS song_ids",
            "cast_links",
            "commentaries",
        )
    )


def repair_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine rows that violate integrity constraints and return every row with its outcome."""
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    snapshot = jobs.repair_catalog(spark, location)
    return union_all(
        [
            snapshot.read(prefix + table).selectExpr(
                f"'{table}' AS table_name",
                f"{primary_key[0]} AS row_id",
                "cast_id" if table == "movie_cast" else "bigint(NULL) AS cast_id",
                f"{outcome} AS outcome",
            )
            for table, primary_key in PRIMARY_KEYS.items()
            for prefix, outcome in (("", "'kept'"), (jobs.QUARANTINE_PREFIX, "reason"))
        ]
    )


def delete_actors(
    spark: SparkSession, data_dir: str, out: str | None = None, name: str = "dral"
) -> DataFrame:
    """Delete actors whose name contains ``name``; return remaining actors and distinct cast links."""
    snapshot = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    )
    actors = snapshot.read("cast_members").filter(contains("cast_name", name))
    catalog = Catalog.from_snapshot(
        jobs.delete_actors(spark, snapshot.location, actors)
    )
    links = catalog.movie_cast.distinct().selectExpr(
        "'movie_cast' AS table_name", "cast_id", "movie_id"
    )
    return links.unionByName(
        catalog.cast_members.selectExpr("'cast_members' AS table_name", "*"),
        allowMissingColumns=True,
    )


def translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing and untranslated languages for each Hindi original."""
    return curation.find_translation_gaps(read_table(spark, data_dir, "commentaries"))


def cast_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group actor records that likely refer to the same person."""
    return curation.group_similar_cast_names(
        read_table(spark, data_dir, "cast_members")
    )
