"""Cleanup jobs for a stored catalog. Each makes one commit that includes its audit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, commit_catalog
from reelframe.operators.curation import first_commentaries, merge_duplicate_movies
from reelframe.operators.repair import find_invalid_rows
from reelframe.plans.joins import semi_join
from reelframe.plans.merging import TableChange
from reelframe.plans.parallel import map_concurrently
from reelframe.plans.staging import scratch_scope, stage
from reelframe.schemas import PRIMARY_KEYS
from reelframe.sources.snapshots import Snapshot

DEDUPED_COMMENTARIES = "deduped_commentaries"
MERGED_MOVIES = "merged_movies"
MERGED_SONGS = "merged_songs"
DELETED_ACTORS = "deleted_actors"
QUARANTINE_PREFIX = "set_aside/"


def deduplicate_commentaries(spark: SparkSession, location: str) -> Snapshot:
    """Keep the first commentary per movie, song, type and language.

    ``deduped_commentaries`` lists the retained rows that had duplicates removed in the latest run.
    """
    snapshot = Snapshot.open(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    with scratch_scope():
        deduplicated = stage(first_commentaries(catalog.commentaries))
        duplicate_ids = stage(
            catalog.commentaries.select("commentary_id").join(
                deduplicated, "commentary_id", "anti"
            )
        )
        changes = {
            "commentaries": TableChange(deletes=[duplicate_ids]),
            DEDUPED_COMMENTARIES: TableChange(
                inserts=deduplicated.filter("removed > 0"), truncate=True
            ),
        }
        return commit_catalog(snapshot, changes, catalog.id_marks)


def fold_duplicate_movies(spark: SparkSession, location: str) -> Snapshot:
    """Merge duplicate movies, recording id mappings in ``merged_movies`` and ``merged_songs``."""
    snapshot = Snapshot.open(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    with scratch_scope():
        merge_result = merge_duplicate_movies(catalog)
        id_mappings = {
            MERGED_MOVIES: TableChange(inserts=merge_result.merged_movies),
            MERGED_SONGS: TableChange(inserts=merge_result.merged_songs),
        }
        return commit_catalog(
            snapshot, merge_result.changes | id_mappings, catalog.id_marks
        )


def repair_catalog(spark: SparkSession, location: str) -> Snapshot:
    """Quarantine rows that violate catalog constraints, without modifying any values or ids.

    Invalid rows and their dependents are appended in full to the table ``set_aside/<name>`` with
    their ``table_name`` and ``reason``. Links in ``movie_cast`` are deduplicated.
    """
    snapshot = Snapshot.open(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    with scratch_scope():
        invalid_rows = find_invalid_rows(catalog)
        changes = {}
        for table, violations in zip(
            invalid_rows, map_concurrently(spark, stage, invalid_rows.values())
        ):
            df, primary_key = catalog.table(table), list(PRIMARY_KEYS[table])
            changes[table] = TableChange(deletes=[violations.select(*primary_key)])
            if table == "movie_cast":
                df = df.distinct()
                changes[table] = TableChange(
                    inserts=changes[table].apply(df), truncate=True
                )
            quarantined = df.withColumn("table_name", F.lit(table)).join(
                violations, primary_key
            )
            changes[QUARANTINE_PREFIX + table] = TableChange(inserts=quarantined)
        return commit_catalog(snapshot, changes, catalog.id_marks)


def delete_actors(spark: SparkSession, location: str, actors: DataFrame) -> Snapshot:
    """Delete actors by ``cast_id``, cascading to their links, and log them in ``deleted_actors``.

    Ids that match no actor are ignored, even if an orphaned link references them.
    """
    snapshot = Snapshot.open(spark, location)
    catalog = Catalog.from_snapshot(snapshot)
    with scratch_scope():
        actors_to_delete = stage(semi_join(catalog.cast_members, actors, "cast_id"))
        delete_change = TableChange(deletes=[actors_to_delete.select("cast_id")])
        changes = {
            "cast_members": delete_change,
            "movie_cast": delete_change,
            DELETED_ACTORS: TableChange(inserts=actors_to_delete),
        }
        return commit_catalog(snapshot, changes, catalog.id_marks)
