"""Queries that apply pending ``change_requests`` to the catalog, by request type or all at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, init_catalog_from_export
from reelframe.jobs.changes import (
    ChangeResult,
    apply_changes,
    replay_changes,
    reserve_ids,
)
from reelframe.jobs.versions import write_catalog_diff, write_movie_history
from reelframe.operators.changes import count_cascade_deletes, with_request_counts
from reelframe.operators.listings import MOVIE_COLUMNS, cast_names, with_cast_list
from reelframe.operators.summaries import build_movie_overview, with_child_counts
from reelframe.operators.versions import label_differences
from reelframe.plans.joins import skew_join
from reelframe.plans.merging import union_all
from reelframe.plans.staging import new_staging_path
from reelframe.queries.loading import COUNT_COLUMNS, with_stored_movie_id
from reelframe.schemas import COMMENTARY_FIELDS, ID_COLUMNS, SONG_FIELDS
from reelframe.sources.tables import read_table


def _prepare_inputs(
    spark: SparkSession, data_dir: str, out: str | None
) -> tuple[DataFrame, str]:
    location = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    ).location
    return read_table(spark, data_dir, "change_requests"), location


def _apply_requests(
    spark: SparkSession, data_dir: str, out: str | None, *request_types: str
) -> ChangeResult:
    return apply_changes(
        spark, *_prepare_inputs(spark, data_dir, out), request_types or None
    )


def assign_ids(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Assign increasing ids to pending creates and persist each table's new high-water mark."""
    return reserve_ids(spark, *_prepare_inputs(spark, data_dir, out))


def create_movies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new movies with their cast and return each request's outcome and created movie."""
    result = _apply_requests(spark, data_dir, out, "create_movie")
    is_new = f"movie_id > {result.before.id_marks['movies']}"
    new_movies = result.after.movies.filter(is_new).select(*MOVIE_COLUMNS)
    requests = result.decisions.requests.selectExpr(
        "seq", "outcome", "row_id AS movie_id"
    )
    movies_with_cast = with_cast_list(new_movies, cast_names(result.after, new_movies))
    joined = skew_join(requests, movies_with_cast, "movie_id", "left")
    return joined.select("seq", "outcome", *movies_with_cast.columns)


def create_songs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new songs and return each request's outcome and assigned id."""
    requests = _apply_requests(spark, data_dir, out, "create_song").decisions.requests
    return requests.selectExpr(
        "seq", "outcome", "row_id AS song_id", "movie_id", *SONG_FIELDS
    )


def create_commentaries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new commentaries and return each request's outcome, assigned id and ``created_at``."""
    result = _apply_requests(spark, data_dir, out, "create_commentary")
    requests = result.decisions.requests.selectExpr(
        "seq",
        "outcome",
        "row_id AS commentary_id",
        "movie_id",
        "song_id",
        *COMMENTARY_FIELDS,
    )
    is_new = f"commentary_id > {result.before.id_marks['commentaries']}"
    timestamps = result.after.commentaries.filter(is_new).select(
        "commentary_id", "created_at"
    )
    return skew_join(requests, timestamps, "commentary_id", "left")


def stamp_created_at(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply creates and patches; return ``created_at`` of new and existing movies and commentaries."""
    request_types = (
        "create_movie",
        "create_commentary",
        "patch_movie",
        "patch_commentary",
    )
    result = _apply_requests(spark, data_dir, out, *request_types)
    return union_all(
        [
            result.after.table(table).selectExpr(
                f"'{table}' AS table_name",
                f"{ID_COLUMNS[table]} AS row_id",
                f"{ID_COLUMNS[table]} > {result.before.id_marks[table]} AS is_new",
                "created_at",
            )
            for table in ("movies", "commentaries")
        ]
    )


def patch_movies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply partial updates and return the movies with applied and rejected request counts."""
    result = _apply_requests(spark, data_dir, out, "patch_movie")
    return with_request_counts(result.after.movies, "movie_id", result.decisions)


def replace_cast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply patches and return each movie's cast, the request that set it and its new actor count."""
    result = _apply_requests(spark, data_dir, out, "patch_movie")
    cast_patches = result.decisions.accepted("patch_movie").filter(
        "cast_names IS NOT NULL"
    )
    latest_patches = cast_patches.groupBy("movie_id").agg(
        F.expr("max(seq) AS replaced_by")
    )
    new_actor_links = result.after.movie_cast.filter(
        f"cast_id > {result.before.id_marks['cast_members']}"
    )
    return (
        with_child_counts(result.after.movies, new_actors=new_actor_links)
        .join(latest_patches, "movie_id", "left")
        .join(cast_names(result.after), "movie_id", "left")
        .selectExpr(
            "movie_id",
            "replaced_by",
            "coalesce(cast_names, array()) AS cast_names",
            "int(new_actors) AS new_actors",
        )
    )


def patch_songs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply renames and moves and return the songs with applied and rejected request counts."""
    result = _apply_requests(spark, data_dir, out, "patch_song")
    return with_request_counts(result.after.songs, "song_id", result.decisions)


def patch_commentaries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply partial updates and return the commentaries with applied and rejected request counts."""
    result = _apply_requests(spark, data_dir, out, "patch_commentary")
    return with_request_counts(
        result.after.commentaries, "commentary_id", result.decisions
    )


def delete_movies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Delete movies, cascading to cast links, songs and commentaries; return counts per request."""
    result = _apply_requests(spark, data_dir, out, "delete_movie")
    return count_cascade_deletes(result.before, result.decisions)


def delete_songs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Delete songs, cascading to their commentaries, and return the remaining rows of both tables."""
    catalog = _apply_requests(spark, data_dir, out, "delete_song").after
    return union_all(
        [
            catalog.table(table).selectExpr(
                f"'{table}' AS table_name",
                f"{ID_COLUMNS[table]} AS row_id",
                "movie_id",
                "song_id",
            )
            for table in ("songs", "commentaries")
        ]
    )


def delete_commentaries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Delete commentaries by id and return the remaining rows."""
    return _apply_requests(spark, data_dir, out, "delete_commentary").after.commentaries


def apply_change_batch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply all nine request types as one batch and return each movie with its child row counts."""
    overview = build_movie_overview(_apply_requests(spark, data_dir, out).after)
    return with_stored_movie_id(overview, data_dir).select(
        "stored_movie_id", "movie_name", "release_date", "director", *COUNT_COLUMNS
    )


def replay_change_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the requests as if applied sequentially and return each request's outcome."""
    result = replay_changes(spark, *_prepare_inputs(spark, data_dir, out))
    return result.decisions.requests.select("seq", "request_type", "outcome")


def movie_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the version history of each movie and its cast as requests are applied sequentially."""
    change_log = read_table(spark, data_dir, "change_requests")
    location = out or new_staging_path(spark, "history")
    versions = write_movie_history(
        Catalog.from_folder(spark, data_dir), change_log, location
    )
    return with_stored_movie_id(versions, data_dir).select(
        "stored_movie_id", *versions.columns[1:]
    )


def diff_catalog_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the requests as one batch and return the net inserts, updates and deletes."""
    result = _apply_requests(spark, data_dir, out)
    versions = result.before, result.after
    differences = write_catalog_diff(
        *versions, f"{result.snapshot.location}/differences"
    )
    return label_differences(*versions, differences)
