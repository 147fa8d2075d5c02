"""Queries that serve the read requests in ``lookup_requests`` and export nested movie documents."""

from pyspark.sql import DataFrame, SparkSession

from reelframe.catalog import Catalog
from reelframe.jobs.publishing import export_movie_details
from reelframe.operators import lookup_status, lookups
from reelframe.plans.staging import new_staging_path
from reelframe.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[Catalog, DataFrame]:
    return Catalog.from_folder(spark, data_dir), read_table(
        spark, data_dir, "lookup_requests"
    )


def movie_detail(
    spark: SparkSession,
    data_dir: str,
    movie_ids: list[int] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Export each movie as a JSON document with its cast, songs and commentaries."""
    catalog = Catalog.from_folder(spark, data_dir)
    return export_movie_details(
        catalog, out or new_staging_path(spark, "details"), movie_ids
    )


def movie_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered songs for each requested movie id."""
    return lookups.movie_songs(*_read_inputs(spark, data_dir))


def movie_commentaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested movie's commentaries that match the request's filters."""
    return lookups.movie_commentaries(*_read_inputs(spark, data_dir))


def song_commentaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested song's commentaries that match the request's filters."""
    return lookups.song_commentaries(*_read_inputs(spark, data_dir))


def songs_by_movie_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered songs for each requested title."""
    return lookups.songs_by_movie_name(*_read_inputs(spark, data_dir))


def movie_commentary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one movie-level commentary per request by title, type and language."""
    return lookups.movie_commentary_text(*_read_inputs(spark, data_dir))


def song_commentary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one commentary per request by song name, type and language."""
    return lookups.song_commentary_text(*_read_inputs(spark, data_dir))


def complete_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full movie record for each requested title."""
    return lookups.complete_movie(*_read_inputs(spark, data_dir))


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and result size of every read request."""
    return lookup_status.answer_lookup_requests(*_read_inputs(spark, data_dir))
