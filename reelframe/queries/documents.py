"""Queries that run the individual steps of loading ``movie_files`` into the stored catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelframe.catalog import Catalog, init_catalog_from_export, commit_catalog
from reelframe.functions.paths import path_sort_key
from reelframe.jobs.loading import REJECTED_FILES
from reelframe.operators import documents
from reelframe.operators.loading import CatalogLoad, LoadOptions, stage_files
from reelframe.plans.staging import freeze, freeze_measured, new_staging_path, stage
from reelframe.schemas import LABEL_FIELDS, MOVIE_FIELDS
from reelframe.sources.movie_files import (
    DOCUMENT_COLUMNS,
    accepted,
    decode_movie_files,
    get_quarantined_files,
)
from reelframe.sources.snapshots import Snapshot
from reelframe.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_decoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "movie_files").drop("modified_at")
    return documents.with_load_order(decode_movie_files(files))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(_read_decoded_documents(spark, data_dir))


def _texts(
    spark: SparkSession,
    data_dir: str,
    condition: str = "true",
    nested_songs: bool = True,
) -> DataFrame:
    """Return texts matching the SQL ``condition``, staged so that files are decoded only once."""
    texts = documents.explode_texts(_documents(spark, data_dir), nested_songs).filter(
        condition
    )
    return stage(
        texts.select(
            "file_path",
            "movie_name",
            "song_name",
            *LABEL_FIELDS,
            "nested",
            "commentary_text",
        )
    )


def scan_yaml_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the YAML files in the base folder, non-recursively, in load order."""
    return documents.list_base_folder(read_table(spark, data_dir, "movie_files"))


def scan_yaml_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the YAML files selected at each directory depth, in load order."""
    return documents.list_by_depth(read_table(spark, data_dir, "movie_files"))


def read_movie_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid movie file into one typed, nested row."""
    return _documents(spark, data_dir).select("file_path", *DOCUMENT_COLUMNS)


def quarantine_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine invalid movie files with a reason and message; return them without the message."""
    snapshot = Snapshot.open(spark, out or new_staging_path(spark, "quarantine"))
    committed = snapshot.replace_tables(
        {
            REJECTED_FILES: get_quarantined_files(
                _read_decoded_documents(spark, data_dir)
            )
        }
    )
    return committed.read(REJECTED_FILES).drop("message")


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing movies plus one row per new title, taken from its first file."""
    catalog = Catalog.from_folder(spark, data_dir)
    metadata = freeze(
        _documents(spark, data_dir).select(*MOVIE_FIELDS, "file_path", "load_order")
    )
    new_movies = documents.new_movies(catalog, metadata).withColumnRenamed(
        "file_path", "source_path"
    )
    existing_movies = catalog.movies.selectExpr(
        "movie_id AS stored_movie_id", *MOVIE_FIELDS
    )
    return existing_movies.unionByName(new_movies, allowMissingColumns=True)


def _load_cast(
    spark: SparkSession, data_dir: str, out: str | None, tables: list[str]
) -> tuple[CatalogLoad, Snapshot]:
    snapshot = init_catalog_from_export(
        spark, data_dir, out or new_staging_path(spark, "catalog")
    )
    catalog = Catalog.from_snapshot(snapshot)
    options = LoadOptions()
    staged_files, _ = stage_files(
        catalog, read_table(spark, data_dir, "movie_files"), options
    )
    load = CatalogLoad(catalog, accepted(staged_files), [path_sort_key()], options)
    return load, commit_catalog(snapshot, load.changes(tables), load.id_marks)


def load_cast_members(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new actors from the files and return all actors with an ``is_new`` flag."""
    _, snapshot = _load_cast(spark, data_dir, out, ["cast_members"])
    existing = read_table(spark, data_dir, "cast_members").selectExpr(
        "cast_id", "false AS is_new"
    )
    return (
        snapshot.read("cast_members")
        .join(existing, "cast_id", "left")
        .fillna({"is_new": True})
    )


def load_movie_cast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new movies, actors and cast links, and return each title-actor pair in the files."""
    load, _ = _load_cast(spark, data_dir, out, ["movies", "cast_members", "movie_cast"])
    return load.credits.selectExpr(
        "movie_name",
        "cast_name",
        f"if(movie_id <= {load.earlier_marks['movies']}, movie_id, NULL) AS stored_movie_id",
        "cast_id AS stored_cast_id",
        "new_link",
    )


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every song after the upsert, marked as inserted, reordered or unchanged."""
    song_lists = freeze(
        _documents(spark, data_dir).select("movie_name", "songs_order", "load_order")
    )
    return documents.upsert_songs(Catalog.from_folder(spark, data_dir), song_lists)


def load_movie_commentaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-level commentary for each file and language, ready to append."""
    texts = _texts(spark, data_dir, "song_name IS NULL")
    return documents.with_existing_movie_id(
        Catalog.from_folder(spark, data_dir), texts
    ).selectExpr(
        "file_path",
        "language",
        "movie_name",
        "movie_id AS stored_movie_id",
        "commentary_type",
        "commentary_text",
    )


def load_song_commentaries(
    spark: SparkSession, data_dir: str, nested_songs: bool = True
) -> DataFrame:
    """Return song commentaries per file and language, including nested ones if ``nested_songs``."""
    catalog = Catalog.from_folder(spark, data_dir)
    texts = _texts(spark, data_dir, "song_name IS NOT NULL", nested_songs)
    resolved = documents.with_existing_song(
        catalog, documents.with_existing_movie_id(catalog, texts)
    )
    return resolved.selectExpr(
        "file_path",
        "language",
        "song_name",
        "movie_name",
        "song_id AS stored_song_id",
        "commentary_type",
        "nested",
        "commentary_text",
    )


def load_new_commentaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commentaries whose (movie, song, type, language) key is not yet in the catalog."""
    catalog = Catalog.from_folder(spark, data_dir)
    texts = documents.with_existing_movie_id(
        catalog, documents.with_load_order(_texts(spark, data_dir))
    )
    new_texts = documents.find_new_commentaries(
        catalog, documents.with_existing_song(catalog, texts)
    )
    return new_texts.select(
        "movie_name", "song_name", *LABEL_FIELDS, "commentary_text", "file_path"
    )


def load_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the load outcome of each file. Totals are logged and saved as ``load_totals``."""
    report, totals = freeze_measured(
        documents.build_file_report(
            Catalog.from_folder(spark, data_dir),
            _read_decoded_documents(spark, data_dir),
        ),
        files_loaded="count_if(loaded)",
        new_movies="count_if(created_movie)",
    )
    totals["files_found"] = totals.pop("rows")
    log.info("load totals: %s", totals)
    Snapshot.open(spark, out or new_staging_path(spark, "report")).commit(
        {}, load_totals=totals
    )
    return report


def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find release dates and crew names that a load discards under first-write-wins semantics."""
    catalog = Catalog.from_folder(spark, data_dir)
    return documents.find_metadata_conflicts(catalog, _documents(spark, data_dir))


def unloaded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts in valid files that a load drops, with the most likely matching song for each."""
    return documents.find_dropped_texts(_documents(spark, data_dir))
