"""Export the catalog as movie documents that round-trip through the loader without loss."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, add_created_at
from reelframe.operators.details import song_list_sql
from reelframe.operators.listings import cast_names
from reelframe.plans.joins import skew_join
from reelframe.plans.merging import first_per_key
from reelframe.plans.parallel import estimate_task_count
from reelframe.schemas import COMMENTARY_FIELDS, LABEL_FIELDS, MOVIE_FIELDS
from reelframe.sources.movie_files import NESTED_SONGS_KEY, encoded_document

# Keeps file names within the 255-byte file system limit, even at four bytes per character.
_MAX_NAME_LENGTH = 48


def _build_language_blocks(catalog: Catalog) -> DataFrame:
    """Build one block per language with a movie-level text, grouped by movie and type.

    Duplicate commentaries are resolved by keeping the lowest ``commentary_id``.
    """
    songs = catalog.songs.select("song_id", "movie_id", "song_name")
    song_commentaries = skew_join(catalog.commentaries, songs, ["song_id", "movie_id"])
    movie_commentaries = catalog.commentaries.filter(
        "movie_id IS NOT NULL AND song_id IS NULL"
    )
    exportable = song_commentaries.unionByName(
        movie_commentaries, allowMissingColumns=True
    )
    texts = first_per_key(
        exportable.select("commentary_id", "movie_id", "song_name", *COMMENTARY_FIELDS),
        ["movie_id", "song_name", *LABEL_FIELDS],
        "commentary_id",
    )
    song_entry_sql = "struct(song_name AS key, commentary_text AS text, true AS nested)"
    song_entries_sql = (
        f"collect_list({song_entry_sql}) FILTER (WHERE song_name IS NOT NULL)"
    )
    blocks = (
        texts.repartition(
            estimate_task_count(catalog.commentaries), "movie_id", "commentary_type"
        )
        .groupBy("movie_id", *LABEL_FIELDS)
        .agg(
            F.expr(
                "max(commentary_text) FILTER (WHERE song_name IS NULL) AS movie_text"
            ),
            F.expr(f"sort_array({song_entries_sql}) AS song_texts"),
        )
    )
    return (
        blocks.filter("movie_text IS NOT NULL")
        .groupBy("movie_id", "commentary_type")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(language, movie_text, song_texts))) AS blocks"
            )
        )
    )


def build_movie_documents(catalog: Catalog) -> DataFrame:
    """Build one document per movie and commentary type, in the decoded document schema.

    Movies without a release date are skipped.
    """
    songs_by_movie = catalog.songs.filter("movie_id IS NOT NULL").groupBy("movie_id")
    headers = (
        catalog.movies.filter("release_date IS NOT NULL")
        .join(cast_names(catalog), "movie_id", "left")
        .join(
            songs_by_movie.agg(F.expr(song_list_sql("song_name"))), "movie_id", "left"
        )
    )
    # Replicate headers per commentary type to avoid reshuffling the grouped texts.
    document_keys = catalog.commentaries.filter("song_id IS NULL").select(
        "movie_id", "commentary_type"
    )
    joined = _build_language_blocks(catalog).join(
        skew_join(document_keys.distinct(), headers, "movie_id"), document_keys.columns
    )
    # If the first key matched a song name or the nested songs key, the loader would also parse it
    # as that song or mapping.
    has_key_collision = f"movie_name = '{NESTED_SONGS_KEY}' OR array_contains(songs.song_name, movie_name)"
    fallback_key = "'movie ' || sha2(to_json(coalesce(songs.song_name, array())), 224)"
    first_key = f"if({has_key_collision}, {fallback_key}, movie_name)"
    movie_entry_sql = (
        f"struct({first_key} AS key, block.movie_text AS text, false AS nested)"
    )
    return joined.selectExpr(
        "movie_id",
        *MOVIE_FIELDS,
        "coalesce(cast_names, array()) AS cast_names",
        "commentary_type",
        "coalesce(songs.song_name, array()) AS songs_order",
        f"""transform(blocks, block -> struct(
                block.language AS language, concat(array({movie_entry_sql}), block.song_texts) AS entries
            )) AS commentaries""",
    )


def _sanitize_file_name_sql(column: str) -> str:
    return rf"left(regexp_replace({column}, r'[^\p{{L}}\p{{M}}\p{{N}} ]', '-'), {_MAX_NAME_LENGTH})"


def render_document_files(documents: DataFrame, exported_at: datetime) -> DataFrame:
    """Render each document as a YAML file with a unique ``year/movie/name.yaml`` path."""
    # Types that are not plain lowercase words could collide as file names, so append a hash.
    file_stem = f"""if(commentary_type RLIKE r'\\A[a-z]{{1,{_MAX_NAME_LENGTH}}}\\z', commentary_type,
                  {_sanitize_file_name_sql("commentary_type")} || '-' || left(sha2(commentary_type, 256), 32))"""
    folder = f"year(release_date) || '/' || {_sanitize_file_name_sql('movie_name')} || ' (' || movie_id || ')'"
    return add_created_at(documents, exported_at).select(
        "movie_id",
        F.expr(f"{folder} || '/' || {file_stem} || '.yaml' AS file_path"),
        F.col("created_at").alias("modified_at"),
        encoded_document().alias("file_bytes"),
    )
