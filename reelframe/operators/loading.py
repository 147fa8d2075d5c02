"""Compute the changes that a batch of movie documents makes to the five catalog tables.

Ids work like database sequences under ``INSERT ... ON CONFLICT``: every occurrence of a movie,
actor, song or text consumes the next value in load order, and a new row keeps the value from its
first occurrence. A single running total over the documents therefore assigns the ids of all four
tables, and the ids do not depend on partitioning or on how a load is split into commits.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog, add_created_at, utc_now
from reelframe.operators.documents import (
    extract_credits,
    extract_songs,
    get_movie_ids_by_title,
    find_new_commentaries,
    with_existing_song,
    with_commentary_texts,
)
from reelframe.plans.joins import skew_join
from reelframe.plans.merging import TableChange
from reelframe.plans.numbering import Order, with_running_totals
from reelframe.plans.parallel import run_concurrently
from reelframe.plans.staging import freeze, stage, stage_with_metrics
from reelframe.schemas import CATALOG_TABLES, COMMENTARY_FIELDS
from reelframe.sources.movie_files import decode_movie_files

# SQL expressions for the number of ids a document consumes from each table's sequence.
_ID_COUNT_EXPRS = {
    "movies": "1",
    "cast_members": "size(cast_names)",
    "songs": "size(songs_order)",
    "commentaries": "text_count",
}


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading documents.

    Attributes:
        nested_songs: whether to load song texts under a block's ``songs`` key as well as flat ones.
        skip_repeats: whether to skip texts when one exists for the movie, song, type and language.
        loaded_at: the ``created_at`` timestamp of new movies and commentaries.
    """

    nested_songs: bool = True
    skip_repeats: bool = False
    loaded_at: datetime = field(default_factory=utc_now)


def stage_files(
    catalog: Catalog, files: DataFrame, options: LoadOptions, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Decode, validate and stage files, collecting metrics with ``stage_with_metrics``.

    Once staged, the ``texts`` column is read only to build commentaries. The catalog's id
    high-water marks are computed concurrently.
    """
    decoded = with_commentary_texts(decode_movie_files(files), options.nested_songs)
    prepared = decoded.withColumn("text_count", F.size("texts"))
    staged, _ = run_concurrently(
        catalog.spark,
        lambda: stage_with_metrics(prepared, **aggregates),
        lambda: catalog.id_marks,
    )
    return staged


def _first_occurrence_id_sql(table: str) -> str:
    return f"first_listed.load_order.{table} + first_listed.place"


class CatalogLoad:
    """Compute the catalog changes from loading staged, valid documents in ``order``.

    Attributes:
        documents: the documents without texts, each with its ``movie_id`` and ``created_movie``.
        earlier_marks: the id high-water marks before the load; every new id is greater.
        id_marks: the id high-water marks after the load.
        files_loaded: the number of documents.
        new_movies: the number of movies created by the load.
    """

    def __init__(
        self, catalog: Catalog, documents: DataFrame, order: Order, options: LoadOptions
    ):
        self._catalog = catalog
        self._options = options
        self._texts = documents.select("file_path", "commentary_type", "texts")

        numbered, id_counts = with_running_totals(
            documents.drop("texts"), order, _ID_COUNT_EXPRS
        )
        max_ids = self.earlier_marks = catalog.id_marks
        first_ids = ", ".join(
            f"{table} + {max_ids[table] + 1} AS {table}" for table in _ID_COUNT_EXPRS
        )
        numbered = numbered.withColumn("load_order", F.expr(f"struct({first_ids})"))
        movie_ids = (
            numbered.groupBy("movie_name")
            .agg(F.expr("min(load_order.movies) AS drawn_id"))
            .join(get_movie_ids_by_title(catalog, documents), "movie_name", "left")
            .selectExpr("movie_name", "coalesce(movie_id, drawn_id) AS movie_id")
        )
        with_movie_ids = skew_join(
            numbered.drop(*_ID_COUNT_EXPRS), movie_ids, "movie_name"
        )
        self.documents, metrics = stage_with_metrics(
            with_movie_ids.withColumn(
                "created_movie", F.expr("movie_id = load_order.movies")
            ),
            created="count_if(created_movie)",
        )
        self.id_marks = {
            table: max_ids[table] + id_counts[table] for table in _ID_COUNT_EXPRS
        }
        self.files_loaded = metrics["rows"]
        self.new_movies = metrics["created"]

    def changes(self, tables: Iterable[str] = CATALOG_TABLES) -> dict[str, TableChange]:
        """Return the ``TableChange`` for each of ``tables``."""
        builders = {
            "movies": self._movie_changes,
            "cast_members": self._cast_changes,
            "movie_cast": self._cast_changes,
            "songs": self._song_changes,
            "commentaries": self._song_changes,
        }
        required_builders = dict.fromkeys(builders[table] for table in tables)
        results = run_concurrently(self._catalog.spark, *required_builders)
        return {
            table: result[table]
            for result in results
            for table in result
            if table in tables
        }

    @cached_property
    def credits(self) -> DataFrame:
        """Distinct (title, actor) pairs; ``cast_id`` is null for actors not yet in the catalog."""
        return freeze(extract_credits(self._catalog, self.documents))

    @cached_property
    def songs(self) -> DataFrame:
        """Distinct (title, song) pairs, each with its ``song_id`` and an ``is_new`` flag."""
        incoming_songs = with_existing_song(
            self._catalog, extract_songs(self.documents)
        )
        return stage(
            incoming_songs.selectExpr(
                f"coalesce(song_id, {_first_occurrence_id_sql('songs')}) AS song_id",
                "movie_id",
                "song_name",
                "song_order",
                "stored_order",
                "song_id IS NULL AS is_new",
            )
        )

    def _movie_changes(self) -> dict[str, TableChange]:
        inserts = add_created_at(
            self.documents.filter("created_movie"), self._options.loaded_at
        )
        return {"movies": TableChange(inserts=inserts)}

    def _cast_changes(self) -> dict[str, TableChange]:
        unmatched_by_name = self.credits.filter("cast_id IS NULL").groupBy("cast_name")
        actors = unmatched_by_name.agg(
            F.expr(f"min({_first_occurrence_id_sql('cast_members')}) AS drawn_id")
        )
        links = skew_join(self.credits.filter("new_link"), actors, "cast_name", "left")
        return {
            "cast_members": TableChange(
                inserts=actors.withColumnRenamed("drawn_id", "cast_id")
            ),
            "movie_cast": TableChange(
                inserts=links.selectExpr(
                    "movie_id", "coalesce(cast_id, drawn_id) AS cast_id"
                )
            ),
        }

    def _song_changes(self) -> dict[str, TableChange]:
        reordered = self.songs.filter("NOT is_new AND NOT song_order <=> stored_order")
        return {
            "songs": TableChange(
                inserts=self.songs.filter("is_new"),
                patches=reordered.select("song_id", "song_order"),
            ),
            "commentaries": TableChange(
                inserts=add_created_at(self._commentaries(), self._options.loaded_at)
            ),
        }

    def _commentaries(self) -> DataFrame:
        """Build the commentary rows to insert.

        Ids are collected per document first, so the texts are shuffled only once, on a unique key.
        """
        document_songs = self.documents.selectExpr(
            "file_path",
            "movie_id",
            "posexplode(array_distinct(songs_order)) AS (i, song_name)",
        )
        song_ids = (
            skew_join(document_songs, self.songs, ["movie_id", "song_name"])
            .groupBy("file_path")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(i, song_id))).song_id AS song_ids"
                )
            )
        )
        ids = self.documents.selectExpr(
            "file_path",
            "movie_name",
            "movie_id",
            "load_order.commentaries AS load_order",
        ).join(song_ids, "file_path", "left")
        texts = self._texts.join(ids, "file_path").selectExpr(
            "*", "posexplode(texts) AS (place, text)"
        )
        rows = texts.selectExpr("* EXCEPT (text)", "text.*").selectExpr(
            "load_order + place AS commentary_id",
            "movie_id",
            "song_ids[song_index] AS song_id",
            *COMMENTARY_FIELDS,
            "movie_name",
            "song_name",
            "load_order",
        )
        return (
            find_new_commentaries(self._catalog, rows)
            if self._options.skip_repeats
            else rows
        )
