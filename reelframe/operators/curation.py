"""Clean up duplicates left by repeated loads with exact name matching, and report missing data."""

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.functions.text import digest
from reelframe.plans.components import connected_components
from reelframe.plans.joins import skew_join
from reelframe.plans.merging import TableChange, first_per_key
from reelframe.plans.parallel import ensure_parallelism, estimate_task_count
from reelframe.plans.staging import freeze, stage
from reelframe.schemas import LABEL_FIELDS, STRING

# The language that commentaries are written in, and those they are translated into.
ORIGINAL_LANGUAGE = "Hindi"
TARGET_LANGUAGES = (
    "Arabic",
    "Bengali",
    "English",
    "French",
    "German",
    "Gujarati",
    "Korean",
    "Mandarin",
    "Marathi",
    "Punjabi",
    "Russian",
    "Tamil",
    "Telugu",
)

_COMMENTARY_KEY = ("movie_id", "song_id", *LABEL_FIELDS)


def first_commentaries(commentaries: DataFrame) -> DataFrame:
    """Return the lowest ``commentary_id`` per movie, song, type and language.

    ``removed`` counts the other rows with the same key, and ``removed_different`` counts those
    whose text differs from the retained row's.
    """
    text_versions = commentaries.groupBy(
        *_COMMENTARY_KEY, digest("commentary_text")
    ).agg(F.expr("min(commentary_id) AS first_id"), F.expr("count(*) AS copies"))
    deduplicated = text_versions.groupBy(*_COMMENTARY_KEY).agg(
        F.expr("min(first_id) AS commentary_id"),
        F.expr("sum(copies) - 1 AS removed"),
        F.expr("sum(copies) - min_by(copies, first_id) AS removed_different"),
    )
    return deduplicated.drop(*_COMMENTARY_KEY)


def find_translation_gaps(commentaries: DataFrame) -> DataFrame:
    """Find the ``missing`` and ``untranslated`` target languages for each original commentary."""
    relevant = commentaries.where(
        F.col("movie_id").isNotNull()
        & F.col("language").isin(ORIGINAL_LANGUAGE, *TARGET_LANGUAGES)
    )
    text_digests = relevant.select(
        *_COMMENTARY_KEY, "commentary_id", digest("commentary_text").alias("digest")
    )
    group_keys = ("movie_id", "song_id", "commentary_type")
    translation_groups = (
        first_per_key(text_digests, _COMMENTARY_KEY, "commentary_id")
        .groupBy(*group_keys)
        .agg(F.expr("collect_list(struct(language, commentary_id, digest)) AS texts"))
        .selectExpr(
            "*",
            f"explode(filter(texts, t -> t.language = '{ORIGINAL_LANGUAGE}')) AS original",
        )
    )
    targets_expr = f"array{TARGET_LANGUAGES}"
    identical_texts_expr = "filter(texts, t -> t.digest = original.digest)"
    return translation_groups.selectExpr(
        "original.commentary_id AS original_id",
        *group_keys,
        f"array_except({targets_expr}, texts.language) AS missing",
        f"array_intersect({targets_expr}, {identical_texts_expr}.language) AS untranslated",
    )


class MovieMerge(NamedTuple):
    """The changes that merge duplicate movies, and mappings from each removed id to ``kept_id``."""

    changes: dict[str, TableChange]
    merged_movies: DataFrame
    merged_songs: DataFrame


def _find_duplicate_ids(df: DataFrame, key: str, match_cols: list[str]) -> DataFrame:
    """Map each duplicate's ``key`` to ``kept_id``, the lowest key with the same ``match_cols``."""
    groups = df.groupBy(*match_cols).agg(
        F.expr(f"min({key}) AS kept_id"), F.expr("count(*) AS size")
    )
    duplicates = skew_join(df, groups.where("size > 1"), match_cols).where(
        f"{key} <> kept_id"
    )
    return stage(duplicates.select(key, "kept_id"))


def _remap_ids(df: DataFrame, id_map: DataFrame, how: str) -> DataFrame:
    key = id_map.columns[0]
    joined = skew_join(df, id_map, key, how)
    return joined.withColumn(key, F.coalesce("kept_id", key)).drop("kept_id")


def merge_duplicate_movies(catalog: Catalog) -> MovieMerge:
    """Merge movies with the same title and date into the lowest id, deduplicating songs by name."""
    releases = catalog.movies.selectExpr(
        "movie_id", "movie_name", "coalesce(string(release_date), '') AS released"
    )
    movie_id_map = _find_duplicate_ids(releases, "movie_id", ["movie_name", "released"])
    full_movie_id_map = catalog.movies.select("movie_id").join(
        movie_id_map, "movie_id", "left"
    )
    song_id_map = _find_duplicate_ids(
        _remap_ids(catalog.songs, full_movie_id_map, "inner"),
        "song_id",
        ["movie_id", "song_name"],
    )

    links = _remap_ids(
        catalog.movie_cast.selectExpr("*", "movie_id AS source"),
        full_movie_id_map,
        "inner",
    )
    deduplicated_links = links.groupBy("movie_id", "cast_id").agg(
        F.expr("count(*) > 1 OR any(source <> movie_id) AS changed")
    )
    changed_links = stage(deduplicated_links.where("changed").drop("changed"))
    commentary_refs = catalog.commentaries.selectExpr(
        "commentary_id", "movie_id", "song_id", "struct(movie_id, song_id) AS before"
    )
    remapped_refs = _remap_ids(
        _remap_ids(commentary_refs, movie_id_map, "left"), song_id_map, "left"
    )
    changes = {
        "movies": TableChange(deletes=[movie_id_map.select("movie_id")]),
        "movie_cast": TableChange(
            inserts=changed_links,
            deletes=[movie_id_map.select("movie_id"), changed_links],
        ),
        "songs": TableChange(
            patches=_remap_ids(
                catalog.songs.select("song_id", "movie_id"), movie_id_map, "inner"
            ),
            deletes=[song_id_map.select("song_id")],
        ),
        "commentaries": TableChange(
            patches=stage(
                remapped_refs.where("before <> struct(movie_id, song_id)").drop(
                    "before"
                )
            )
        ),
    }
    return MovieMerge(changes, movie_id_map, song_id_map)


def _normalize_names(cast_members: DataFrame) -> DataFrame:
    @F.pandas_udf(STRING)
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    normalized_name = F.trim(
        F.regexp_replace(F.lower(normalize_nfc("cast_name")), r"(?U)\s+", " ")
    )
    return cast_members.withColumn("name", normalized_name)


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges between ``node`` ids that connect all distinct names at edit distance 1.

    Two names are one edit apart if and only if they share a blocking key: the prefix and suffix
    left by removing one character or by splitting the name between two. All names with the same
    key are linked to its lowest node, which avoids pairwise comparisons.
    """
    blocking_keys = names.selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS cut"
    ).selectExpr(
        "node",
        "left(name, cut DIV 2) AS head",
        "substring(name, (cut + 1) DIV 2 + 1) AS tail",
    )
    shared_keys = (
        blocking_keys.groupBy("head", "tail")
        .agg(F.expr("min(node) AS lowest"), F.expr("count(*) AS names"))
        .where("names > 1")
    )
    # Spark underestimates the size of exploded rows. A left join lets it broadcast only the right
    # side, whose size is known because it is staged.
    edges = skew_join(blocking_keys, stage(shared_keys), ["head", "tail"], "left")
    return edges.selectExpr("coalesce(lowest, node) AS a", "node AS b").distinct()


def group_similar_cast_names(cast_members: DataFrame) -> DataFrame:
    """Group actors whose normalized names are equal or chained by single-character edits."""
    actors = freeze(_normalize_names(ensure_parallelism(cast_members, "cast_id")))
    distinct_names = actors.groupBy("name").agg(
        F.expr("min(cast_id) AS node"), F.expr("count(*) AS actors")
    )
    names = freeze(distinct_names.repartition(estimate_task_count(actors), "node"))
    name_components = names.join(
        connected_components(_build_single_edit_edges(names)), "node", "left"
    )
    name_components = name_components.withColumn("leader", F.coalesce("leader", "node"))
    groups = name_components.groupBy("leader").agg(
        F.expr("min(node) AS group_id"), F.expr("sum(actors) AS group_size")
    )
    grouped_actors = skew_join(
        actors, skew_join(name_components, groups, "leader"), "name"
    )
    return grouped_actors.select("cast_id", "cast_name", "group_id", "group_size")
