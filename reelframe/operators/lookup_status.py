"""Compute the status and result size of each lookup request using only row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.operators.lookups import (
    DEFAULT_LABELS,
    FILTERS,
    MATCHING_FILTERS_SQL,
    ROUTE_KEYS,
)
from reelframe.plans.joins import semi_join, skew_join
from reelframe.plans.merging import union_all
from reelframe.plans.staging import freeze
from reelframe.schemas import LABEL_FIELDS

_IS_TEXT_ROUTE = "route IN ('movie_commentary_text', 'song_commentary_text')"


def _compute_result_sizes(catalog: Catalog) -> DataFrame:
    """Return the sizes of non-empty results by ``route``, string ``key`` and the two filters."""

    def select_sizes(
        df: DataFrame, route: str, size_expr: str, filters=("''", "''")
    ) -> DataFrame:
        filter_exprs = (
            f"{value} AS {name}" for value, name in zip(filters, FILTERS, strict=True)
        )
        key_expr = f"string({ROUTE_KEYS[route]}) AS key"
        return df.selectExpr(
            f"'{route}' AS route",
            key_expr,
            *filter_exprs,
            f"bigint({size_expr}) AS size",
        )

    titles = catalog.movies.select("movie_id", "movie_name")
    song_counts = catalog.songs.groupBy("movie_id").count()
    label_counts = freeze(
        catalog.commentaries.groupBy("movie_id", "song_id", *LABEL_FIELDS).count()
    )
    filter_counts = label_counts.selectExpr("*", f"inline({MATCHING_FILTERS_SQL})")
    movie_texts = skew_join(label_counts.filter("song_id IS NULL"), titles, "movie_id")
    song_texts = skew_join(
        label_counts, catalog.songs.select("song_id", "song_name"), "song_id"
    )
    return union_all(
        [
            select_sizes(song_counts, "movie_songs", "count"),
            select_sizes(
                skew_join(song_counts, titles, "movie_id"),
                "songs_by_movie_name",
                "count",
            ),
            select_sizes(filter_counts, "movie_commentaries", "count", FILTERS),
            select_sizes(filter_counts, "song_commentaries", "count", FILTERS),
            select_sizes(movie_texts, "movie_commentary_text", "1", LABEL_FIELDS),
            select_sizes(song_texts, "song_commentary_text", "1", LABEL_FIELDS),
        ]
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize each request to a ``key_column``, a string ``key`` and its route's filters."""
    key_column_cases = " ".join(
        f"WHEN '{route}' THEN '{key}'" for route, key in ROUTE_KEYS.items()
    )
    key_cases = " ".join(
        f"WHEN '{route}' THEN string({key})" for route, key in ROUTE_KEYS.items()
    )
    return requests.selectExpr(
        "request_id",
        "route",
        f"CASE route {key_column_cases} END AS key_column",
        f"CASE route {key_cases} END AS key",
        *(
            f"""CASE WHEN {_IS_TEXT_ROUTE} THEN coalesce({label}, '{DEFAULT_LABELS[label]}')
                     WHEN endswith(route, '_commentaries') THEN coalesce({label}, '')
                     ELSE ''
                END AS {name}"""
            for label, name in zip(LABEL_FIELDS, FILTERS, strict=True)
        ),
    )


def answer_lookup_requests(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` and ``result_rows`` without materializing the results.

    The status distinguishes an unknown movie or song ('not_found') from an empty result ('ok').
    """
    normalized = _normalize_requests(requests)

    def unpivot_keys(table: DataFrame, id_column: str, name_column: str) -> DataFrame:
        stack_args = (
            f"'{id_column}', string({id_column}), '{name_column}', {name_column}"
        )
        return table.selectExpr(
            f"stack(2, {stack_args}) AS (key_column, key)", "true AS stored"
        )

    entity_key = ["key_column", "key"]
    query_key = ["route", "key", *FILTERS]
    catalog_keys = unpivot_keys(catalog.movies, "movie_id", "movie_name").unionByName(
        unpivot_keys(catalog.songs, "song_id", "song_name")
    )
    matched_keys = semi_join(catalog_keys, normalized, entity_key).distinct()
    sizes = semi_join(_compute_result_sizes(catalog), normalized, query_key).groupBy(
        *query_key
    )
    joined = skew_join(
        skew_join(normalized, matched_keys, entity_key, "left"),
        sizes.agg(F.expr("sum(size) AS size")),
        query_key,
        "left",
    )
    return joined.selectExpr(
        "request_id",
        "route",
        "CASE WHEN key IS NULL THEN 'invalid' WHEN stored THEN 'ok' ELSE 'not_found' END AS status",
        f"""CASE WHEN stored IS NULL THEN 0
                 WHEN route = 'complete_movie' THEN 1
                 WHEN size IS NULL THEN 0
                 WHEN {_IS_TEXT_ROUTE} THEN 1
                 ELSE size
            END AS result_rows""",
    )
