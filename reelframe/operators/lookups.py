"""Batch key lookups, implemented as joins against a DataFrame of requests.

Requests have the ``lookup_requests`` schema. They are skewed towards popular movies, so each
result is computed once per distinct key and then joined back to the requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.functions.patterns import matches_label_filters
from reelframe.operators.details import song_list_sql
from reelframe.operators.listings import cast_names
from reelframe.plans.joins import semi_join, skew_join, prefilter_by_keys
from reelframe.plans.merging import first_per_key
from reelframe.plans.numbering import number_rows_per_group
from reelframe.plans.staging import freeze_measured
from reelframe.schemas import LABEL_FIELDS, TABLES
from reelframe.sources.tables import conform_to_schema

# The request column that each route uses as its lookup key.
ROUTE_KEYS = {
    "movie_songs": "movie_id",
    "movie_commentaries": "movie_id",
    "song_commentaries": "song_id",
    "songs_by_movie_name": "movie_name",
    "movie_commentary_text": "movie_name",
    "song_commentary_text": "song_name",
    "complete_movie": "movie_name",
}

# Default commentary type and language for single-text requests.
DEFAULT_LABELS = {"commentary_type": "long", "language": "Hindi"}

FILTERS = ("type_filter", "language_filter")
_REQUEST_FILTERS = [
    f"coalesce({label}, '') AS {name}"
    for label, name in zip(LABEL_FIELDS, FILTERS, strict=True)
]
# The distinct filter pairs (at most four) that match a commentary; '' means no filter.
MATCHING_FILTERS_SQL = """array_distinct(array(
    struct(commentary_type AS type_filter, language AS language_filter),
    struct(commentary_type AS type_filter, '' AS language_filter),
    struct('' AS type_filter, language AS language_filter),
    struct('' AS type_filter, '' AS language_filter)))"""


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(f"route = '{route}'")


def _number_songs(songs: DataFrame, key: str) -> DataFrame:
    songs, metrics = freeze_measured(songs)
    order = [F.asc_nulls_last("song_order"), "song_id"]
    numbered = number_rows_per_group(songs, key, order, row_count=metrics["rows"])
    return numbered.withColumn("position", F.expr("int(position)"))


def movie_songs(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the ordered songs of each requested ``movie_id``."""
    route_requests = _filter_by_route(requests, "movie_songs").select(
        "request_id", "movie_id"
    )
    movies = semi_join(catalog.movies.select("movie_id"), route_requests, "movie_id")
    songs = _number_songs(
        skew_join(catalog.songs, movies, "movie_id", "semi"), "movie_id"
    )
    return skew_join(route_requests, songs, "movie_id").select(
        "request_id", *songs.columns
    )


def songs_by_movie_name(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the ordered songs of all movies with each requested title."""
    route_requests = _filter_by_route(requests, "songs_by_movie_name").select(
        "request_id", "movie_name"
    )
    movies = semi_join(
        catalog.movies.select("movie_id", "movie_name"), route_requests, "movie_name"
    )
    songs = _number_songs(skew_join(catalog.songs, movies, "movie_id"), "movie_name")
    return skew_join(route_requests, songs, "movie_name").drop("movie_name", "movie_id")


def _filter_commentaries(
    catalog: Catalog, requests: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return the commentaries that match each distinct requested key and filter pair.

    Queries are matched to label groups first, so that each text goes through a single join.
    """
    queries = requests.selectExpr(key, *_REQUEST_FILTERS).distinct()
    valid_queries = skew_join(
        queries, prefilter_by_keys(parents.select(key), queries, key), key, "semi"
    )
    commentaries = prefilter_by_keys(
        catalog.commentaries.drop("created_at"), queries, key
    )
    label_groups = commentaries.select(key, *LABEL_FIELDS).distinct()
    group_filters = label_groups.selectExpr("*", f"inline({MATCHING_FILTERS_SQL})")
    matched_groups = (
        skew_join(group_filters, valid_queries, [key, *FILTERS], "semi")
        .groupBy(key, *LABEL_FIELDS)
        .agg(F.collect_list(F.struct(*FILTERS)).alias("questions"))
    )
    results = skew_join(commentaries, matched_groups, [key, *LABEL_FIELDS])
    return results.selectExpr("inline(questions)", *commentaries.columns)


def movie_commentaries(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return movie- and song-level commentaries, once per distinct movie and filter pair."""
    route_requests = _filter_by_route(requests, "movie_commentaries")
    return _filter_commentaries(catalog, route_requests, catalog.movies, "movie_id")


def song_commentaries(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return song commentaries, once per distinct song and filter pair."""
    route_requests = _filter_by_route(requests, "song_commentaries")
    return _filter_commentaries(catalog, route_requests, catalog.songs, "song_id")


def _get_first_commentaries(
    commentaries: DataFrame, parents: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the lowest-id commentary for each requested name, type and language.

    ``parents`` must have exactly two columns: the id, then the name.
    """
    key, name = parents.columns
    matched_parents = semi_join(parents, requests, name)
    commentaries = prefilter_by_keys(commentaries, matched_parents, key)
    min_id = F.expr("min(commentary_id) AS commentary_id")
    per_parent = commentaries.groupBy(key, *LABEL_FIELDS).agg(min_id)
    per_name = (
        skew_join(per_parent, matched_parents, key)
        .groupBy(name, *LABEL_FIELDS)
        .agg(min_id)
    )
    matched_ids = semi_join(per_name, requests, [name, *LABEL_FIELDS])
    return matched_ids.join(
        commentaries.select("commentary_id", "commentary_text"), "commentary_id"
    )


def _resolve_text_requests(
    requests: DataFrame, commentaries: DataFrame, parents: DataFrame
) -> DataFrame:
    join_keys = [parents.columns[1], *LABEL_FIELDS]
    queries = requests.select("request_id", *join_keys).fillna(DEFAULT_LABELS)
    results = skew_join(
        queries,
        _get_first_commentaries(commentaries, parents, queries),
        join_keys,
        "left",
    )
    return results.select("request_id", "commentary_id", "commentary_text")


def movie_commentary_text(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return one movie-level text per request by title, type and language, or null if not found."""
    return _resolve_text_requests(
        _filter_by_route(requests, "movie_commentary_text"),
        catalog.commentaries.filter("song_id IS NULL"),
        catalog.movies.select("movie_id", "movie_name"),
    )


def song_commentary_text(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return one text per request by song name across all movies, or null if not found."""
    return _resolve_text_requests(
        _filter_by_route(requests, "song_commentary_text"),
        catalog.commentaries,
        catalog.songs.select("song_id", "song_name"),
    )


def complete_movie(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the lowest-id movie and its cast for each requested title.

    The songs and default commentary text are taken from all movies with that title.
    """
    route_requests = _filter_by_route(requests, "complete_movie").select(
        "request_id", "movie_name"
    )
    matched_movies = semi_join(catalog.movies, route_requests, "movie_name")
    titles = matched_movies.select("movie_id", "movie_name")
    songs = skew_join(catalog.songs, titles, "movie_id").groupBy("movie_name")
    default_labels = {label: F.lit(value) for label, value in DEFAULT_LABELS.items()}
    texts = _get_first_commentaries(
        catalog.commentaries.filter("song_id IS NULL").filter(
            matches_label_filters(**DEFAULT_LABELS)
        ),
        catalog.movies.select("movie_id", "movie_name"),
        route_requests.withColumns(default_labels),
    )
    records = (
        first_per_key(matched_movies, "movie_name", "movie_id")
        .join(
            songs.agg(F.expr(song_list_sql("song_name", "song_order"))),
            "movie_name",
            "left",
        )
        .join(texts, "movie_name", "left")
        .join(cast_names(catalog, titles), "movie_id", "left")
    )
    return skew_join(route_requests, records, "movie_name").selectExpr(
        "request_id",
        *catalog.movies.columns,
        "coalesce(cast_names, array()) AS cast_names",
        "coalesce(songs, array()) AS songs",
        "commentary_text AS commentary",
    )


_ROUTE_HANDLERS = {
    "movie_songs": movie_songs,
    "movie_commentaries": movie_commentaries,
    "song_commentaries": song_commentaries,
    "songs_by_movie_name": songs_by_movie_name,
    "movie_commentary_text": movie_commentary_text,
    "song_commentary_text": song_commentary_text,
    "complete_movie": complete_movie,
}


def run_lookup(
    catalog: Catalog,
    route: str,
    key: int | str,
    commentary_type: str | None = None,
    language: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a single lookup request. With ``strict``, an unknown key raises ``LookupError``."""
    if route not in ROUTE_KEYS:
        raise ValueError(f"route must be one of {sorted(ROUTE_KEYS)}, got {route!r}")
    values = {
        "request_id": 1,
        "route": route,
        ROUTE_KEYS[route]: key,
        "commentary_type": commentary_type,
        "language": language,
    }
    row = catalog.spark.range(1, numPartitions=1).withColumns(
        {column: F.lit(value) for column, value in values.items()}
    )
    request = conform_to_schema(row, TABLES["lookup_requests"])
    if strict:
        column = ROUTE_KEYS[route]
        parents = catalog.movies if column in catalog.movies.columns else catalog.songs
        if parents.filter(F.col(column) == key).isEmpty():
            raise LookupError(f"no {column} {key!r} in the catalog")
    return _ROUTE_HANDLERS[route](catalog, request).drop("request_id", *FILTERS)
