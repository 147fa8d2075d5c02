"""Build movie documents with nested child records.

Cast, songs and commentaries are aggregated separately, since joining them all at once would cause
row fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.operators.listings import MOVIE_COLUMNS, cast_names, with_cast_list
from reelframe.plans.joins import semi_join, anti_join, prefilter_by_keys
from reelframe.plans.numbering import number_rows_per_group
from reelframe.plans.paging import page_number_sql
from reelframe.plans.parallel import estimate_task_count
from reelframe.plans.staging import stage_with_metrics
from reelframe.schemas import COMMENTARY_FIELDS
from reelframe.sources.tables import create_small_dataframe

COMMENTARIES_PER_PAGE = 100

# Salt buckets per task for a movie's pages, enough for hash partitioning to balance the load.
_SHARES_PER_TASK = 8

MovieIds = DataFrame | list[int] | None


def song_list_sql(*fields: str) -> str:
    """Build a SQL aggregate that collects a group's songs by ``song_order``, nulls last."""
    sorted_songs = "sort_array(collect_list(struct(song_order IS NULL, song_order, song_id, song_name)))"
    projection = ", ".join(f"song.{field} AS {field}" for field in fields)
    return f"transform({sorted_songs}, song -> struct({projection})) AS songs"


def with_song_names(catalog: Catalog, movies: DataFrame) -> DataFrame:
    """Add ``song_names``, sorted by ``song_order`` then name, and empty if there are no songs."""
    sorted_songs = (
        "sort_array(collect_list(struct(song_order IS NULL, song_order, song_name)))"
    )
    song_names = catalog.songs.groupBy("movie_id").agg(
        F.expr(f"{sorted_songs}.song_name AS song_names")
    )
    joined = movies.join(song_names, "movie_id", "left")
    return joined.withColumn("song_names", F.expr("coalesce(song_names, array())"))


def _filter_by_movie_ids(df: DataFrame, movie_ids: MovieIds) -> DataFrame:
    if movie_ids is None:
        return df.filter("movie_id IS NOT NULL")
    if isinstance(movie_ids, DataFrame):
        return semi_join(df, movie_ids, "movie_id")
    return df.filter(F.col("movie_id").isin(list(movie_ids)))


def _build_movie_headers(catalog: Catalog, movie_ids: MovieIds) -> DataFrame:
    """Build the fields repeated on every page of a movie: its columns, cast and songs."""
    movies = _filter_by_movie_ids(catalog.movies.select(*MOVIE_COLUMNS), movie_ids)
    actor_names = cast_names(catalog, None if movie_ids is None else movies)
    songs_by_movie = _filter_by_movie_ids(catalog.songs, movie_ids).groupBy("movie_id")
    song_lists = songs_by_movie.agg(
        F.expr(song_list_sql("song_id", "song_name", "song_order"))
    )
    return with_cast_list(movies, actor_names).join(song_lists, "movie_id", "left")


def _require_movies_exist(catalog: Catalog, movie_ids: DataFrame | list[int]) -> None:
    if not isinstance(movie_ids, DataFrame):
        movie_ids = create_small_dataframe(
            catalog.spark, [(id_,) for id_ in movie_ids], "movie_id bigint"
        )
    missing_row = anti_join(
        movie_ids, prefilter_by_keys(catalog.movies, movie_ids, "movie_id"), "movie_id"
    ).first()
    if missing_row is not None:
        raise LookupError(f"movie {missing_row['movie_id']} not found")


def movie_detail(
    catalog: Catalog, movie_ids: MovieIds = None, strict: bool = False
) -> DataFrame:
    """Return nested documents for all or selected movies: cast, ordered songs and commentaries.

    A movie may have millions of commentaries, so they are paginated at 100 per document. Pages are
    salted to spread them across tasks, and the header is replicated once per salt bucket.

    A movie without child records yields one document with empty lists. An unknown id yields none,
    or raises ``LookupError`` if ``strict`` is set.
    """
    if strict and movie_ids is not None:
        _require_movies_exist(catalog, movie_ids)
    commentaries = _filter_by_movie_ids(
        catalog.commentaries.drop("created_at"), movie_ids
    )
    num_tasks = estimate_task_count(commentaries)
    num_buckets = _SHARES_PER_TASK * num_tasks
    commentary_struct = (
        f"struct(commentary_id, song_id, {', '.join(COMMENTARY_FIELDS)})"
    )
    commentary_counts, metrics = stage_with_metrics(
        commentaries.groupBy("movie_id").count(), total="coalesce(sum(count), 0)"
    )
    numbered = number_rows_per_group(
        commentaries,
        "movie_id",
        ["commentary_id"],
        row_count=metrics["total"],
        sizes=commentary_counts,
    )
    pages = (
        numbered.selectExpr("*", page_number_sql(COMMENTARIES_PER_PAGE))
        .withColumn("share", F.expr(f"(page - 1) % {num_buckets}"))
        .repartition(num_tasks, "movie_id", "share")
        .groupBy("movie_id", "share", "page")
        .agg(F.expr(f"sort_array(collect_list({commentary_struct})) AS commentaries"))
    )
    last_bucket = (
        f"least(coalesce(count - 1, 0) DIV {COMMENTARIES_PER_PAGE}, {num_buckets - 1})"
    )
    headers = (
        _build_movie_headers(catalog, movie_ids)
        .join(
            commentary_counts.filter(f"count > {COMMENTARIES_PER_PAGE}"),
            "movie_id",
            "left",
        )
        .selectExpr("*", f"explode(sequence(0, {last_bucket})) AS share")
    )
    return headers.join(pages.hint("merge"), ["movie_id", "share"], "left").selectExpr(
        "movie_id",
        "coalesce(page, 1) AS page",
        *MOVIE_COLUMNS[1:],
        "cast_list",
        "coalesce(songs, array()) AS songs",
        "coalesce(commentaries, array()) AS commentaries",
    )
