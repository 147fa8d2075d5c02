"""Movie and actor listings.

Each listing takes an optional ``Page``. Without one it returns every row with its ``position`` and
its ``page`` number at the default page size, so that a whole site can be rendered at once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.functions.patterns import contains
from reelframe.plans.joins import semi_join, skew_join, prefilter_by_keys
from reelframe.plans.numbering import Order, number_rows, number_rows_per_group
from reelframe.plans.paging import PAGE_SIZE, Page, page_number_sql
from reelframe.plans.staging import stage
from reelframe.schemas import MOVIE_FIELDS

MOVIE_COLUMNS = ("movie_id", *MOVIE_FIELDS)
TITLE_ORDER = ("movie_name", "movie_id")

CAST_PAGE_SIZE = 50
MAX_CAST_PAGE_SIZE = 200


def cast_names(catalog: Catalog, movies: DataFrame | None = None) -> DataFrame:
    """Return ``movie_id`` and sorted ``cast_names`` for ``movies``, or for all movies if omitted.

    Movies with no known actors are excluded.
    """
    links = catalog.movie_cast
    actors = catalog.cast_members
    if movies is not None:
        filtered_links = prefilter_by_keys(links, movies, "movie_id")
        if filtered_links is links:
            links = skew_join(links, movies.select("movie_id"), "movie_id", "semi")
        else:
            links = stage(filtered_links)
            actors = prefilter_by_keys(actors, links, "cast_id")
    credits = skew_join(links, actors, "cast_id")
    return credits.groupBy("movie_id").agg(
        F.expr("sort_array(collect_list(cast_name)) AS cast_names")
    )


def with_cast_list(movies: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``cast_list``, the comma-separated ``cast_names``, or null if the movie has no cast."""
    cast_lists = names.selectExpr(
        "movie_id", "array_join(cast_names, ', ') AS cast_list"
    )
    return movies.join(cast_lists, "movie_id", "left")


def filter_movies_by_actor(catalog: Catalog, name: str) -> DataFrame:
    """Return the movies with at least one actor whose name contains ``name``."""
    actors = catalog.cast_members.filter(contains("cast_name", name)).select("cast_id")
    links = skew_join(catalog.movie_cast, actors, "cast_id", "semi")
    return semi_join(catalog.movies, links, "movie_id")


def _paginate(
    df: DataFrame, order: Order, page: Page | None, page_size: int
) -> DataFrame:
    if page is not None:
        return page.of(df, order)
    return number_rows(df, order).selectExpr("*", page_number_sql(page_size))


def _add_cast_to_listing(listing: DataFrame, names: DataFrame) -> DataFrame:
    extra_columns = [
        column for column in listing.columns if column not in MOVIE_COLUMNS
    ]
    return with_cast_list(listing, names).select(
        *MOVIE_COLUMNS, "cast_list", *extra_columns
    )


def build_movie_listing(
    catalog: Catalog, movies: DataFrame, page: Page | None
) -> DataFrame:
    """List the given catalog movies in title order, paginating before the cast is joined."""
    listing = _paginate(movies.select(*MOVIE_COLUMNS), TITLE_ORDER, page, PAGE_SIZE)
    is_full_catalog = page is None and movies is catalog.movies
    return _add_cast_to_listing(
        listing, cast_names(catalog, None if is_full_catalog else listing)
    )


def list_movies(catalog: Catalog, page: Page | None = None) -> DataFrame:
    """List all movies in title order, with their cast."""
    return build_movie_listing(catalog, catalog.movies, page)


def list_all_movies(catalog: Catalog) -> DataFrame:
    """List every movie with its release date, director and cast, unordered."""
    movies = catalog.movies.select("movie_id", "movie_name", "release_date", "director")
    return with_cast_list(movies, cast_names(catalog))


def list_movies_by_actor(
    catalog: Catalog, name: str, page: Page | None = None
) -> DataFrame:
    """List movies with an actor whose name contains ``name``, in title order with the full cast."""
    return build_movie_listing(catalog, filter_movies_by_actor(catalog, name), page)


def list_movies_by_director(
    catalog: Catalog, name: str, page: Page | None = None
) -> DataFrame:
    """List movies whose director contains ``name``, in title order."""
    return build_movie_listing(
        catalog, catalog.movies.filter(contains("director", name)), page
    )


def list_movies_by_year(
    catalog: Catalog, year: int | None = None, page: Page | None = None
) -> DataFrame:
    """List movies for one release year, or for all years with rows numbered per year."""
    dated_movies = catalog.movies.filter("release_date IS NOT NULL").selectExpr(
        *MOVIE_COLUMNS, "year(release_date) AS release_year"
    )
    if year is not None:
        # A range predicate, unlike year(release_date), is pushed down to the Parquet scan.
        in_year = F.col("release_date").between(date(year, 1, 1), date(year, 12, 31))
        listing = _paginate(dated_movies.filter(in_year), TITLE_ORDER, page, PAGE_SIZE)
        return _add_cast_to_listing(listing, cast_names(catalog, listing))
    numbered = number_rows_per_group(dated_movies, "release_year", TITLE_ORDER)
    listing = (
        page.cut(numbered)
        if page
        else numbered.selectExpr("*", page_number_sql(PAGE_SIZE))
    )
    return _add_cast_to_listing(listing, cast_names(catalog))


def get_actor_filmography(catalog: Catalog, name: str) -> DataFrame:
    """Return the distinct movies of actors whose name contains ``name``.

    Rows are sorted by release date descending, with nulls first.
    """
    columns = ("movie_name", "release_date", "director")
    movies = filter_movies_by_actor(catalog, name).select(*columns).distinct()
    order = [
        F.desc_nulls_first("release_date"),
        "movie_name",
        F.asc_nulls_last("director"),
    ]
    return number_rows(movies, order).select("position", *columns)


def make_cast_page(skip: int = 0, limit: int | None = CAST_PAGE_SIZE) -> Page:
    """Create a ``Page`` for the actor listing, which allows larger pages than movie listings."""
    return Page(skip, limit, MAX_CAST_PAGE_SIZE)


def cast_counts(
    catalog: Catalog, term: str | None = None, page: Page | None = None
) -> DataFrame:
    """List actors by name with their movie counts, optionally only names containing ``term``."""
    actors = catalog.cast_members
    if term:
        actors = actors.filter(contains("cast_name", term))
    listing = _paginate(actors, ("cast_name", "cast_id"), page, CAST_PAGE_SIZE)
    counts = (
        prefilter_by_keys(catalog.movie_cast, listing, "cast_id")
        .groupBy("cast_id")
        .count()
    )
    return listing.join(counts, "cast_id", "left").selectExpr(
        "cast_id",
        "cast_name",
        "coalesce(count, 0) AS movie_count",
        *listing.columns[2:]
    )


def count_movies_by_director(catalog: Catalog) -> DataFrame:
    """Rank directors by movie count descending, then by name."""
    directors = catalog.movies.filter("director IS NOT NULL").selectExpr(
        "director AS name"
    )
    counts = directors.groupBy("name").agg(F.expr("count(*) AS movie_count"))
    return number_rows(counts, [F.desc("movie_count"), "name"])


def get_earliest_movies(catalog: Catalog, count: int = 5) -> DataFrame:
    """Return the first ``count`` movies by release date, with null dates last."""
    order = [F.asc_nulls_last("release_date"), "movie_id"]
    movies = catalog.movies.select("movie_id", "movie_name", "release_date", "director")
    earliest = Page(limit=count, max_limit=count).of(movies, order)
    return earliest.selectExpr(
        "int(position) AS position", "movie_name", "release_date", "director"
    )
