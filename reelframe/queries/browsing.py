"""Listing, search and summary queries over the catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelframe.catalog import Catalog
from reelframe.operators import listings, saved_searches, search, summaries
from reelframe.plans.paging import Page
from reelframe.plans.staging import new_staging_path
from reelframe.sources.snapshots import Snapshot
from reelframe.sources.tables import read_table

INVALID_SEARCHES_TABLE = "invalid_searches"


def list_movies(
    spark: SparkSession, data_dir: str, page: Page | None = None
) -> DataFrame:
    """List movies and their cast by title, returning all numbered pages or only ``page``."""
    return listings.list_movies(Catalog.from_folder(spark, data_dir), page)


def all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every movie with its release date, director and cast names joined into one string."""
    return listings.list_all_movies(Catalog.from_folder(spark, data_dir))


def movies_by_actor(
    spark: SparkSession, data_dir: str, name: str = "dral", page: Page | None = None
) -> DataFrame:
    """List movies featuring an actor whose name contains ``name``, with their full cast."""
    return listings.list_movies_by_actor(
        Catalog.from_folder(spark, data_dir), name, page
    )


def movies_by_director(
    spark: SparkSession, data_dir: str, name: str = "quen", page: Page | None = None
) -> DataFrame:
    """List movies whose director's name contains ``name``, with their cast."""
    return listings.list_movies_by_director(
        Catalog.from_folder(spark, data_dir), name, page
    )


def movies_by_year(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    page: Page | None = None,
) -> DataFrame:
    """List movies by release year, optionally filtered to ``year``."""
    return listings.list_movies_by_year(
        Catalog.from_folder(spark, data_dir), year, page
    )


def actor_filmography(
    spark: SparkSession, data_dir: str, name: str = "tel dralmuk"
) -> DataFrame:
    """Return the distinct movies of actors whose name contains ``name``, newest first."""
    return listings.get_actor_filmography(Catalog.from_folder(spark, data_dir), name)


def cast_counts(
    spark: SparkSession,
    data_dir: str,
    term: str | None = None,
    page: Page | None = None,
) -> DataFrame:
    """List actors by name with their movie counts."""
    return listings.cast_counts(Catalog.from_folder(spark, data_dir), term, page)


def director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank directors by movie count."""
    return listings.count_movies_by_director(Catalog.from_folder(spark, data_dir))


def earliest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies with the earliest release dates."""
    return listings.get_earliest_movies(Catalog.from_folder(spark, data_dir))


def search_movies(
    spark: SparkSession, data_dir: str, term: str = "vor", page: Page = Page()
) -> DataFrame:
    """Return a page of movies whose title, director or any actor name contains ``term``."""
    return search.search_movies(Catalog.from_folder(spark, data_dir), term, page)


def search_commentaries(
    spark: SparkSession,
    data_dir: str,
    term: str = "zorvel",
    commentary_type: str | None = "long",
    language: str | None = "English",
    page: Page = Page(),
) -> DataFrame:
    """Return a page of commentaries containing ``term``, with their movie and song names."""
    catalog = Catalog.from_folder(spark, data_dir)
    return search.search_commentaries(catalog, term, commentary_type, language, page)


def keyword_hits(
    spark: SparkSession, data_dir: str, keyword: str = "झोरवेली"
) -> DataFrame:
    """Find all commentaries containing ``keyword``, in any language."""
    return search.find_keyword_hits(Catalog.from_folder(spark, data_dir), keyword)


def commentary_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two short previews of each commentary."""
    return search.build_commentary_previews(read_table(spark, data_dir, "commentaries"))


def _load_validated_searches(
    spark: SparkSession, data_dir: str, route: str, out: str | None
) -> DataFrame:
    """Report invalid saved searches in ``invalid_searches`` and return all searches, unfiltered."""
    searches = read_table(spark, data_dir, "saved_searches")
    invalid = saved_searches.validate_searches(searches, route).filter(
        "reason IS NOT NULL"
    )
    snapshot = Snapshot.open(spark, out or new_staging_path(spark, "searches"))
    snapshot.replace_tables(
        {INVALID_SEARCHES_TABLE: invalid.select("search_id", "reason")}
    )
    return searches


def batch_search_movies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the saved movie searches and return the requested page of each."""
    searches = _load_validated_searches(spark, data_dir, "movies", out)
    return saved_searches.batch_search_movies(
        Catalog.from_folder(spark, data_dir), searches
    )


def batch_search_commentaries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the saved commentary searches and return the requested page of each."""
    searches = _load_validated_searches(spark, data_dir, "commentaries", out)
    return saved_searches.batch_search_commentaries(
        Catalog.from_folder(spark, data_dir), searches
    )


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies, songs, actors and commentaries in the catalog."""
    return summaries.catalog_stats(Catalog.from_folder(spark, data_dir))


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per release year."""
    return summaries.count_movies_per_year(Catalog.from_folder(spark, data_dir))


def approx_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of movies and songs with commentary, per language and type."""
    return summaries.estimate_coverage(read_table(spark, data_dir, "commentaries"))


def commentary_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commentary length quantiles per type and language."""
    return summaries.compute_length_quantiles(
        read_table(spark, data_dir, "commentaries")
    )
