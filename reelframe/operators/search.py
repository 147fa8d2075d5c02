"""Single-term substring search over movies and commentaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.functions.patterns import contains, matches_label_filters
from reelframe.functions.text import truncate_text, text_preview
from reelframe.operators.listings import filter_movies_by_actor, build_movie_listing
from reelframe.plans.joins import skew_join, prefilter_by_keys
from reelframe.plans.paging import Page
from reelframe.schemas import COMMENTARY_FIELDS

# The subject of a commentary that is not about a song.
MOVIE_SUBJECT = "Movie"

PREVIEW_LENGTH = 200
HIT_PREVIEW_LENGTH = 100

HIT_ORDER = ("movie_name", "commentary_id")
HIT_COLUMNS = ("commentary_id", "movie_name", "subject", *COMMENTARY_FIELDS)


def _require_term(term: str) -> None:
    if not term:
        raise ValueError("the search term must not be empty")


def with_movie_name(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Add ``movie_name``, dropping rows whose movie is not in the catalog."""
    return skew_join(df, catalog.movies.select("movie_id", "movie_name"), "movie_id")


def _with_song_name(catalog: Catalog, hits: DataFrame) -> DataFrame:
    songs = prefilter_by_keys(
        catalog.songs.select("song_id", "song_name"), hits, "song_id"
    )
    return skew_join(hits, songs, "song_id", "left")


def with_subject(catalog: Catalog, hits: DataFrame) -> DataFrame:
    """Add ``subject``: the commentary's song name, or 'Movie' if it has no known song."""
    subject = F.coalesce("song_name", F.lit(MOVIE_SUBJECT))
    return _with_song_name(catalog, hits).withColumn("subject", subject)


def search_movies(catalog: Catalog, term: str, page: Page = Page()) -> DataFrame:
    """Return a page of movies whose title, director or any actor name contains ``term``.

    Results are ordered by title and include the full cast.
    """
    _require_term(term)
    is_direct_match = (
        contains("movie_name", term) | contains("director", term)
    ).eqNullSafe(True)
    matches = catalog.movies.filter(is_direct_match).unionByName(
        filter_movies_by_actor(catalog, term).filter(~is_direct_match)
    )
    return build_movie_listing(catalog, matches, page)


def search_commentaries(
    catalog: Catalog,
    term: str,
    commentary_type: str | None = None,
    language: str | None = None,
    page: Page = Page(),
) -> DataFrame:
    """Return a page of commentaries that contain ``term`` and pass the optional filters.

    Matches are ranked by movie title and commentary ID without their text, which is joined back
    only for the requested page.
    """
    _require_term(term)
    filtered = catalog.commentaries.filter(
        matches_label_filters(commentary_type, language)
    )
    matches = filtered.filter(contains("commentary_text", term))
    match_keys = matches.select("commentary_id", "movie_id", "song_id")
    hits = page.of(with_movie_name(catalog, match_keys), HIT_ORDER)
    texts = prefilter_by_keys(
        filtered.select("commentary_id", *COMMENTARY_FIELDS), hits, "commentary_id"
    )
    return (
        with_subject(catalog, hits)
        .join(texts, "commentary_id")
        .select(*HIT_COLUMNS, "position")
    )


def find_keyword_hits(catalog: Catalog, keyword: str) -> DataFrame:
    """Return all commentaries containing ``keyword``. ``subject`` is null for an unknown song."""
    matches = catalog.commentaries.filter(contains("commentary_text", keyword))
    return _with_song_name(catalog, with_movie_name(catalog, matches)).selectExpr(
        "movie_name",
        f"if(song_id IS NULL, '{MOVIE_SUBJECT}', song_name) AS subject",
        *COMMENTARY_FIELDS,
    )


def build_commentary_previews(commentaries: DataFrame) -> DataFrame:
    """Build the previews that listings and search hits show instead of the full text."""
    return commentaries.select(
        "commentary_id",
        truncate_text("commentary_text", PREVIEW_LENGTH).alias("preview"),
        text_preview("commentary_text", HIT_PREVIEW_LENGTH).alias("hit_preview"),
    )
