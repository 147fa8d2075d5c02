"""Exact set-similarity joins on casts and filmographies, using prefix filtering.

Every set is sorted in the same global order, rarest elements first. Two sets that share ``t``
elements must share one that is not among the last ``t - 1`` of either (Chaudhuri, Ganti and
Kaushik, ICDE 2006). Hot keys such as very large casts or prolific actors sort last, so they fall
outside the prefixes used to generate candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.operators.credit_graph import get_valid_links, with_degrees
from reelframe.plans.joins import skew_join, generate_candidate_pairs
from reelframe.plans.numbering import number_rows_per_group
from reelframe.plans.staging import freeze, stage, stage_with_metrics


def _get_distinct_credits(catalog: Catalog) -> DataFrame:
    """Return deduplicated links with their degrees; duplicates would inflate overlap counts."""
    return with_degrees(get_valid_links(catalog).distinct())


def _join_pair_attributes(
    pairs: DataFrame, table: DataFrame, key: str, column: str
) -> DataFrame:
    for side in ("a", "b"):
        attributes = table.selectExpr(
            f"{key} AS {key}_{side}", f"{column} AS {column}_{side}"
        )
        pairs = skew_join(pairs, attributes, f"{key}_{side}")
    return pairs


def _find_candidate_actor_pairs(credits: DataFrame) -> DataFrame:
    """Return actor pairs that share a movie other than either actor's largest by cast size.

    Each pair includes the one (``movie_id``, ``cast_id``) link that could add another shared movie.
    """
    largest_movies = credits.groupBy("cast_id").agg(F.expr("max(movie) AS held_back"))
    prefixes = freeze(
        skew_join(credits, largest_movies, "cast_id").filter(
            "movie_id <> held_back.movie_id"
        )
    )
    return (
        generate_candidate_pairs(prefixes, "movie_id", "cast_id")
        .selectExpr(
            "a.cast_id AS cast_id_a",
            "b.cast_id AS cast_id_b",
            "a.movie.release_date",
            "least(a.held_back, b.held_back).movie_id AS movie_id",
            "least(a.held_back, b.held_back).release_date AS held_back_date",
            "if(a.held_back < b.held_back, b.cast_id, a.cast_id) AS cast_id",
        )
        .groupBy("cast_id_a", "cast_id_b", "movie_id", "cast_id", "held_back_date")
        .agg(
            F.expr("count(*) AS matched"),
            F.expr("min(release_date) AS first_date"),
            F.expr("max(release_date) AS last_date"),
        )
    )


def costar_pairs(catalog: Catalog) -> DataFrame:
    """Return actor pairs with at least two shared movies, and their first and last release dates.

    Each actor's largest movie by cast size is excluded from candidate generation. Of a pair's two
    excluded movies, only the smaller can be shared, which is checked with a single lookup.
    """
    eligible_credits = _get_distinct_credits(catalog).filter(
        "movie_count > 1 AND cast_size > 1"
    )
    dated_credits = skew_join(
        eligible_credits, catalog.movies.select("movie_id", "release_date"), "movie_id"
    )
    movie_sort_key = "struct(cast_size, movie_id, release_date) AS movie"
    credits = stage(dated_credits.selectExpr("cast_id", "movie_id", movie_sort_key))
    pairs = _find_candidate_actor_pairs(credits)
    links = credits.selectExpr("movie_id", "cast_id", "true AS shares_it")
    pair_stats = pairs.join(links, ["movie_id", "cast_id"], "left").selectExpr(
        "cast_id_a",
        "cast_id_b",
        "matched + if(shares_it, 1, 0) AS shared_movies",
        "least(first_date, if(shares_it, held_back_date, NULL)) AS first_release",
        "greatest(last_date, if(shares_it, held_back_date, NULL)) AS last_release",
    )
    with_names = _join_pair_attributes(
        pair_stats.filter("shared_movies > 1"),
        catalog.cast_members,
        "cast_id",
        "cast_name",
    )
    return with_names.select(
        *pair_stats.columns[:2], "cast_name_a", "cast_name_b", *pair_stats.columns[2:]
    )


def _find_candidate_movie_pairs(
    ranked: DataFrame, p: int, q: int, min_shared: int
) -> DataFrame:
    """Return movie pairs that pass the prefix and positional filters for similarity ``p / q``."""
    # If this is the first actor two casts share, the actors from this position on bound the overlap.
    overlap_bounds = ranked.selectExpr(
        "cast_id",
        "struct(cast_size, movie_id) AS movie",
        "cast_size - position + 1 AS rest",
    )
    prefixes = freeze(
        overlap_bounds.filter(
            f"rest >= {min_shared} AND {q} * rest >= {p} * movie.cast_size"
        )
    )
    can_match_larger_cast = f"{p + q} * a.rest >= {2 * p} * a.movie.cast_size"
    size_sum = "a.movie.cast_size + b.movie.cast_size"
    return (
        generate_candidate_pairs(
            prefixes, "cast_id", "movie", lower_if=can_match_larger_cast
        )
        .filter(f"{p + q} * least(a.rest, b.rest) >= {p} * ({size_sum})")
        .selectExpr(
            "least(a.movie.movie_id, b.movie.movie_id) AS movie_id_a",
            "greatest(a.movie.movie_id, b.movie.movie_id) AS movie_id_b",
            f"{size_sum} AS sizes",
        )
        .distinct()
    )


def similar_cast_movies(
    catalog: Catalog, min_similarity: Fraction = Fraction(3, 5), min_shared: int = 3
) -> DataFrame:
    """Return all pairs of movies with similar casts.

    A pair needs at least ``min_shared`` shared actors and a Jaccard similarity of at least
    ``min_similarity``.
    """
    p, q = min_similarity.as_integer_ratio()
    links, metrics = stage_with_metrics(
        _get_distinct_credits(catalog).filter(f"cast_size >= {min_shared}")
    )
    frequency_order = ["movie_count", "cast_id"]
    ranked = number_rows_per_group(
        links, "movie_id", frequency_order, row_count=metrics["rows"]
    )
    candidates = _find_candidate_movie_pairs(ranked, p, q, min_shared)
    cast_a, cast_b = (
        links.selectExpr(f"movie_id AS movie_id_{side}", "cast_id") for side in "ab"
    )
    with_cast_a = skew_join(candidates, cast_a, "movie_id_a")
    shared_cast = skew_join(with_cast_a, cast_b, ["movie_id_b", "cast_id"], "semi")
    overlap_counts = shared_cast.groupBy(*candidates.columns).count()
    similar_pairs = overlap_counts.filter(
        f"count >= {min_shared} AND {p + q} * count >= {p} * sizes"
    )
    return _join_pair_attributes(
        similar_pairs, catalog.movies, "movie_id", "movie_name"
    ).selectExpr(
        "movie_id_a",
        "movie_id_b",
        "int(count) AS shared_actors",
        "count / (sizes - count) AS similarity",
        "movie_name_a = movie_name_b AS same_title",
    )
