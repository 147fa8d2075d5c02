"""Suggest actors that may be missing from a cast list, based on actor communities.

Communities (the ``circle`` column) are detected by label propagation over the movie-actor links.
An actor's score for a movie is the number of its cast members in that actor's community, times the
actor's share of the community's credits. The ranking within a community is therefore the same for
every movie, so each movie's exact top-k comes from the top actors of a few communities, without
scoring any movie against all actors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.credit_graph import CreditGraph
from reelframe.plans.joins import skew_join
from reelframe.plans.numbering import HOT_GROUP_THRESHOLD, number_rows_per_group
from reelframe.plans.staging import freeze, freeze_measured, stage

NUM_SUGGESTIONS = 10
PROPAGATION_STEPS = 4

# Added to each community's total credits so that tiny communities do not get overconfident scores.
_SMOOTHING = 20
# All actors also form one low-weight community, which backfills movies with few candidates.
_GLOBAL_POPULARITY_WEIGHT = 0.001
# Votes are scaled to integers so that their sums, and thus the communities, are deterministic.
_VOTE_SCALE = 1_000


def _select_majority_community(votes: DataFrame, node_col: str) -> DataFrame:
    """Select the community with the most votes per node, breaking ties by hash to avoid id bias."""
    vote_totals = votes.groupBy(node_col, "degree", "circle").agg(
        F.expr("sum(vote) AS votes")
    )
    winners = vote_totals.groupBy(node_col, "degree").agg(
        F.expr("max(struct(votes, xxhash64(circle), circle)) AS winner")
    )
    return winners.select(node_col, "degree", "winner.circle", "winner.votes")


def detect_actor_communities(
    graph: CreditGraph, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Run label propagation and return each actor's ``cast_id``, ``degree`` and ``circle``.

    A movie's vote is weighted by the fraction of its cast in its majority community.
    """
    actors = graph.actors.withColumn("circle", F.col("cast_id"))
    for _ in range(steps):
        movies = _select_majority_community(
            graph.step(actors.withColumn("vote", F.lit(_VOTE_SCALE)), "cast_id"),
            "movie_id",
        )
        movie_votes = movies.selectExpr(
            "* EXCEPT (votes)", "greatest(votes DIV degree, 1) AS vote"
        )
        actors = freeze(
            _select_majority_community(
                graph.step(movie_votes, "movie_id"), "cast_id"
            ).drop("votes")
        )
    return actors


def suggest_cast(links: DataFrame, top_k: int = NUM_SUGGESTIONS) -> DataFrame:
    """For each movie in ``links``, return the ``top_k`` highest-scoring actors not in its cast."""
    with CreditGraph(links) as graph:
        communities = detect_actor_communities(graph)
    community_keys = ["circle", "weight"]
    membership_expr = (
        f"stack(2, circle, 1D, 0L, {_GLOBAL_POPULARITY_WEIGHT}D) AS (circle, weight)"
    )
    memberships, metrics = freeze_measured(
        communities.selectExpr("cast_id", "degree", membership_expr)
    )
    ranked = number_rows_per_group(
        memberships,
        community_keys,
        [F.desc("degree"), "cast_id"],
        "rank",
        row_count=metrics["rows"],
    )
    credit_totals = memberships.groupBy(*community_keys).agg(
        F.expr("sum(degree) AS credits")
    )
    members = stage(
        skew_join(ranked, credit_totals, community_keys).selectExpr(
            *community_keys,
            "rank",
            "cast_id",
            f"weight * degree / (credits + {_SMOOTHING}) AS appeal",
        )
    )

    existing_links = graph.links.select("movie_id", "cast_id")
    cast_counts = (
        skew_join(existing_links, members, "cast_id")
        .groupBy("movie_id", *community_keys)
        .count()
    )
    # The movie's existing cast may hold the community's top ranks, so fetch that many extra ranks.
    # Split the rank range into chunks to spread it across tasks.
    rank_chunks = cast_counts.selectExpr(
        "*", f"explode(sequence(1, count + {top_k}, {HOT_GROUP_THRESHOLD})) AS start"
    )
    candidate_ranks = rank_chunks.repartition("movie_id", "circle", "start").selectExpr(
        "*",
        f"explode(sequence(start, least(start + {HOT_GROUP_THRESHOLD - 1}, count + {top_k}))) AS rank",
    )
    scored = (
        skew_join(candidate_ranks, members, [*community_keys, "rank"])
        .groupBy("movie_id", "cast_id")
        .agg(F.expr("max(count * appeal) AS score"))
        .join(existing_links, ["movie_id", "cast_id"], "anti")
    )
    score_window = Window.partitionBy("movie_id").orderBy(F.desc("score"), "cast_id")
    suggestions = scored.withColumn(
        "position", F.row_number().over(score_window)
    ).filter(f"position <= {top_k}")
    return suggestions.select("movie_id", "position", "cast_id", "score")


def compute_holdout_recall(suggestions: DataFrame, held_out: DataFrame) -> float | None:
    """Return the fraction of held-out links that were suggested, or None if ``held_out`` is empty."""
    joined = held_out.join(suggestions, ["movie_id", "cast_id"], "left")
    return joined.selectExpr("avg(int(score IS NOT NULL))").first()[0]
