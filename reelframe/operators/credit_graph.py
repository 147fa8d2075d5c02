"""The bipartite actor-movie graph, traversed via movies to avoid expanding casts into cliques."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.catalog import Catalog
from reelframe.plans.joins import get_broadcast_threshold, skew_join
from reelframe.plans.merging import union_all
from reelframe.plans.numbering import HOT_GROUP_THRESHOLD
from reelframe.plans.parallel import estimate_task_count
from reelframe.plans.staging import freeze, freeze_measured

LINKS_PER_TASK = 5_000_000
_LINK_BYTES = 32

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20
_ITERATIONS_PER_CHECKPOINT = 4
_LEVELS_PER_UNION = 32

_OPPOSITE_ID_COLUMN = {"cast_id": "movie_id", "movie_id": "cast_id"}
_DEGREE_COLUMNS = {"movie_id": "cast_size", "cast_id": "movie_count"}


def get_valid_links(catalog: Catalog) -> DataFrame:
    """Return the ``movie_cast`` rows whose movie and actor both exist in the catalog."""
    links = skew_join(
        catalog.movie_cast, catalog.movies.select("movie_id"), "movie_id", "semi"
    )
    return skew_join(links, catalog.cast_members.select("cast_id"), "cast_id", "semi")


def with_degrees(links: DataFrame) -> DataFrame:
    """Add the movie's ``cast_size`` and the actor's ``movie_count`` to each link."""
    links = result = freeze(links)
    for node_col, degree_col in _DEGREE_COLUMNS.items():
        result = skew_join(
            result,
            links.groupBy(node_col).agg(F.expr(f"count(*) AS {degree_col}")),
            node_col,
        )
    return result


class CreditGraph:
    """Actor-movie links prepared once for iterative message passing. Use as a context manager.

    Links are broadcast if their row count shows that they fit the session's broadcast threshold.
    Otherwise they are partitioned, sorted by join key and cached once per direction, with the links
    of high-degree nodes salted into slices of bounded size. Either way, a step shuffles only node
    values.
    """

    def __init__(self, links: DataFrame, slice_links: int = HOT_GROUP_THRESHOLD):
        self.links, metrics = freeze_measured(with_degrees(links))
        self._fits_broadcast = metrics["rows"] * _LINK_BYTES <= get_broadcast_threshold(
            links.sparkSession
        )
        self._slice_links = slice_links
        num_partitions = max(
            estimate_task_count(self.links), ceil(metrics["rows"] / LINKS_PER_TASK)
        )
        self._outgoing = {
            src_col: self._lay_out(src_col, num_partitions)
            for src_col in _OPPOSITE_ID_COLUMN
        }

    def __enter__(self) -> "CreditGraph":
        return self

    def __exit__(self, *_) -> None:
        for edges in self._outgoing.values():
            edges.unpersist()

    @property
    def actors(self) -> DataFrame:
        """The ``cast_id`` and ``degree`` of every actor with at least one link."""
        return self.links.selectExpr("cast_id", "movie_count AS degree").distinct()

    def step(self, nodes: DataFrame, src_col: str) -> DataFrame:
        """Propagate the value columns of ``nodes`` along every link, joining on ``src_col``.

        ``nodes`` must have a ``degree`` column. In the result, the source node's id and ``degree``
        are replaced by those of the destination node.
        """
        edges = self._outgoing[src_col]
        if self._fits_broadcast:
            return (
                nodes.drop("degree")
                .join(F.broadcast(edges), src_col)
                .drop(src_col, "slice")
            )
        replicated_nodes = nodes.selectExpr(
            "* EXCEPT (degree)",
            f"explode(sequence(0, {self._last_slice('degree')})) AS slice",
        )
        return (
            edges.hint("merge")
            .join(replicated_nodes, [src_col, "slice"])
            .drop(src_col, "slice")
        )

    def _last_slice(self, degree_col: str) -> str:
        return f"int(({degree_col} - 1) DIV {self._slice_links})"

    def _lay_out(self, src_col: str, num_partitions: int) -> DataFrame:
        dst_col = _OPPOSITE_ID_COLUMN[src_col]
        edges = self.links.selectExpr(
            src_col,
            f"int(pmod(xxhash64({dst_col}), {self._last_slice(_DEGREE_COLUMNS[src_col])} + 1)) AS slice",
            dst_col,
            f"{_DEGREE_COLUMNS[dst_col]} AS degree",
        )
        if self._fits_broadcast:
            return edges
        return (
            edges.repartition(num_partitions, src_col, "slice")
            .sortWithinPartitions(src_col, "slice")
            .persist()
        )


def compute_actor_pagerank(
    catalog: Catalog, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute actor PageRank for a random walk from an actor to one of their movies to its cast."""
    with CreditGraph(get_valid_links(catalog)) as graph:
        actors, metrics = freeze_measured(graph.actors)
        uniform_score = 1 / max(metrics["rows"], 1)
        scores = actors.withColumn("score", F.lit(uniform_score))
        for iteration in range(1, iterations + 1):
            actor_contribs = scores.selectExpr(
                "cast_id", "degree", "score / degree AS share"
            )
            contribs_by_movie = graph.step(actor_contribs, "cast_id").groupBy(
                "movie_id", "degree"
            )
            movie_contribs = graph.step(
                contribs_by_movie.agg(F.expr("sum(share) / degree AS share")),
                "movie_id",
            )
            scores = movie_contribs.groupBy("cast_id", "degree").agg(
                F.expr(
                    f"{(1 - DAMPING_FACTOR) * uniform_score}D + {DAMPING_FACTOR}D * sum(share) AS score"
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = freeze(scores)
    return scores.withColumnRenamed("degree", "movie_count")


def compute_costar_distance(catalog: Catalog) -> DataFrame:
    """Compute each actor's fewest co-star hops from the most credited actor; null if unreachable.

    Uses breadth-first search. The neighbours of a level can only be in the same, previous or next
    level, so each step needs just the last two levels rather than the full visited set.
    """
    with CreditGraph(get_valid_links(catalog)) as graph:
        source = graph.actors.orderBy(F.desc("degree"), "cast_id").limit(1)
        recent_levels, metrics = freeze_measured(
            source.withColumn("distance", F.lit(0)), new="count(*)"
        )
        levels, distance = [recent_levels], 0
        while metrics["new"]:
            frontier = recent_levels.filter(f"distance = {distance}").drop("distance")
            neighbours = graph.step(
                graph.step(frontier, "cast_id").distinct(), "movie_id"
            )
            visited = recent_levels.filter(f"distance >= {distance - 1}")
            distance += 1
            candidates = visited.unionByName(
                neighbours.withColumn("distance", F.lit(distance))
            )
            recent_levels, metrics = freeze_measured(
                candidates.groupBy("cast_id", "degree").agg(
                    F.expr("min(distance) AS distance")
                ),
                new=f"count_if(distance = {distance})",
            )
            levels.append(recent_levels.filter(f"distance = {distance}"))
            if len(levels) > _LEVELS_PER_UNION:
                levels = [freeze(union_all(levels).hint("rebalance"))]
    return catalog.cast_members.join(
        union_all(levels).drop("degree"), "cast_id", "left"
    )
