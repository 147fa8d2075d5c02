"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hashed priority. This removes a
constant fraction of the nodes, so even a long chain converges in O(log n) iterations. High-degree
nodes only pass through a partial ``min`` aggregation and skew-safe joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.plans.joins import skew_join
from reelframe.plans.staging import freeze, stage_with_metrics


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def sort_key_sql(node_col: str) -> str:
        # The first iteration orders by ID, so a star centred on its lowest ID contracts in one step.
        priority = f"xxhash64({node_col}, {seed})" if seed else node_col
        return f"struct({priority} AS priority, {node_col} AS id)"

    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({sort_key_sql('a')}, {sort_key_sql('b')}) AS best",
    )
    return endpoints_df.groupBy("node").agg(F.expr("min(best).id AS leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = skew_join(
            edges_df, leaders_df.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    cross_edges_df = edges_df.filter("leader_a <> leader_b")
    return cross_edges_df.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``leader``, its component representative."""
    leader_dfs = []
    edges_df, metrics = stage_with_metrics(edges_df.filter("a <> b"))
    while metrics["rows"]:
        leader_dfs.append(freeze(_select_leaders(edges_df, len(leader_dfs))))
        edges_df, metrics = stage_with_metrics(
            _contract_edges(edges_df, leader_dfs[-1])
        )
    labels_df = leader_dfs.pop() if leader_dfs else edges_df.toDF("node", "leader")
    for leaders_df in reversed(leader_dfs):
        joined_df = skew_join(
            leaders_df, labels_df.toDF("leader", "final"), "leader", "left"
        )
        labels_df = joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels_df
