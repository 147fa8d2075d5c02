"""Approximate nearest neighbour search by Euclidean distance, over balanced posting lists.

Based on Chen et al., "SPANN" (NeurIPS 2021). Each vector is assigned to its nearest centroid, and
replicated to a few more if it lies on a cluster boundary. A query finds centroids through an
in-memory graph and probes the lists whose distance is within a ratio of the nearest. That ratio
depends on how clustered the vectors are, so it is calibrated against brute force at build time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.centroids import (
    CentroidGraph,
    euclidean_distances,
    squared_distances,
)
from reelframe.llm.columns import named
from reelframe.llm.sampling import bounded_stratified_sample
from reelframe.plans.staging import stage
from reelframe.sources.tables import empty_table, create_small_dataframe

NUM_NEIGHBOURS = 10
TARGET_RECALL = 0.98
SAMPLE_ROWS = 131_072
SAMPLE_VALUES = 1 << 24
CALIBRATION_QUERIES = 200
MAX_REPLICAS = 4
BOUNDARY_RATIO = 1.02

# Approximate limit on both the queries and the vectors a task compares, regardless of list skew.
TILE_SIZE = 4096

_SAMPLES_PER_LIST = 32
_QUERY_BATCH_SIZE = 256

# Well above the relative rounding error of ``squared_distances``.
_ROUNDING_TOLERANCE = 1e-9

_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_POSTINGS_SCHEMA = "id bigint, vector array<double>, lists array<int>"


@dataclass(frozen=True)
class VectorIndex:
    """Posting-list index over vectors, grouped by dimension.

    ``postings`` holds the vectors of one dimension with their ``lists``, and ``sizes`` counts each
    vector in its primary list only. Every other dimension has its own index in ``others``, unless
    it has few enough vectors for brute force. Those are stored in ``rare``, one list per dimension.
    """

    postings: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    ratio: float
    others: tuple["VectorIndex", ...] = ()
    rare: DataFrame | None = None

    @property
    def dimension(self) -> int:
        return self.graph.centres.shape[1]


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    vector = named(vector_col)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        named(id_col).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return df.filter(is_valid).select(
        named(id_col).cast("long").alias("id"), vector.alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _assign_lists(
    vectors_df: DataFrame, assign_fn: Callable[[np.ndarray], list[np.ndarray]]
) -> DataFrame:
    def assign_batch(batch: pa.Array) -> pa.Array:
        return pa.array(assign_fn(_to_matrix(batch)), pa.list_(pa.int32()))

    return stage(
        vectors_df.withColumn(
            "lists", F.arrow_udf(assign_batch, "array<int>")("vector")
        )
    )


def _assign_lists_by_dimension(vectors_df: DataFrame) -> DataFrame:
    return stage(vectors_df.withColumn("lists", F.array(F.size("vector"))))


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, pa.Table | pa.RecordBatch]:
    dims = pc.list_value_length(rows["vector"])
    return {dim: rows.filter(pc.equal(dims, dim)) for dim in dims.unique().to_pylist()}


def _find_nearest(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int, skip_own: bool
) -> pa.RecordBatch:
    """Return the exact ``k`` nearest distinct ids in ``rows`` for each query."""
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        ids = rows["id"].to_numpy()
        points = _to_matrix(rows["vector"])
        cutoff_index = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            query_matrix = _to_matrix(batch["vector"])
            approx_sq_distances = squared_distances(query_matrix, points)
            thresholds = np.partition(approx_sq_distances, cutoff_index, axis=1)[
                :, cutoff_index
            ]
            thresholds += _ROUNDING_TOLERANCE * (
                thresholds + np.square(query_matrix).sum(axis=1)
            )
            candidate_masks = ~(approx_sq_distances > thresholds[:, None])
            for query_id, query, mask in zip(
                batch["id"].to_pylist(), query_matrix, candidate_masks
            ):
                if skip_own:
                    mask &= ids != query_id
                candidate_ids = ids[mask]
                scores = euclidean_distances(query, points[mask])
                order = np.lexsort((candidate_ids, scores))
                top_k = order[
                    np.sort(np.unique(candidate_ids[order], return_index=True)[1])[:k]
                ]
                results["query_id"] += [query_id] * len(top_k)
                results["vec_id"] += candidate_ids[top_k].tolist()
                results["score"] += scores[top_k].tolist()
    field_types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.record_batch(results, schema=pa.schema(field_types))


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge per-tile candidates. Each task keeps only the top ``k`` per query before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    top_k_df = candidates_df.withColumn(
        "rank", F.dense_rank().over(rank_window)
    ).filter(f"rank <= {k}")
    deduplicated_df = top_k_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return deduplicated_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )


def find_exact_neighbours(
    vectors_df: DataFrame, queries: pa.Table, k: int, skip_own: bool
) -> DataFrame:
    """Run a single-pass brute-force search for a bounded table of queries.

    Both inputs must have ``id`` and ``vector`` columns.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_dim = _group_by_dimension(queries)
        for batch in batches:
            for dim, rows in _group_by_dimension(batch).items():
                if dim in queries_by_dim:
                    yield _find_nearest(queries_by_dim[dim], rows, k, skip_own)

    return _merge_top_k(
        vectors_df.select("id", "vector").mapInArrow(
            scan_partition, _CANDIDATES_SCHEMA
        ),
        k,
    )


def _calibrate_probe_ratio(
    postings_df: DataFrame,
    graph: CentroidGraph,
    query_vectors: pa.ChunkedArray,
    k: int,
    target_recall: float,
) -> float:
    """Return the smallest probe ratio that reaches ``target_recall`` for sampled indexed vectors."""
    queries = pa.table({"id": np.arange(len(query_vectors)), "vector": query_vectors})
    ground_truth_df = find_exact_neighbours(
        postings_df, queries, k + 1, skip_own=False
    ).filter("rank > 1")
    neighbours_df = postings_df.join(
        F.broadcast(ground_truth_df.selectExpr("query_id", "vec_id AS id")), "id"
    )
    neighbour_lists = (
        neighbours_df.groupBy("query_id", "id").agg(F.min("lists")).drop("id").collect()
    )
    centroid_ids = np.arange(len(graph.centres))
    distances = [
        euclidean_distances(query, graph.centres) for query in _to_matrix(query_vectors)
    ]
    required_ratios = [
        distances[query_id][list_ids].min()
        / graph.yardstick(centroid_ids, distances[query_id])
        for query_id, list_ids in neighbour_lists
    ]
    return max(
        1.0,
        float(np.quantile(required_ratios or [1.0], target_recall, method="higher")),
    )


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    sample_values: int = SAMPLE_VALUES,
    max_replicas: int = MAX_REPLICAS,
) -> VectorIndex:
    """Index all valid vectors, calibrating searches to reach ``target_recall`` at ``k``.

    The number of lists is roughly the square root of the row count. Centroids are fitted on at most
    ``sample_rows`` distinct vectors with ``sample_values`` components in total, which also bounds
    the size of the graph sent to tasks. Distances are only defined between vectors of the same
    dimension, so all of this applies per dimension. If there are no valid rows, the index is empty.
    """
    vectors_df = filter_valid_vectors(df, id_col, vector_col)
    vector_dim = F.size("vector")
    counts = dict(vectors_df.groupBy(vector_dim).count().collect())
    if not counts:
        graph = CentroidGraph.fit(np.zeros((1, 1)), 1)
        return VectorIndex(
            empty_table(df.sparkSession, _POSTINGS_SCHEMA), graph, np.zeros(1), 1.0
        )

    most_common_dim, *other_dims = sorted(counts, key=lambda dim: (-counts[dim], dim))
    indexed_dims = [
        most_common_dim,
        *(dim for dim in other_dims if counts[dim] > TILE_SIZE),
    ]
    settings = k, target_recall, sample_rows, sample_values, max_replicas
    primary_index, *other_indexes = (
        _build_index_for_dimension(
            vectors_df.filter(vector_dim == dim), counts[dim], *settings
        )
        for dim in indexed_dims
    )
    has_rare_dims = len(indexed_dims) < len(counts)
    rare_df = (
        _assign_lists_by_dimension(vectors_df.filter(~vector_dim.isin(indexed_dims)))
        if has_rare_dims
        else None
    )
    return replace(primary_index, others=tuple(other_indexes), rare=rare_df)


def _build_index_for_dimension(
    vectors_df: DataFrame,
    num_vectors: int,
    k: int,
    target_recall: float,
    sample_rows: int,
    sample_values: int,
    max_replicas: int,
) -> VectorIndex:
    target_rows = _SAMPLES_PER_LIST * math.isqrt(num_vectors) + CALIBRATION_QUERIES
    examples_df = vectors_df.select(
        F.size("vector").alias("stratum"), F.col("vector").alias("example")
    )
    sample_df = bounded_stratified_sample(
        examples_df, min(target_rows, sample_rows), F.col("stratum"), sample_values
    )
    sample = sample_df.toArrow().sort_by("draw")["example"]
    points = _to_matrix(sample)
    graph = CentroidGraph.fit(points, max(1, len(points) // _SAMPLES_PER_LIST))

    def assign(batch: np.ndarray) -> list[np.ndarray]:
        return [
            list_ids[list_ids >= 0]
            for list_ids in graph.assign(batch, max_replicas, BOUNDARY_RATIO)
        ]

    postings_df = _assign_lists(vectors_df, assign)
    list_sizes = _count_rows_per_list(
        postings_df, F.col("lists")[0], F.count_distinct("id"), len(graph.centres)
    )
    # Centroids are biased towards the vectors they were fitted on, so those vectors need a larger
    # probe ratio than others do.
    probe_ratio = _calibrate_probe_ratio(
        postings_df, graph, sample[:CALIBRATION_QUERIES], k, target_recall
    )
    return VectorIndex(postings_df, graph, list_sizes, probe_ratio)


def _count_rows_per_list(
    df: DataFrame, list_expr: Column, count_expr: Column, num_lists: int
) -> np.ndarray:
    counts = np.zeros(num_lists, np.int64)
    for list_id, count in (
        df.withColumn("list", list_expr).groupBy("list").agg(count_expr).collect()
    ):
        counts[list_id] = count
    return counts


def _assign_tiles(
    df: DataFrame, band_counts_df: DataFrame, band_col: str, other_band_col: str
) -> DataFrame:
    """Hash each row into one band per list, and replicate it to every band of the other side."""
    exploded_df = df.select("id", "vector", F.explode("lists").alias("list"))
    return exploded_df.join(F.broadcast(band_counts_df), "list").select(
        "id",
        "vector",
        "list",
        F.pmod(F.hash("id", "vector"), F.col(f"{band_col}s")).alias(band_col),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_band_col}s") - 1)).alias(
            other_band_col
        ),
    )


def _route_queries(index: VectorIndex, queries_df: DataFrame, k: int) -> DataFrame:
    """Return the queries matching the index dimension, with the ``lists`` that each must probe."""
    graph = index.graph
    probe_ratio = index.ratio
    list_sizes = index.sizes
    return _assign_lists(
        queries_df.filter(F.size("vector") == index.dimension),
        lambda batch: [
            graph.route(query, probe_ratio, list_sizes, k + 1) for query in batch
        ],
    )


def _find_candidates(
    routed_df: DataFrame, postings_df: DataFrame, k: int, skip_own: bool, tile_side: int
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours within every tile of its ``lists``."""

    def count_bands(df: DataFrame) -> dict[int, int]:
        counts_df = df.select(F.explode("lists").alias("list")).groupBy("list").count()
        return {
            list_id: math.ceil(count / tile_side)
            for list_id, count in counts_df.collect()
        }

    query_bands = count_bands(routed_df)
    row_bands = count_bands(postings_df)
    band_counts = [
        (list_id, query_bands[list_id], row_bands[list_id])
        for list_id in query_bands
        if list_id in row_bands
    ]
    band_counts_df = create_small_dataframe(
        routed_df.sparkSession, band_counts, "list int, query_bands int, row_bands int"
    )

    def search_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_nearest(queries, rows, k, skip_own)])

    tile_keys = ["list", "query_band", "row_band"]
    grouped_queries = _assign_tiles(
        routed_df, band_counts_df, "query_band", "row_band"
    ).groupBy(*tile_keys)
    grouped_postings = _assign_tiles(
        postings_df, band_counts_df, "row_band", "query_band"
    ).groupBy(*tile_keys)
    return grouped_queries.cogroup(grouped_postings).applyInArrow(
        search_tile, _CANDIDATES_SCHEMA
    )


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = NUM_NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own: bool = True,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

    ``score`` is the exact distance in double precision, and ties go to the smaller id. With fewer
    than ``k`` candidates, all are returned. ``skip_own`` excludes the indexed row with the query's
    id. Queries are only compared with vectors of the same dimension, and invalid queries return no
    rows. Duplicate rows count once, and rows that share an id are deduplicated by minimum distance.
    Other columns are ignored, and an empty input or index gives empty output.
    """
    valid_queries_df = filter_valid_vectors(queries_df, id_col, vector_col).distinct()
    search_inputs = [
        (_route_queries(subindex, valid_queries_df, k), subindex.postings)
        for subindex in (index, *index.others)
    ]
    if index.rare is not None:
        search_inputs.append((_assign_lists_by_dimension(valid_queries_df), index.rare))
    candidate_dfs = (
        _find_candidates(routed_df, postings_df, k, skip_own, tile_side)
        for routed_df, postings_df in search_inputs
    )
    return _merge_top_k(reduce(DataFrame.union, candidate_dfs), k)


def measure_recall(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = NUM_NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_queries: int = 1000,
) -> float:
    """Return the recall of ``search`` against brute force, on up to ``max_queries`` queries."""
    valid_queries_df = filter_valid_vectors(queries_df, id_col, vector_col)
    sample_df = stage(valid_queries_df.orderBy(F.xxhash64("id")).limit(max_queries))
    postings_dfs = [
        index.postings,
        *(subindex.postings for subindex in index.others),
        index.rare,
    ]
    vectors_df = reduce(DataFrame.union, (df for df in postings_dfs if df is not None))
    ground_truth_df = find_exact_neighbours(
        vectors_df, sample_df.toArrow(), k, skip_own=True
    )
    retrieved_df = search(index, sample_df, k, "id", "vector").selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    joined_df = ground_truth_df.join(retrieved_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]
