"""A block-partitioned sparse matrix for repeated left or right multiplication by vector tables.

Joining vectors to matrix entries would shuffle one vector per entry on every multiplication.
Instead, the entries are packed once into persisted blocks of bounded size. Each multiplication
sends a block one copy of the vectors it needs, then aggregates the blocks' partial sums.
"""

from contextlib import AbstractContextManager
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans.joins import skew_join
from reelframe.plans.parallel import map_concurrently
from reelframe.plans.staging import stage
from reelframe.session import overriding

_CHUNKS_PER_BLOCK = 5


def pack_array(values: np.ndarray) -> pa.Array:
    """Serialize a chunk's weights or indices as int32 into one binary value, opaque to Spark."""
    return pa.array([values.astype(np.int32).tobytes()])


def single_row_scan_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set the Parquet reader batch size to 1, as each chunk row holds megabytes."""
    return overriding(spark, "spark.sql.parquet.columnarReaderBatchSize", 1)


def _multiply_block(
    source: str, target: str, chunks: pa.Table, input_vectors: pa.Table
) -> pa.Table:
    """Compute one block's partial product. Entries with no input vector contribute zero."""
    target_keys = pc.unique(pc.list_flatten(chunks[f"{target}_keys"]))
    if not len(input_vectors):
        return pa.table({})
    input_keys = input_vectors[source].combine_chunks()
    values = (
        pc.list_flatten(input_vectors["vector"])
        .to_numpy()
        .reshape(len(input_vectors), -1)
    )
    # An extra row of ones sums the weights. An extra column of zeros is used for missing keys.
    components = np.zeros((values.shape[1] + 1, len(input_vectors) + 1))
    components[:-1, :-1], components[-1, :-1] = values.T, 1
    sums = np.zeros((len(components), len(target_keys)))
    for i in range(len(chunks)):
        weights, source_indices, target_indices = (
            np.frombuffer(chunks[name][i].as_buffer(), np.int32).astype(dtype)
            for name, dtype in (
                ("weights", float),
                (f"{source}_places", np.intp),
                (f"{target}_places", np.intp),
            )
        )
        gather_indices = (
            pc.index_in(chunks[f"{source}_keys"][i].values, input_keys)
            .fill_null(-1)
            .to_numpy()
        )
        scatter_indices = pc.index_in(
            chunks[f"{target}_keys"][i].values, target_keys
        ).to_numpy()
        contributions = np.empty(len(weights))
        for component, component_sums in zip(components, sums, strict=True):
            component[gather_indices].take(
                source_indices, out=contributions, mode="clip"
            )
            contributions *= weights
            component_sums[scatter_indices] += np.bincount(
                target_indices, contributions
            )
    output_vectors = pa.FixedSizeListArray.from_arrays(
        sums[:-1].T.ravel(), len(sums) - 1
    )
    product = {
        target: target_keys,
        "vector": output_vectors.cast(pa.list_(pa.float64())),
        "size": sums[-1],
    }
    return pa.table(product).filter(sums[-1] > 0)


class SparseMatrix:
    """A sparse matrix of positive integer weights, indexed by the non-null keys of two ``sides``.

    Use as a context manager: the blocks stay persisted on the executors until exit.
    """

    def __init__(self, chunks_df: DataFrame, sides: tuple[str, str]):
        """Partition stored or staged chunks, numbered from 0 in the ``piece`` column, into blocks.

        Each chunk holds its entries' packed ``weights`` and, for each side, the distinct
        ``<side>_keys`` and the entries' packed indices into those keys, ``<side>_places``.
        """
        spark = chunks_df.sparkSession
        self._sides = sides
        num_chunks = chunks_df.count()
        num_cores = spark.sparkContext.defaultParallelism
        self._block_count = num_cores * max(
            1, ceil(num_chunks / _CHUNKS_PER_BLOCK / num_cores)
        )
        chunks_df = chunks_df.selectExpr(
            f"piece % {self._block_count} AS block",
            "weights",
            *(f"{side}_{suffix}" for side in sides for suffix in ("keys", "places")),
        )

        def build_routing_table(side: str) -> DataFrame:
            return stage(
                chunks_df.select(
                    "block", F.explode(f"{side}_keys").alias(side)
                ).distinct()
            )

        with single_row_scan_batches(spark):
            self._routes = dict(
                zip(
                    sides,
                    map_concurrently(spark, build_routing_table, sides),
                    strict=True,
                )
            )
            self._blocks = self._by_block(chunks_df).persist(StorageLevel.DISK_ONLY)
            self._blocks.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._block_count, "block")

    def times(self, vectors_df: DataFrame, source: str, vector_size: int) -> DataFrame:
        """Multiply the matrix by ``vectors_df``, which has one ``vector`` per ``source`` key.

        For each key on the other side with at least one matching input vector, returns the weighted
        sum of those vectors as ``vector`` and the sum of their weights as ``size``.
        """
        (target,) = set(self._sides) - {source}
        routed_df = skew_join(
            self._routes[source], vectors_df.select(source, "vector"), source
        )
        cogrouped = self._blocks.groupBy("block").cogroup(
            self._by_block(routed_df).groupBy("block")
        )
        key_type = self._routes[target].schema[target].dataType.simpleString()
        partial_sums_df = cogrouped.applyInArrow(
            lambda chunks, input_vectors: _multiply_block(
                source, target, chunks, input_vectors
            ),
            f"{target} {key_type}, vector array<double>, size double",
        )
        return partial_sums_df.groupBy(target).agg(
            F.expr(
                f"array({', '.join(f'sum(vector[{i}])' for i in range(vector_size))}) AS vector"
            ),
            F.expr("sum(size) AS size"),
        )
