"""Draw bounded training samples that do not depend on partitioning, and fit models to them."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelframe.llm.batches import release_unused_memory
from reelframe.llm.columns import hash_uniform
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import stage

# The approximate pre-filter oversamples so that enough rows remain for the exact limit.
_SLACK, _SPARE_ROWS = 1.25, 30

Model = TypeVar("Model")


def bounded_stratified_sample(
    examples: DataFrame, max_rows: int, size: Column, max_size: int
) -> DataFrame:
    """Sample distinct ``example`` values uniformly from each non-null ``stratum``.

    Each stratum contributes at most ``max_rows`` examples, and stops once their cumulative ``size``
    reaches ``max_size``. Duplicates count once, so a frequent example cannot dominate the sample.
    The ``draw`` column is a deterministic sort key.
    """
    hashed_df = examples.select(
        "stratum", "example", hash_uniform(F.col("example")).alias("draw")
    )
    fraction = (_SLACK * max_rows + _SPARE_ROWS) / F.approx_count_distinct("draw")
    fractions_df = stage(hashed_df.groupBy("stratum").agg(fraction.alias("share")))
    candidates_df = skew_join(hashed_df, fractions_df, "stratum").where("draw < share")
    stratum_window = Window.partitionBy("stratum").orderBy("draw")
    preceding_size = F.sum(size).over(stratum_window) - size
    within_limits = (F.row_number().over(stratum_window) <= max_rows) & (
        preceding_size < max_size
    )
    ranked_df = candidates_df.dropDuplicates(["stratum", "draw"]).withColumn(
        "fits", within_limits
    )
    return ranked_df.where("fits").select("stratum", "example", "draw")


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Run ``fit`` on a sample in a single task, so that only the model is collected to the driver.

    The caller must bound the size of ``sample``. ``fit`` must accept rows in any order, as well as
    an empty table. The model must consist of built-in, numpy and Arrow values, since this package
    may not be installed on the executors.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            model_bytes = zstandard.compress(
                pickle.dumps(fit(pa.Table.from_batches(buffered_batches)))
            )
            buffered_batches.clear()
            release_unused_memory()
            yield pa.record_batch({"model": [model_bytes]})

    model_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    if not model_rows:
        return fit(to_arrow_schema(sample.schema).empty_table())
    return pickle.loads(zstandard.decompress(model_rows[0]["model"]))
