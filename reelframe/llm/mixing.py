"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are aggregated per source to derive a sampling rate. Each document is emitted ``floor(rate)``
times, plus once more with probability equal to the fractional part of the rate. Sources are never
collected to the driver, so high-cardinality sources such as web domains are supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.columns import (
    WORD_PATTERN,
    named,
    unique_column_name,
    text_or_empty,
    hash_uniform,
)
from reelframe.plans.joins import skew_join
from reelframe.plans.numbering import number_rows
from reelframe.plans.staging import stage


def _null_safe_source_key(source: Column) -> Column:
    """Return a join key under which null sources compare equal."""
    return F.array(source)


def with_sizes(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size``, the word count of the full text, or 0 if the text is null."""
    return docs_df.withColumn(
        "size",
        F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("long"),
    )


def compute_source_sizes(
    docs_df: DataFrame, source_col: str = "source", size_col: str = "size"
) -> DataFrame:
    """Return ``source_size`` per ``source``. Null is its own source, and null sizes count as 0."""
    source_size = F.coalesce(F.sum(named(size_col)), F.lit(0)).alias("source_size")
    return docs_df.groupBy(named(source_col).alias("source")).agg(source_size)


def with_weights(sources_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Join ``weight`` on ``source``, summing duplicate entries. Unmatched sources get 0."""
    join_key = _null_safe_source_key(F.col("source")).alias("key")
    summed_weights_df = weights_df.groupBy(join_key).agg(
        F.sum("weight").alias("weight")
    )
    weighted_df = skew_join(
        sources_df.select("source", "source_size", join_key),
        summed_weights_df,
        "key",
        "left",
    )
    return weighted_df.drop("key").fillna(0, ["weight"])


def with_cycled_weights(sources_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin in code point order, nulls last."""
    ranked_df = number_rows(stage(sources_df), [F.asc_nulls_last("source")])
    weight = F.lit([float(value) for value in weights])[
        (F.col("position") - 1) % len(weights)
    ]
    return ranked_df.withColumn("weight", weight).drop("position")


def _solve_size_per_weight(
    sources_df: DataFrame, total_share: float, max_repeats: float
) -> float:
    """Find the target size per unit weight by water-filling until no more sources hit their cap."""
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        max_size = F.col("source_size") * max_repeats
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * size_per_weight >= max_size
        )
        totals = sources_df.agg(
            F.sum("source_size").alias("size"),
            F.count_if(is_capped).alias("full"),
            F.sum(F.when(is_capped, max_size).otherwise(0)).alias("placed"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals["full"] <= prev_capped_count or not totals["open_weight"]:
            return size_per_weight
        prev_capped_count = totals["full"]
        size_per_weight = (total_share * totals["size"] - totals["placed"]) / totals[
            "open_weight"
        ]


def compute_sampling_rates(
    sources_df: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` and ``rate``, given one row per ``source`` with ``source_size`` and ``weight``.

    A budget of ``total_share`` times the combined size is allocated by weight. Each target is
    capped at ``max_repeats`` times its source's size; the excess is redistributed by weight, or
    dropped once all sources are capped. A source with no words, or with a null or non-positive
    weight, has target and rate 0.
    """
    if total_share < 0 or max_repeats < 0:
        raise ValueError("total_share and max_repeats must not be negative")
    sources_df = stage(
        sources_df.withColumn("weight", F.greatest(F.col("weight"), F.lit(0.0)))
    )
    size_per_weight = _solve_size_per_weight(
        sources_df, total_share, float(max_repeats)
    )
    target = F.least(
        F.col("weight") * size_per_weight, F.col("source_size") * float(max_repeats)
    )
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources_df.withColumns({"target": target, "rate": rate})


def plan_copies(
    docs_df: DataFrame,
    rates_df: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``copies``, and the ``source_size``, ``target`` and ``rate`` of its source.

    The extra copy is sampled using a hash of ``seed`` and the id, so duplicate rows get the same
    count; if the id is null, the whole row is hashed instead. Sources missing from ``rates_df`` get
    no copies. All rows are preserved regardless of their text, and empty input gives empty output.
    """
    key_col = unique_column_name(docs_df, "source")
    rates_col = unique_column_name(docs_df, "rates")
    fields = ("source_size", "target", "rate")
    lookup_df = rates_df.select(
        _null_safe_source_key(F.col("source")).alias(key_col),
        F.struct(*fields).alias(rates_col),
    )
    joined_df = skew_join(
        docs_df.withColumn(key_col, _null_safe_source_key(named(source_col))),
        lookup_df,
        key_col,
        "left",
    )

    row_struct = F.struct(*map(named, docs_df.columns))
    uniform_hash = hash_uniform(
        F.lit(seed), F.coalesce(named(id_col).cast("string"), row_struct.cast("string"))
    )
    rate = F.coalesce(F.col(rates_col)["rate"], F.lit(0.0))
    copies = F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")
    new_columns = {field: F.col(rates_col)[field] for field in fields} | {
        "copies": copies
    }
    return joined_df.withColumns(new_columns).drop(key_col, rates_col)


def explode_copies(planned_df: DataFrame) -> DataFrame:
    """Repeat each row from ``plan_copies`` ``copies`` times, adding a 1-based ``copy`` number."""
    sampled_df = planned_df.filter("copies > 0")
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
    )
