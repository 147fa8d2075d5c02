"""Tests that the word index scales by adding shards while shard size stays bounded."""

from pyspark.sql import functions as F

from reelframe.operators.word_index import postings, compute_word_statistics
from reelframe.plans.staging import stage
from tests.support.tables import assert_same_rows, get_final_plan, session_settings


def texts(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id AS commentary_id",
        "nullif(id % 4, 0) AS movie_id",
        "'English' AS language",
        "'la La w' || id % 2 AS commentary_text",
    )


def test_max_shard_size_does_not_grow_with_table_size(spark):
    def get_max_shard_size(num_rows: int) -> int:
        shard_sizes_df = (
            postings(texts(spark, num_rows)).groupBy(F.spark_partition_id()).count()
        )
        return max(row["count"] for row in shard_sizes_df.collect())

    with session_settings(spark, {"spark.reelframe.shard.bytes": "8000"}):
        assert get_max_shard_size(16_000) < 1.2 * get_max_shard_size(4_000)


def test_postings_are_repartitioned_before_aggregation(spark):
    statistics_df = compute_word_statistics(stage(postings(texts(spark, 8))))
    expected = [("la", 16, 8, 3, 0), ("w0", 4, 4, 1, 0), ("w1", 4, 4, 2, 1)]
    assert_same_rows(statistics_df, [("English", *row) for row in expected])
    assert "Aggregate" not in get_final_plan(statistics_df).rpartition("Exchange")[2]
