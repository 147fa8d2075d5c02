"""Inverted index mapping each (language, word) pair to the commentaries that contain it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.text import words
from reelframe.plans.parallel import estimate_shard_count


def postings(commentaries_df: DataFrame) -> DataFrame:
    """Return one row per language, word and commentary, with term frequency as ``occurrences``.

    Commentaries are repartitioned into shards of bounded size and words are counted within each
    row, so shard size does not grow with table size or word skew. Each shard is sorted so that
    single-word lookups can skip data using Parquet statistics.
    """
    run_ends_sql = (
        "transform(words, (word, i) -> if(word <=> get(words, i + 1), -1, i))"
    )
    word_counts_sql = """transform(ends, (last, run) -> struct(
        words[last] AS word, bigint(last - coalesce(get(ends, run - 1), -1)) AS occurrences))"""
    return (
        commentaries_df.repartition(
            estimate_shard_count(commentaries_df), "commentary_id"
        )
        .withColumn("words", F.sort_array(words("commentary_text")))
        .withColumn("ends", F.expr(f"array_remove({run_ends_sql}, -1)"))
        .selectExpr("*", f"inline({word_counts_sql})")
        .select("language", "word", "commentary_id", "movie_id", "occurrences")
        .sortWithinPartitions("word", "language")
    )


def compute_word_statistics(index_df: DataFrame) -> DataFrame:
    """Compute occurrence, commentary and movie counts for each language and word in the index.

    Postings are repartitioned before aggregation. They compress so well that a task would
    otherwise hold tens of millions of (word, movie) pairs for a single input split.
    """
    group_cols = ["language", "word", "movie_id"]
    per_movie_df = (
        index_df.repartition(estimate_shard_count(index_df), *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("count(*) AS commentary_count"),
            F.expr("min(commentary_id) AS first_commentary_id"),
        )
    )
    return per_movie_df.groupBy("language", "word").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("sum(commentary_count) AS commentary_count"),
        F.expr("count(movie_id) AS movie_count"),
        F.expr("min(first_commentary_id) AS first_commentary_id"),
    )
