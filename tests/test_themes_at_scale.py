"""Tests that the packed term-count blocks used to fit themes match a row-by-row computation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe import Catalog
from reelframe.functions.text import terms
from reelframe.operators import themes
from reelframe.plans.staging import stage
from tests.support.tables import assert_same_rows, get_final_plan, create_table_df

# Synthetic data, skewed towards movie 0. Movie 5 is missing from the movies table.
COMMENTARY_ROWS = [
    {
        "commentary_id": n,
        "movie_id": max(0, n % 12 - 6),
        "language": ("one", "two", None)[n % 5 % 3],
        "commentary_text": f"all all a{n % 7} b{n % 4}",
    }
    for n in range(96)
]


@pytest.mark.usefixtures("without_broadcasts")
def test_matrix_product_matches_reference_without_shuffling_blocks(spark, monkeypatch):
    monkeypatch.setattr(themes, "_LARGE_MOVIE_BYTES", 200)
    movies_df = create_table_df(
        spark, "movies", [{"movie_id": n, "movie_name": str(n)} for n in range(5)]
    )
    catalog = Catalog.of(
        spark,
        movies=movies_df,
        commentaries=create_table_df(spark, "commentaries", COMMENTARY_ROWS),
    )
    term_counts = Counter(
        (row["movie_id"], row["language"], term)
        for row in COMMENTARY_ROWS
        for term in set(row["commentary_text"].split())
        if row["movie_id"] < 5
    )
    expected_sums = Counter()
    for (movie_id, language, term), count in term_counts.items():
        expected_sums[language, term] += count.bit_length() * np.array(
            [movie_id, -0.5, 1]
        )

    with themes._Corpus(stage(themes._build_term_counts(catalog))) as corpus:
        vectors_df = movies_df.selectExpr(
            "movie_id", "array(double(movie_id), -0.5D) AS vector"
        )
        product_df = corpus.times(vectors_df, "movie_id", 2)
        assert_same_rows(
            corpus.vocabulary.join(product_df, "term_id").drop("term_id"),
            [
                (*term, sums[2], sums[:2].tolist(), sums[2])
                for term, sums in expected_sums.items()
            ],
        )
        plan_above_cache_scan = get_final_plan(product_df).split("InMemoryTableScan")[0]
        assert (
            "Exchange" not in plan_above_cache_scan.split("FlatMapCoGroupsInArrow")[1]
        )

        single_movie_product_df = corpus.times(
            vectors_df.filter("movie_id = 1"), "movie_id", 2
        )
        assert single_movie_product_df.count() == sum(
            movie_id == 1 for movie_id, *_ in term_counts
        )


def test_only_han_characters_are_tokenized_individually(spark):
    characters = (
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    )
    texts_df = spark.createDataFrame([("a".join(characters),)], "text string")
    reference_pattern = F.lit(r"\p{IsHan}|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+")
    assert texts_df.select(
        terms("text") == F.regexp_extract_all(F.lower("text"), reference_pattern, 0)
    ).first()[0]
