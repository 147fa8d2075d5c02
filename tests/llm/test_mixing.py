import math
from collections import Counter

import pytest

from reelframe.llm import mixing, queries
from reelframe.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_clashing_columns,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        unit_budget = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * unit_budget > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(weights.pop(source) * unit_budget, 2 * sizes[source])
    return targets


def test_query_meets_source_targets(spark, supplied):
    docs = read_stored_rows(supplied)
    rows_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, supplied.folder).collect()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    squared_sizes = Counter()
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert row.size == len(split_words(doc["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
        squared_sizes[doc["source"]] += row.size**2
    targets = reference_targets(sizes)
    for doc in docs:
        source, row = doc["source"], rows_by_id[doc["doc_id"]]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - targets[source]) < 2 * math.sqrt(
            squared_sizes[source]
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [
        ("a", 10, 5),
        ("b", 200, 2),
        ("c", 790, 1),
        ("empty", 0, 9),
        (None, 0, None),
    ]
    rates = mixing.compute_sampling_rates(
        create_small_dataframe(spark, rows, SOURCES_SCHEMA), 1.0, 2
    ).collect()
    assert {row.source: (row.target, row.rate) for row in rates} == {
        "a": (20, 2),
        "b": (400, 2),
        "c": (580, 580 / 790),
        "empty": (0, 0),
        None: (0, 0),
    }
    rates = mixing.compute_sampling_rates(
        create_small_dataframe(spark, rows[:3], SOURCES_SCHEMA), 9.0, 2
    ).collect()
    assert [row.rate for row in rates] == [2, 2, 2]


def test_copy_counts_use_seeded_stochastic_rounding(spark, without_broadcasts):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "1 AS size"
    )
    weights_df = create_small_dataframe(
        spark, [("a", 2.4), ("b", 0.6)], "source string, weight double"
    )
    rates_df = mixing.compute_sampling_rates(
        mixing.with_weights(mixing.compute_source_sizes(docs_df), weights_df), 1.0, 4
    )

    def count_copies(df, seed=0):
        copies_df = mixing.explode_copies(mixing.plan_copies(df, rates_df, seed=seed))
        return Counter(copies_df.select("source", "doc_id").collect())

    baseline = count_copies(docs_df)
    histogram = Counter((source, copies) for (source, _), copies in baseline.items())
    assert histogram == pytest.approx(
        {("a", 2): 6000, ("a", 3): 4000, ("b", 1): 6000}, rel=0.04
    )
    assert (
        count_copies(docs_df.repartition(5))
        == baseline
        != count_copies(docs_df, seed=1)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    sized_df = mixing.with_sizes(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    rows = mixing.plan_copies(
        sized_df, queries.compute_default_rates(sized_df)
    ).collect()
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += len(split_words(text))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(sizes)
    )
    assert preserves_clashing_columns(rows)
    empty_df = mixing.with_sizes(documents(spark, []))
    assert mixing.explode_copies(
        mixing.plan_copies(empty_df, queries.compute_default_rates(empty_df))
    ).isEmpty()
