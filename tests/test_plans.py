"""Test that the plan helpers return exact results across partitions and split hot keys."""

from collections import defaultdict
from itertools import accumulate, combinations
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelframe.plans.components import connected_components
from reelframe.plans.joins import skew_join, generate_candidate_pairs, prefilter_by_keys
from reelframe.plans.numbering import (
    number_rows,
    number_rows_per_group,
    with_running_totals,
)
from reelframe.plans.paging import Page
from reelframe.plans.staging import scratch_scope, get_staging_dir, stage
from reelframe.sources.filesystem import SharedPath
from tests.support.tables import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return two hot groups and many small ones, with a sort order unrelated to partitioning."""
    group_expr = "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 7 = 0 THEN 60 ELSE id % 100 END"
    return spark.range(3_000, numPartitions=6).selectExpr(
        f"{group_expr} AS grp", "id * 7919 % 3001 AS item"
    )


def test_rows_are_numbered_across_partitions(skewed):
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: -row["item"])
    numbered_df = number_rows(skewed, [F.desc("item")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df,
        [
            (*row.values(), row_number)
            for row_number, row in enumerate(sorted_rows, start=1)
        ],
    )


def test_running_totals_accumulate_across_partitions(skewed):
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: row["item"])
    prefix_sums = list(accumulate((row["grp"] for row in sorted_rows), initial=0))
    result_df, totals = with_running_totals(skewed, ["item"], {"before": "grp"})
    assert_same_rows(
        result_df,
        [
            (*row.values(), prefix_sum)
            for row, prefix_sum in zip(sorted_rows, prefix_sums, strict=False)
        ],
    )
    assert totals == {"before": prefix_sums[-1]}


def test_hot_groups_are_numbered_across_multiple_partitions(skewed):
    groups = defaultdict(list)
    for row in collect_rows(skewed):
        groups[row["grp"]].append(row["item"])
    numbered_df = number_rows_per_group(skewed, "grp", ["item"], hot_group_rows=100)
    assert_same_rows(
        numbered_df,
        [
            (group, item, n)
            for group, items in groups.items()
            for n, item in enumerate(sorted(items), 1)
        ],
    )
    assert (
        numbered_df.filter("grp = 5").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_skew_join_enables_aqe_skew_handling_unlike_plain_join(spark, skewed):
    group_counts_df = skewed.groupBy("grp").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, low_skew_thresholds):
        assert "skew=true" not in get_final_plan(
            skewed.join(group_counts_df, "grp", "left")
        )
        assert "skew=true" in get_final_plan(
            skew_join(skewed, group_counts_df, "grp", "left")
        )
        assert "skew=true" in get_final_plan(
            skew_join(skewed, group_counts_df, "grp").groupBy("grp").sum()
        )


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_keys_df = spark.range(-2, 3).selectExpr("int(id) AS id")
    assert skew_join(int_keys_df, spark.range(-2, 3), "id").count() == 5


def test_prefilter_applies_only_to_small_batch_and_large_table(spark):
    table = spark.range(100_000)
    batch = spark.range(3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(prefilter_by_keys(table, batch, "id"), batch)
        assert "SortMergeJoin" not in get_final_plan(
            prefilter_by_keys(table, batch, "id")
        )
        assert prefilter_by_keys(table, table, "id") is table
        assert prefilter_by_keys(batch, batch, "id") is batch


def test_tiled_bucket_yields_each_pair_once(spark):
    signatures = spark.range(40).selectExpr("id % 2 AS signature", "id")
    pairs = generate_candidate_pairs(signatures, "signature", "id", tile_members=3)
    expected = [(a, b) for a, b in combinations(range(40), 2) if (a + b) % 2 == 0]
    assert_same_rows(pairs.selectExpr("a.id AS a", "b.id AS b"), expected)


def test_connected_components_handles_long_chain_and_hub(spark):
    chain = Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in range(500, 600)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    members_df = (
        components_df.groupBy("leader")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("leader")
    )
    assert_same_rows(members_df, [(list(range(200)),), ([*range(500, 600), 999],)])


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file, *_ = stage(spark.range(3)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
        assert SharedPath(spark, file).exists()
    assert not SharedPath(spark, file).exists()


def test_cluster_without_checkpoint_dir_raises_runtime_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_page_positions_are_correct_when_limit_exceeds_row_count(spark):
    page = Page().of(spark.range(0, 10, 1, 4), [F.desc("id")])
    assert_same_rows(page, [(n, 10 - n) for n in range(10)])


def test_skew_join_matches_mixed_key_types_and_uses_plain_join_for_small_table(spark):
    df = spark.range(100)
    lookup_df = spark.range(5).selectExpr("int(id) AS id")
    assert skew_join(df, lookup_df, "id").count() == 5
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "hash(" not in get_final_plan(skew_join(df, lookup_df, "id"))
