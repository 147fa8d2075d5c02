"""Test physical plans for predicate pushdown and the absence of Cartesian products."""

import re
from dataclasses import replace

import pytest

from reelframe.catalog import utc_now
from reelframe.functions.patterns import contains
from reelframe.operators import saved_searches, search
from reelframe.operators.changes import build_change_set
from reelframe.operators.decisions import decide_requests
from reelframe.queries import discover_queries, browsing
from reelframe.sources.tables import read_table
from tests.support.tables import get_final_plan

READ_QUERY_NAMES = [
    name
    for name, query in discover_queries().items()
    if query.__module__.rpartition(".")[2] in ("browsing", "lookups", "audits")
]


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that gets the physical plans of a result and all prior checkpoints."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def explain_plan(df) -> str:
        return spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )

    def checkpoint_spy(df):
        plans.append(explain_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return lambda result: "\n".join([*plans, explain_plan(result)])


@pytest.mark.parametrize("name", READ_QUERY_NAMES)
def test_read_queries_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, awkward, plans_of, name
):
    plans = plans_of(discover_queries()[name](spark, awkward.folder))
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|BroadcastNestedLoopJoin", plans
    )
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC) ", plans)


def test_year_and_label_filters_are_pushed_down(spark, awkward, plans_of):
    by_year_plans = plans_of(browsing.movies_by_year(spark, awkward.folder, 1971))
    assert "GreaterThanOrEqual(release_date,1971-01-01)" in by_year_plans
    assert "EqualTo(language,English)" in plans_of(
        browsing.search_commentaries(spark, awkward.folder)
    )


def test_contains_filter_is_pushed_down_for_caseless_script(catalog, plans_of):
    matches_df = catalog.commentaries.filter(contains("commentary_text", "गीत"))
    assert "StringContains(commentary_text,गीत)" in plans_of(matches_df)


@pytest.mark.parametrize(
    "name", ["catalog_stats", "check_references", "answer_lookup_requests"]
)
def test_count_queries_prune_the_text_column(spark, awkward, plans_of, name):
    scans = re.findall(
        "ReadSchema: .*", plans_of(discover_queries()[name](spark, awkward.folder))
    )
    assert scans
    assert not any("commentary_text" in scan for scan in scans)


def test_saved_searches_apply_page_limit_before_shuffle(spark, awkward, monkeypatch):
    plans, original_stage = [], saved_searches.stage
    monkeypatch.setattr(
        saved_searches,
        "stage",
        lambda df: plans.append(get_final_plan(df)) or original_stage(df),
    )
    browsing.batch_search_commentaries(spark, awkward.folder)
    assert re.search("WindowGroupLimit .* Partial", plans[-1])


@pytest.mark.usefixtures("without_broadcasts")
def test_mixed_batch_shuffles_the_stored_texts_once(spark, awkward, catalog):
    decisions = decide_requests(
        catalog, read_table(spark, awkward.folder, "change_requests")
    )
    change = replace(
        build_change_set(catalog, decisions, utc_now()).changes["commentaries"],
        inserts=None,
    )
    query_execution = change.apply(catalog.commentaries)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert (
        sum(
            "commentary_text" in columns and "created_at" in columns
            for columns in shuffle_inputs
        )
        == 1
    )
    assert [keys.columns for keys in change.touched_keys] == [["commentary_id"]]


def test_filtering_requests_by_type_scans_only_matching_rows(spark, awkward, catalog):
    decisions = decide_requests(
        catalog, read_table(spark, awkward.folder, "change_requests")
    )
    for filtered_df in (
        decisions.accepted("create_movie", "patch_song"),
        decisions.rejected(),
    ):
        row_count = len(filtered_df.collect())
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < row_count == scan.metrics().apply("numOutputRows").value()


@pytest.mark.usefixtures("without_broadcasts")
def test_commentary_search_ranks_matches_without_shuffling_texts(
    spark, catalog, plans_of
):
    search.search_commentaries(catalog, "a")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans_of(spark.range(0)))
    assert any("commentary_id" in columns for columns in shuffle_inputs)
    assert not any("commentary_text" in columns for columns in shuffle_inputs)


@pytest.mark.usefixtures("large_tables")
def test_commentary_search_fetches_page_texts_with_broadcast_semi_join(
    spark, supplied, plans_of
):
    plans = plans_of(browsing.search_commentaries(spark, supplied.folder))
    semi_join_pattern = r"BroadcastHashJoin\nLeft keys \[1\]: \[commentary_id.*\n.*\nJoin type: LeftSemi"
    assert re.search(semi_join_pattern, plans)
