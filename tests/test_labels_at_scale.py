"""Test that label scoring stays partition-local regardless of the number of labels."""

import pytest

from reelframe.operators.label_suggestions import LabelModel
from tests.support.tables import assert_same_rows


def count_shuffled_rows(plan) -> int:
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_scoring_does_not_shuffle_a_row_per_text_label_pair(spark):
    texts = spark.range(2_000).selectExpr(
        "id AS commentary_id",
        "'long' AS commentary_type",
        "'tongue' || id % 50 AS language",
        "'shared word' || id % 50 AS commentary_text",
    )
    predictions_df = LabelModel.train(texts).suggest(texts)
    assert (
        sum(row.language == row.suggested_language for row in predictions_df.collect())
        == 2_000
    )
    assert (
        count_shuffled_rows(predictions_df._jdf.queryExecution().executedPlan())
        < 5 * 2_000
    )


def test_out_of_vocabulary_tie_resolves_to_last_sorted_label(spark):
    schema = "commentary_id int, language string, commentary_type string, commentary_text string"
    train_df = spark.createDataFrame(
        [(1, "é", "a", "same"), (2, "z", "B", "same")], schema
    )
    unlabeled_df = spark.createDataFrame(
        [(3, None, None, "other"), (4, None, None, None)], schema
    )
    predictions_df = LabelModel.train(train_df).suggest(
        unlabeled_df.select("commentary_id", "commentary_text")
    )
    assert_same_rows(predictions_df, [(3, "other", "é", "a"), (4, None, None, None)])
