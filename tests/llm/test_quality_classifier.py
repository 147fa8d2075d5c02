from collections import Counter

import numpy as np
import pytest

from reelframe.llm import queries
from reelframe.llm.quality_classifier import (
    LabellingFunction,
    estimate_accuracies,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_clashing_columns,
    create_numbered_documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)


def test_query_agrees_with_held_out_labels(spark, supplied):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, supplied.folder).collect()
    }
    assert len(predictions) == len(read_stored_rows(supplied))
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in read_stored_rows(supplied, "labels")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_model_generalizes_to_texts_where_labelling_functions_abstain(spark):
    # Synthetic spam has a distinct vocabulary and contains symbols only in the training set.
    def generate_spam(seed):
        return prose(seed, syllables="win buy cash now")

    texts = [
        *map(prose, range(30)),
        *(generate_spam(i).replace(" ", " $ ", 40) for i in range(30)),
    ]
    labellers = [
        LabellingFunction(
            "symbols",
            good="symbol_share = 0 AND variety > 0.9",
            bad="symbol_share > 0.1",
        )
    ]
    model = train_quality_model(
        create_numbered_documents(spark, texts), labellers=labellers
    )
    prose_row, spam_row = sorted(
        score_quality(
            create_numbered_documents(spark, [prose(77), generate_spam(77)]), model
        ).collect()
    )
    assert prose_row.score > 0.7 > spam_row.score


def test_edge_case_scores_are_independent_of_partitioning(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    model = train_quality_model(docs_df)
    assert np.array_equal(
        model.weights, train_quality_model(docs_df.repartition(4)).weights
    )
    rows = score_quality(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.kept == (row.score > 0) == bool(split_words(row.text)) for row in rows
    )
    assert preserves_clashing_columns(rows)


def test_model_trained_on_empty_input_rejects_only_texts_without_words(spark):
    model = train_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    rows = sorted(
        score_quality(create_numbered_documents(spark, [None, "word"]), model).collect()
    )
    assert [(row.score, row.kept) for row in rows] == [(0, False), (0.5, True)]
