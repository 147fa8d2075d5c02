import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelframe.llm import queries
from reelframe.llm.language_id import (
    LanguageModel,
    generate_codewords,
    identify_languages,
    train_language_model,
)
from reelframe.llm.sampling import bounded_stratified_sample, fit_on_executor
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


def generate_language_text(language_id: int, seed: int, num_words: int = 60) -> str:
    """Generate text in a synthetic language, defined by a random set of syllables."""
    rng = random.Random(language_id)
    syllables = (
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiouéö") for _ in range(14)
    )
    return prose(seed, num_words, " ".join(syllables))


def collect_predictions(spark, model, *texts):
    return sorted(
        identify_languages(create_numbered_documents(spark, texts), model).collect()
    )


def test_query_accuracy_on_held_out_documents(spark, supplied):
    docs = read_stored_rows(supplied)
    predictions = {
        row.doc_id: row
        for row in queries.language_predictions(spark, supplied.folder).collect()
    }
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(docs)
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        d["doc_id"] for d in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in predictions.values()]) <= 0.01
    assert all(0 <= row.score <= 1 for row in predictions.values())


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (12, 8), (100, 10)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = generate_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance


def test_decode_corrects_single_bit_errors_and_breaks_ties_by_order():
    codewords = generate_codewords(4)
    model = LanguageModel(
        tuple("abcd"), codewords, np.full(codewords.shape, 1 / 7), np.zeros((7, 1))
    )
    single_bit_errors = codewords[2] ^ np.eye(7, dtype=bool)
    assert model.decode(single_bit_errors.astype(float))[0].tolist() == [2] * 7
    predicted, _, margin = model.decode(
        np.array([codewords[3], codewords[[1, 3]].mean(axis=0)])
    )
    assert (predicted.tolist(), margin.tolist()) == ([3, 1], [1, 0])


def test_classifies_many_languages_with_class_imbalance_and_label_noise(spark):
    rows = [
        (i, generate_language_text(i % 11, i), f"l{i % 11 if i % 50 else 3}")
        for i in range(440)
    ]
    rows += [(i, generate_language_text(11, i), "l11") for i in range(3)]
    model = train_language_model(documents(spark, rows))
    predictions = collect_predictions(
        spark,
        model,
        *(generate_language_text(i % 12, 1000 + i, 25) for i in range(120)),
    )
    assert [row.lang_pred for row in predictions] == [f"l{i % 12}" for i in range(120)]


def test_prediction_uses_full_text_and_flags_even_mix_as_ambiguous(spark):
    rows = [(i, generate_language_text(i % 4, i), f"l{i % 4}") for i in range(120)]
    model = train_language_model(documents(spark, rows))
    prefixed_text = (
        generate_language_text(0, 1, 2000) + " " + generate_language_text(1, 1, 30_000)
    )
    mixed_texts = (
        f"{generate_language_text(0, 2, n)} {generate_language_text(1, 2, 1000 - n)}"
        for n in range(400, 601, 20)
    )
    prefixed_row, *mixed_rows = collect_predictions(
        spark, model, prefixed_text, *mixed_texts
    )
    assert (prefixed_row.lang_pred, prefixed_row.ambiguous) == ("l1", False)
    assert any(row.ambiguous for row in mixed_rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    model = train_language_model(docs)
    rows = identify_languages(docs.selectExpr("*", "'x' AS score"), model).collect()
    assert [row.lang_pred for row in rows] == [
        "en" if split_words(r[1]) else "und" for r in EDGE_CASE_ROWS
    ]
    assert preserves_clashing_columns(rows)
    assert collect_predictions(spark, model, "12 ?! \u0301")[0][-4:] == (
        "und",
        0,
        0,
        False,
    )

    untrained_model = train_language_model(documents(spark, []))
    assert collect_predictions(spark, untrained_model, "words")[0].lang_pred == "und"
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()


def test_sample_is_bounded_per_stratum_and_deduplicated(spark):
    examples = spark.range(9000).selectExpr(
        "CASE WHEN id < 5 THEN 'rare' WHEN id < 8000 THEN 'common' END AS stratum",
        "if(id BETWEEN 3000 AND 8000, 'copy', lpad(id, 4, '0')) AS example",
    )

    def collect_sample(df, max_size):
        return sorted(
            bounded_stratified_sample(df, 100, F.length("example"), max_size).collect()
        )

    sample = collect_sample(examples, 10_000)
    assert Counter(row.stratum for row in set(sample)) == {"rare": 5, "common": 100}
    assert collect_sample(examples.repartition(7), 10_000) == sample
    assert Counter(row.stratum for row in collect_sample(examples, 40)) == {
        "rare": 5,
        "common": 10,
    }


def test_model_is_fitted_on_full_sample_in_executor_task(spark):
    def fit(table):
        return sorted(table["id"].to_pylist()), TaskContext.get() is not None

    sample = spark.range(25_000, numPartitions=5)
    assert fit_on_executor(sample, fit) == (list(range(25_000)), True)
    assert fit_on_executor(sample.filter("id < 0"), fit)[0] == []
