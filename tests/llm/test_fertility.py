import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelframe.llm import queries
from reelframe.llm.fertility import (
    apply_metric_bounds,
    fit_metric_bounds,
    evaluate_quality,
    compute_text_metrics,
)
from reelframe.llm.text_views import FlattenedWords
from reelframe.llm.vocabularies import Vocabulary, vocabulary_path
from reelframe.sources.tables import create_small_dataframe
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


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.read(vocabulary_path(name)) for name in queries.FERTILITY_FILES]


def count_repeated_words(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    ngram_counts = Counter(ngrams)
    return len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(ngram_size)
        }
    )


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = count_repeated_words(words, 8)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_query_matches_reference_counts_and_rejects_low_quality_documents(
    spark, supplied
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.fertility_rules(spark, supplied.folder).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc["doc_id"]: reference_counts(doc["text"])
        for doc in read_stored_rows(supplied)
    }
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_stored_rows(supplied, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labeled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 8 * confusion_matrix[0, True]


@given(
    st.lists(st.text("ab \n", max_size=80), min_size=1, max_size=5), st.integers(1, 8)
)
@settings(max_examples=300, deadline=None)
def test_repeated_ngrams_do_not_cross_document_boundaries(texts, ngram_size):
    words = FlattenedWords(pa.array(texts))
    actual = words.count(words.in_repeated_window(ngram_size)).tolist()
    assert actual == [
        count_repeated_words(split_words(text), ngram_size) for text in texts
    ]


def test_metrics_match_full_text_tokenization(spark, vocabularies):
    text = prose(1) + " தமிழ் 🦉"
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    row = compute_text_metrics(
        create_numbered_documents(spark, [text]), vocabularies
    ).first()
    assert row.script == "LATIN"
    assert row.chars_per_token[0] == pytest.approx(
        len(text.replace(" ", "")) / len(ids)
    )
    assert row.byte_fallback_share[0] == pytest.approx(
        sum(map(tokenizer.is_byte, ids)) / len(ids)
    )
    assert row.token_entropy[0] == pytest.approx(
        entropy / math.log2(1 / (1 / len(ids) + 1 / 512))
    )
    assert min(row.byte_fallback_share) > 0


def test_bounds_are_per_script_and_robust_to_duplicates(spark, vocabularies):
    rng = random.Random(0)
    ethiopic = "ሰላ ም ነው የኢ ትዮ ጵያ ቋን ቋ አማ ርኛ"
    clean_rows = [(i, prose(i), "en") for i in range(30)] + [
        (30, prose(30), None),
        (31, prose(31), "xx"),
    ]
    clean_rows += [(i, prose(i, syllables=ethiopic), "am") for i in range(40, 70)]
    # Synthetic low-quality text: base64-like noise, and prose mixed with Phoenician characters.
    noise = " ".join("".join(rng.choices("qxzJK0189+/", k=9)) for _ in range(120))
    corrupted_text = " ".join(
        word + chr(0x10900 + i % 20) * (i % 4 == 0)
        for i, word in enumerate(prose(5).split())
    )
    noisy_rows = [
        (100, corrupted_text, "en"),
        *((i, noise, "en") for i in range(101, 201)),
    ]
    rows_by_id = {
        r.doc_id: r
        for r in evaluate_quality(
            documents(spark, clean_rows + noisy_rows), vocabularies
        ).collect()
    }
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == {
        row[0] for row in clean_rows
    }
    assert (
        rows_by_id[40].byte_fallback_share[0] > rows_by_id[100].byte_fallback_share[0]
    )
    assert "byte_fallback_share" in rows_by_id[100].reasons
    assert "chars_per_token" in rows_by_id[101].reasons


def test_bounds_are_stable_when_a_third_of_rows_are_noisy_near_duplicates(
    spark, supplied, vocabularies
):
    def get_rejected_ids(texts):
        evaluated_df = evaluate_quality(
            create_numbered_documents(spark, texts), vocabularies
        )
        return {row.doc_id for row in evaluated_df.collect() if row.reasons}

    english_texts = [
        doc["text"] for doc in read_stored_rows(supplied) if doc["lang"] == "en"
    ]
    texts = [text for text in english_texts if not reference_counts(text)[-1]]
    # Synthetic near-duplicates: symbols after every word, with three words replaced in each copy.
    rng, near_duplicates = random.Random(0), []
    for seed in range(len(texts) // 2):
        words = [word + "%&$*"[i % 4] * 3 for i, word in enumerate(prose(0).split())]
        for word in prose(seed, 3).split():
            words[rng.randrange(len(words))] = word
        near_duplicates.append(" ".join(words))

    baseline_rejects = get_rejected_ids(texts)
    noisy_rejects = get_rejected_ids(texts + near_duplicates)
    duplicate_ids = set(range(len(texts), len(texts) + len(near_duplicates)))
    assert duplicate_ids <= noisy_rejects
    assert len(baseline_rejects ^ (noisy_rejects - duplicate_ids)) < 0.1 * len(
        baseline_rejects
    )


def test_rejects_low_entropy_outlier(spark):
    entropies = [0.74, *(0.78 + i / 1000 for i in range(70))]
    metrics_df = create_small_dataframe(
        spark,
        [("LATIN", "en", False, [2.2], [0.0], [entropy]) for entropy in entropies],
        """script string, lang string, base_failed boolean, chars_per_token array<double>,
        byte_fallback_share array<double>, token_entropy array<double>""",
    )
    rejected = (
        apply_metric_bounds(metrics_df, fit_metric_bounds(metrics_df))
        .filter("NOT kept")
        .collect()
    )
    assert [(row.token_entropy, row.reasons) for row in rejected] == [
        ([0.74], ["token_entropy"])
    ]


def test_handles_edge_case_rows_and_empty_input(spark, vocabularies):
    input_rows = [*EDGE_CASE_ROWS, (8, "a\u00a0b\x1c\n\n \n \n#|\n#|\r\n#|")]
    rows = evaluate_quality(
        with_clashing_columns(documents(spark, input_rows)), vocabularies
    ).collect()
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert Counter(
        (row.doc_id, *(row[column] for column in columns)) for row in rows
    ) == Counter((row[0], *reference_counts(row[1])) for row in input_rows)
    assert all(row.kept != row.base_failed for row in rows)
    assert preserves_clashing_columns(rows)
    assert (
        compute_text_metrics(create_numbered_documents(spark, [None]), vocabularies)
        .first()
        .script
        == "NONE"
    )
    assert evaluate_quality(documents(spark, []), vocabularies).isEmpty()
