import re
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from reelframe.llm.queries import BPE_FILE
from reelframe.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_clashing_columns,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_simhash import (
    brute_force_pairs,
    reference_connected_components,
    reference_simhash,
)


def collect_stage_results(spark, input_dir, output_dir):
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    return [
        spark.read.parquet(f"{output_dir}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_transforms_previous_stage_output(spark, supplied, tmp_path):
    docs = read_stored_rows(supplied)
    identified, deduplicated, masked, mixed, encoded = collect_stage_results(
        spark, supplied.folder, tmp_path
    )
    assert all(
        list(rows[0].asDict()) == list(docs[0])
        for rows in (identified, deduplicated, masked, mixed)
    )

    assert set(identified) <= {tuple(doc.values()) for doc in docs}
    assert len(identified) >= 0.99 * len(docs)

    fingerprints = {row.doc_id: reference_simhash(row.text) for row in identified}
    canonical_ids = set(
        reference_connected_components(
            fingerprints, brute_force_pairs(fingerprints, 4)
        ).values()
    )
    assert sorted(deduplicated) == sorted(
        row for row in identified if row.doc_id in canonical_ids
    )

    assert any(reference_spans(row.text) for row in deduplicated)
    for before, after in zip(sorted(deduplicated), sorted(masked), strict=True):
        assert not reference_spans(after.text)
        assert after.n_chars == len(after.text)
        assert after == before or re.search("[0-9@]", before.text)

    assert set(mixed) < set(masked)
    assert set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    ]
    assert 1.45 < word_counts[1] / word_counts[0] < 1.55

    reference_tokenizer = Tokenizer.from_file(str(vocabulary_path(BPE_FILE)))
    assert Counter((r.doc_id, r.text) for r in encoded) == Counter(
        (r.doc_id, r.text) for r in mixed
    )
    for row in encoded:
        assert (
            row.ids
            == reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    docs = docs.selectExpr("*", "'mine' AS score", "'mine' AS size", "'mine' AS copies")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    identified, deduplicated, *_, encoded = collect_stage_results(
        spark, tmp_path, tmp_path / "out"
    )
    assert Counter(row.doc_id for row in identified) == {None: 1, 5: 2, 6: 2, 7: 1}
    assert {row.lang for row in identified} == {"en"}
    assert Counter(row.doc_id for row in deduplicated) == {None: 1, 5: 1, 6: 2, 7: 1}
    assert {row.text for row in encoded} == {row.text for row in deduplicated}
    assert preserves_clashing_columns(encoded)
    assert {(row.score, row.size, row.copies) for row in encoded} == {("mine",) * 3}


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_stage_results(spark, tmp_path, tmp_path / "out") == [[]] * 5


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words", None), (2, "123", None)])
    assert corpus_pipeline.keep_identified(spark, docs, "").collect() == docs.take(1)
