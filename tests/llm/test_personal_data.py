"""Tests for PII detection and masking. All addresses and numbers are fictitious or published test values."""

import hashlib
import random
import re

from reelframe.llm import queries
from reelframe.llm.personal_data import find_pii, mask_pii
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_clashing_columns,
    create_numbered_documents,
    get_physical_plan,
    uses_python_worker,
    read_stored_rows,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, *texts):
    return [
        row.spans
        for row in sorted(find_pii(create_numbered_documents(spark, texts)).collect())
    ]


def collect_masked_texts(spark, *texts):
    return [
        row.text
        for row in sorted(mask_pii(create_numbered_documents(spark, texts)).collect())
    ]


def test_query_matches_reference_regexes(spark, supplied):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, supplied.folder).collect()
    }
    docs = read_stored_rows(supplied)
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        spans, row = reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_fuzzed_texts_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        "a@b.cc",
        "_",
        "@",
        ".",
        "1",
        "25",
        "256",
        "007",
        " ",
        "-",
        "+",
        "(",
        ")",
        "😀",
        "é",
    ]
    fragments += ["4111111111111111", "10.0.0.1", "+1 555 0100 12", "\n", "x", "%"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    for text, spans in zip(texts, collect_spans(spark, *texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text), text


def test_validates_checksums(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "DE89370400440532013000": ["iban"],
        "4111-1111-1111-1111": ["card"],
        "4111-1111-1111-1112": [],
        "routing 123456780": ["routing_number"],
        "routing 123456789": [],
        "SSN 666-12-3456": [],
    }
    actual = [
        [span.kind for span in spans] for spans in collect_spans(spark, *expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_context_adjusts_score_but_never_drops_high_confidence_kinds(spark):
    distant_context = "server" + " " * 50 + "1.2.3.4"
    texts = (
        "1.2.3.4",
        "Server 1.2.3.4",
        "version 1.2.3.4",
        distant_context,
        "219-09-9999",
        "219-09-9999 (SSN)",
    )
    scores = [[span.score for span in spans] for spans in collect_spans(spark, *texts)]
    assert scores == [[0.6], [0.9], [0.3], [0.6], [], [0.7]]


def test_context_keyword_applies_across_a_list_of_numbers(spark):
    expected = {
        "SSN 219-09-9999, 219-09-9998": "SSN [SSN], [SSN]",
        "219-09-9999, 219-09-9998 (SSN)": "[SSN], [SSN] (SSN)",
        "routing 123456789, 123456780": "routing 123456789, [ROUTING_NUMBER]",
    }
    assert collect_masked_texts(spark, *expected) == list(expected.values())


def test_context_window_is_40_characters_at_any_offset(spark):
    invalid_ssn = " 000-00-0000 "
    expected = {
        "😀" * offset
        + " "
        + invalid_ssn.ljust(gap).join(outer_tokens): ["ssn"] * (gap == 37)
        for offset in (0, *range(455, 515))
        for gap in (37, 38)
        for outer_tokens in (("SSN", "219-09-9999"), ("219-09-9999", "SSN"))
    }
    actual = [
        [span.kind for span in spans] for spans in collect_spans(spark, *expected)
    ]
    assert actual == list(expected.values())


def test_masks_overlapping_spans_and_adjacent_numbers(spark):
    expected = {
        "😀 a@b.cc, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "x@10.0.0.1 y": "[EMAIL] y",
        "4111111111111111 192.0.2.1": "[EMBEDDED_CARD] [IP]",
        "+1 (202) 555-0100 192.0.2.100": "[NATIONAL_PHONE] [IP]",
        "Nothing in 1999.": "Nothing in 1999.",
        "": "",
        None: None,
    }
    assert collect_masked_texts(spark, *expected) == list(expected.values())


def test_long_and_adversarial_texts_are_fully_scanned(spark):
    prefixes = [
        "a" * 300_000,
        "1 " * 150_000 + "x",
        "1" * 300_000 + "x",
        "é." * 150_000,
    ]
    repeated_ips = "é 10.0.0.1 " * 20_000
    long_email = "a@b" + ".c" * 100_000
    masked_texts = collect_masked_texts(
        spark, *(f"{prefix} a@b.cc" for prefix in prefixes), repeated_ips, long_email
    )
    assert masked_texts == [
        *(f"{prefix} [EMAIL]" for prefix in prefixes),
        "é [IP] " * 20_000,
        "[EMAIL]",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "1 AS spans"
    )
    rows = find_pii(docs_df).collect()
    assert [row.spans for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert preserves_clashing_columns(rows)
    assert mask_pii(docs_df).collect() == docs_df.collect()
    assert find_pii(documents(spark, [])).isEmpty()


def test_plan_has_no_python_udf_or_shuffle(spark, supplied):
    masked_df = mask_pii(spark.read.parquet(f"{supplied.folder}/documents.parquet"))
    assert not uses_python_worker(masked_df)
    assert "Exchange" not in get_physical_plan(masked_df)
