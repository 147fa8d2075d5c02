import textwrap
from pathlib import Path

import pytest

from reelframe.llm import queries
from reelframe.llm.licence_texts import get_standard_texts
from reelframe.llm.licences import (
    read_licence_texts,
    scan_licences,
    load_standard_licences,
)
from reelframe.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_numbered_documents,
    uses_python_worker,
    read_stored_rows,
    with_clashing_columns,
)

SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def get_licence_text(licence):
    return next(text for name, text in get_standard_texts() if name == licence)


def collect_licence_matches(spark, texts, licences_df=None):
    licences_df = load_standard_licences(spark) if licences_df is None else licences_df
    return sorted(
        scan_licences(create_numbered_documents(spark, texts), licences_df).collect()
    )


def test_query_detects_full_line_notices(spark, supplied):
    result_df = queries.licence_scan(spark, supplied.folder)
    assert not uses_python_worker(result_df)
    expected = {
        doc["doc_id"]: sorted(
            {NOTICES[line] for line in doc["text"].split("\n") if line in NOTICES}
        )
        for doc in read_stored_rows(supplied)
    }
    assert any(expected.values())
    assert {row.doc_id: row.licences for row in result_df.collect()} == expected


def test_each_standard_text_matches_its_own_licence(spark):
    names, texts = zip(*get_standard_texts())
    assert tuple(row.licence for row in collect_licence_matches(spark, texts)) == names


def test_query_identifies_full_text_of_long_licences(spark, tmp_path):
    licence_by_file = {
        "Apache-2.0": "Apache-2.0",
        "CC0-1.0": "CC0-1.0",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    if not all((SYSTEM_LICENCES_DIR / name).exists() for name in licence_by_file):
        pytest.skip(f"needs the licence texts in {SYSTEM_LICENCES_DIR}")
    expected = {
        (SYSTEM_LICENCES_DIR / name).read_text(): licence
        for name, licence in licence_by_file.items()
    }
    apache_text = next(iter(expected))
    # The copyright holder and the modified licence term are fictitious.
    expected |= {
        apache_text.replace(
            "[yyyy] [name of copyright owner]", "2020 Ann Example"
        ): "Apache-2.0",
        apache_text.partition("APPENDIX")[0]: "Apache-2.0",
        apache_text.partition("END OF TERMS")[0]: "Apache-2.0",
        apache_text.replace("irrevocable", "revocable"): None,
    }
    create_numbered_documents(spark, expected).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    matches = sorted(queries.licence_scan(spark, str(tmp_path)).collect())
    assert [row.licence for row in matches] == list(expected.values())


def test_digest_ignores_cosmetic_differences(spark):
    # The copyright holders are fictitious.
    text = get_licence_text("BSD-3-Clause")
    variants = [
        text,
        text.upper().replace("\n", "\r\n"),
        "Copyright (c) 2001-2020 Ann Example\nAll rights reserved.\n© Example Ltd\n"
        + text,
        "Copyright 2020 Ann Example. " + text.strip(),
        textwrap.indent(text, " * "),
        text.replace("1. ", "* ").replace("2. ", "(b) ").replace('"AS IS"', "“as-is”"),
        text.replace("HOLDER", "OWNER").replace(" and ", " & "),
        text.replace("above copyright notice", "above\ncopyright notice"),
    ]
    matches = collect_licence_matches(spark, variants)
    assert {(row.licence, row.digest) for row in matches} == {
        ("BSD-3-Clause", matches[0].digest)
    }


def test_matches_only_full_texts_paragraphs_and_lines(spark):
    texts = [
        get_licence_text("MIT").replace("without restriction", "with restriction"),
        "This is not released under the MIT License.",
        "code()\n\n# Licenced under the\n# Apache Licence, version 2.0\n\nmore()",
        LONG_TEXT + "\n// SPDX-License-Identifier: MIT\nReleased under the MIT licence",
    ]
    actual = [
        (row.licence, row.licences) for row in collect_licence_matches(spark, texts)
    ]
    assert actual == [(None, []), (None, []), (None, ["Apache-2.0"]), (None, ["MIT"])]


def test_reads_licence_texts_from_files_and_breaks_ties_by_name(
    spark, tmp_path, without_broadcasts
):
    for name in ("Made-Up-1.0", "Made-Up-2.0"):
        (tmp_path / f"{name}.txt").write_text("Do as you\n\nplease.")
    invalid_df = create_small_dataframe(
        spark,
        [("Blank", "..."), (None, "x"), ("Null", None)],
        "licence string, text string",
    )
    licences_df = read_licence_texts(spark, str(tmp_path)).union(invalid_df)
    matches = collect_licence_matches(
        spark, ["Do as you please!", "", "x"], licences_df
    )
    assert [row.licence for row in matches] == ["Made-Up-1.0", None, None]


def test_handles_edge_case_rows_and_empty_input(spark):
    licences_df = load_standard_licences(spark)
    rows = scan_licences(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), licences_df
    ).collect()
    assert len(rows) == len(set(EDGE_CASE_ROWS))
    assert all(
        len(row.digest) == 64 and not row.licence and row.licences == [] for row in rows
    )
    assert scan_licences(documents(spark, []), licences_df).isEmpty()
