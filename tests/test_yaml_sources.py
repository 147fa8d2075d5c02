"""Edge-case tests for YAML parsing and folder scans. The malicious files are synthetic."""

import os
from datetime import date, datetime
from itertools import product

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st

from reelframe.functions.dates import parse_long_date
from reelframe.operators.documents import list_by_depth
from reelframe.sources.folders import scan_folder, write_folder
from reelframe.sources.yaml_values import YamlDocumentReader, UnreadableYamlError
from tests.support.awkward_data import to_yaml_bytes, build_movie_document
from tests.support.tables import assert_same_rows, create_table_df, collect_rows

ALIAS_BOMB = "a0: &a0 [x]\n" + "".join(
    f"a{n}: &a{n} [{f'*a{n - 1}, ' * 9}]\n" for n in range(1, 30)
)
# Each case is (content, expected outcome as a movie file, expected outcome as a record file).
MALICIOUS_YAML_CASES = [
    (b"[" * 200_000, "unreadable", "unreadable"),
    (b"- " * 1_500 + b"x", "shape", "bad_shape"),
    (b"- " * 200_000 + b"x", "shape", "bad_shape"),
    (b"&loop [*loop]", "shape", "bad_shape"),
    (ALIAS_BOMB.encode(), "shape", "ok"),
    (to_yaml_bytes(build_movie_document()) + ALIAS_BOMB.encode(), None, "ok"),
    (b"? [a]\n: 1", "unreadable", "unreadable"),
    (b"a: *missing", "unreadable", "unreadable"),
    (b'a: "\\ud800"', "unreadable", "unreadable"),
]


@pytest.mark.parametrize(
    ("text", "value"),
    [
        (
            "[yes, OFF, 010, 1_000, 1e3, 1:30, ~, 1971-03-04]",
            [True, False, 8, 1000, "1e3", 90, None, date(1971, 3, 4)],
        ),
        ("{1: a, true: b, 1.0: c}", {"1": "a", "True": "b", "1.0": "c"}),
        ("{7: a, x: b, '7': c}", {"7": "c", "x": "b"}),
        (
            "{base: &b {x: 1}, own: {<<: *b, y: 2}}",
            {"base": {"x": 1}, "own": {"x": 1, "y": 2}},
        ),
        ("\ufeffa: |\r\n  one\r\n  two\r\n", {"a": "one\ntwo\n"}),
    ],
)
def test_values_follow_yaml_1_1(text, value):
    assert repr(YamlDocumentReader().read(text.encode())) == repr(value)


@settings(database=None, deadline=None)
@given(
    st.recursive(
        st.none()
        | st.booleans()
        | st.integers()
        | st.floats(allow_nan=False)
        | st.dates()
        | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=10,
    )
)
def test_values_round_trip_through_yaml(value):
    assert YamlDocumentReader().read(to_yaml_bytes(value)) == value


def test_reader_matches_safe_load_on_tags_styles_and_merge_keys():
    def try_parse(parse, text: str) -> str:
        try:
            return repr(parse(text.encode()))
        except (
            UnreadableYamlError,
            yaml.YAMLError,
            ValueError,
            LookupError,
            AttributeError,
        ):
            return "unreadable"

    tags = [
        "",
        "!!str ",
        "!!int ",
        "!!float ",
        "!!null ",
        "!!bool ",
        "!!timestamp ",
        "!!map ",
        "!x ",
    ]
    values = [
        "",
        "1",
        "'1'",
        '"no"',
        "no",
        "1.5",
        "~",
        "2001-02-03",
        "<<",
        "'<<'",
        "=",
        "[1]",
        "|\n  7",
    ]
    values += [
        "{<<: {x: 1}}",
        "{'<<': 1}",
        "{<<: 1}",
        "{<<: [{x: 1}, {x: 2}], y: 3}",
        "{=: 1}",
        "1" * 70,
    ]
    reader = YamlDocumentReader()
    for text in (
        f"key: {tag}{value}"
        for tag, value in product(tags, values)
        if not (tag and "=:" in value)
    ):
        assert try_parse(reader.read, text) == try_parse(yaml.safe_load, text), text


def test_parse_long_date_matches_strptime(spark):
    def parse_with_strptime(text: str) -> date | None:
        try:
            return datetime.strptime(text, "%d %B %Y").date()
        except ValueError:
            return None

    texts = [
        separator.join((day, month, year))
        for day in ("0", "4", "04", " 4", " 14", "29", "31", "004")
        for month in ("February", "mAY", "Sep", "5")
        for year in ("0000", "0001", "1900", "2000", "71", "1971 ", "1971\n")
        for separator in (" ", " \t", " ", "-", "")
    ]
    dates_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_same_rows(
        dates_df.selectExpr("text", parse_long_date("text")),
        [(text, parse_with_strptime(text)) for text in texts],
    )


def test_folder_scan_returns_all_files(spark, tmp_path):
    paths = [
        "a.yaml",
        "_b/.c.yaml",
        "1971/Title: [x] 5%/d.yaml",
        "1971/T/extra/e.yaml",
        "1/2/3/4/f.yaml",
        "g.yml",
    ]
    for size, path in enumerate(paths):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * size)
        os.utime(tmp_path / path, (0, 86_400))
    files_df = scan_folder(spark, str(tmp_path))
    assert_same_rows(
        files_df,
        [
            (p, datetime(1970, 1, 2), b"x" * size, f"{tmp_path}/{p}")
            for size, p in enumerate(paths)
        ],
    )
    listing_rows = collect_rows(list_by_depth(files_df).orderBy("depth", "load_order"))
    assert [(row["depth"], paths.index(row["file_path"])) for row in listing_rows] == [
        (0, 1),
        (0, 0),
        (1, 2),
        (1, 1),
        (2, 3),
        (2, 2),
    ]


def test_flat_folder_is_listed_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelframe.sources.folders.ENTRIES_PER_BATCH", 7)
    for number in range(50):
        (tmp_path / str(number)).touch()
    paths_df = scan_folder(spark, str(tmp_path)).select("file_path")
    assert_same_rows(paths_df, [(str(number),) for number in range(50)])


def test_scan_rejects_missing_folder_and_write_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_folder(spark, str(tmp_path / "absent"))
    with pytest.raises(FileExistsError):
        write_folder(create_table_df(spark, "movie_files", []), str(tmp_path))
