"""Tests for listing, search and lookup parameters, and for approximate aggregates."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelframe import Catalog
from reelframe.functions.patterns import contains
from reelframe.operators import details, listings, lookups, saved_searches, search
from reelframe.operators.saved_searches import SearchMatcher
from reelframe.plans.paging import Page
from reelframe.queries import browsing, load_sql_definitions
from reelframe.sources.snapshots import Snapshot
from reelframe.sources.tables import read_table
from tests.support.awkward_data import SEARCH_TERMS, TEXTS, TITLES
from tests.support.tables import assert_same_rows, create_table_df, collect_rows


def run_sql_definition(data, name: str) -> list[dict]:
    return collect_rows(data.sql(load_sql_definitions()[name]))


def get_page_rows(rows: list[dict], page: Page) -> list[list]:
    end = page.skip + (page.limit or len(rows))
    return [
        list(row.values())[:-1] for row in rows if page.skip < row["position"] <= end
    ]


def matches(term: str, text: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"(?s)\\.|.", f"%{term.lower()}%")
    pattern = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return bool(re.fullmatch(pattern, text.lower(), re.DOTALL))


@pytest.mark.parametrize(
    "page", [Page(), Page(7, 5), Page(28, 100), Page(500, 1), Page(4, None)]
)
def test_page_matches_slice_of_full_listing(awkward, catalog, page):
    assert_same_rows(
        listings.list_movies(catalog, page),
        get_page_rows(run_sql_definition(awkward, "list_movies"), page),
    )


@pytest.mark.parametrize("term", [None, "", "PLAYER"])
def test_cast_counts_filters_only_on_non_empty_term(awkward, catalog, term):
    rows = sorted(
        run_sql_definition(awkward, "cast_counts"), key=lambda row: row["position"]
    )
    matching_rows = [row for row in rows if matches(term or "", row["cast_name"])]
    renumbered = [
        row | {"position": position}
        for position, row in enumerate(matching_rows, start=1)
    ]
    page = listings.make_cast_page(skip=2, limit=200)
    assert_same_rows(
        listings.cast_counts(catalog, term, page), get_page_rows(renumbered, page)
    )


@pytest.mark.parametrize(
    "make_page",
    [
        lambda: Page(skip=-1),
        lambda: Page(limit=0),
        lambda: Page(limit=101),
        lambda: listings.make_cast_page(limit=201),
    ],
)
def test_rejects_out_of_range_page_parameters(make_page):
    with pytest.raises(ValueError, match="must"):
        make_page()


@pytest.mark.parametrize("run", [search.search_movies, search.search_commentaries])
def test_rejects_empty_search_term(catalog, run):
    with pytest.raises(ValueError, match="empty"):
        run(catalog, "")


def test_contains_handles_wildcards_and_escapes(spark):
    terms = [
        *filter(None, SEARCH_TERMS),
        "\\",
        "\\\\",
        "%%",
        "a%",
        "_%_",
        "[a]",
        "$",
        "'",
        "e\n2",
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in [*TEXTS, *TITLES, "ends in 0%"]], "text string"
    )
    result_df = texts_df.select(
        "text", F.array(*(contains("text", term) for term in terms))
    )
    for text, match_flags in result_df.collect():
        assert dict(zip(terms, match_flags, strict=True)) == {
            term: matches(term, text) for term in terms
        }


@pytest.mark.parametrize("off", [None, ""])
def test_null_or_empty_filter_is_ignored(awkward, catalog, off):
    titles = {row["movie_id"]: row["movie_name"] for row in awkward.rows("movies")}
    hits = sorted(
        (titles[row["movie_id"]], row["commentary_id"])
        for row in awkward.rows("commentaries")
        if row["movie_id"] in titles and matches("take_2", row["commentary_text"])
    )
    result_df = search.search_commentaries(
        catalog, "take_2", off, off, Page(3, 30)
    ).orderBy("position")
    assert [
        (row["movie_name"], row["commentary_id"]) for row in collect_rows(result_df)
    ] == hits[3:33]


@pytest.mark.parametrize(
    ("table", "texts"),
    [("movies", ["movie_name", "director"]), ("commentaries", ["commentary_text"])],
)
def test_automaton_and_compiled_matching_return_same_rows(
    spark, awkward, catalog, table, texts
):
    searches_df = read_table(spark, awkward.folder, "saved_searches").filter(
        "term <> ''"
    )
    table_df = catalog.table(table)
    compiled_df, automaton_df = (
        SearchMatcher(searches_df, max_compiled).matches(
            table_df, table_df.columns[0], texts, table == "commentaries"
        )
        for max_compiled in (1_000, 1)
    )
    assert not compiled_df.isEmpty()
    assert_same_rows(automaton_df, compiled_df)


def test_saved_search_pages_beyond_top_k_limit_match_sql(spark, awkward, monkeypatch):
    monkeypatch.setattr(saved_searches, "MAX_TOP_K", 10)
    result_df = browsing.batch_search_commentaries(spark, awkward.folder)
    assert_same_rows(
        result_df, run_sql_definition(awkward, "batch_search_commentaries")
    )


def test_strict_movie_detail_raises_only_for_unknown_movie(spark):
    catalog = Catalog.of(
        spark,
        movies=create_table_df(spark, "movies", [{"movie_id": 1, "movie_name": "A"}]),
    )
    (document,) = details.movie_detail(catalog, [1], strict=True).collect()
    assert document.songs == document.commentaries == []
    with pytest.raises(LookupError, match="movie 2 not found"):
        details.movie_detail(catalog, [1, 2], strict=True)


def test_invalid_searches_are_reported(spark, awkward, location):
    browsing.batch_search_movies(spark, awkward.folder, location)
    expected = []
    for row in awkward.rows("saved_searches"):
        violations = {
            "empty_term": not row["term"],
            "negative_skip": row["page_skip"] == -1,
            "limit_out_of_range": row["page_limit"] in (0, 101),
        }
        if row["route"] == "movies" and any(violations.values()):
            expected.append((row["search_id"], max(violations, key=violations.get)))
    assert_same_rows(
        Snapshot.open(spark, location).read(browsing.INVALID_SEARCHES_TABLE), expected
    )


@pytest.mark.parametrize("as_frame", [False, True])
def test_movie_detail_filters_by_id_list_or_dataframe(
    spark, awkward, catalog, as_frame
):
    ids = [row["movie_id"] for row in awkward.rows("movies")[:3]] + [-1]
    requested_ids = (
        spark.createDataFrame([(key,) for key in ids * 2], "movie_id bigint")
        if as_frame
        else ids
    )
    expected = [
        row
        for row in run_sql_definition(awkward, "movie_detail")
        if row["movie_id"] in ids
    ]
    assert max(row["page"] for row in expected) > 1
    assert_same_rows(details.movie_detail(catalog, requested_ids), expected)


def test_lookup_distinguishes_missing_movie_from_empty_result(awkward, catalog):
    movie_id = awkward.rows("movies")[0]["movie_id"]
    expected = [
        list(row.values())[:-1]
        for row in awkward.rows("commentaries")
        if row["movie_id"] == movie_id and row["language"] == "French"
    ]
    assert_same_rows(
        lookups.run_lookup(catalog, "movie_commentaries", movie_id, language="French"),
        expected,
    )
    assert lookups.run_lookup(
        catalog, "movie_commentaries", movie_id, "none", strict=True
    ).isEmpty()
    assert lookups.run_lookup(catalog, "complete_movie", "No Such Film").isEmpty()
    with pytest.raises(LookupError, match="No Such Film"):
        lookups.run_lookup(catalog, "complete_movie", "No Such Film", strict=True)


def test_coverage_estimates_are_within_tolerance(spark, data):
    groups = defaultdict(list)
    for row in data.rows("commentaries"):
        for key in (
            (row["language"], row["commentary_type"]),
            (row["language"], None),
            (None, None),
        ):
            groups[key].append(row)
    actual = collect_rows(browsing.approx_catalog_coverage(spark, data.folder))
    assert len(actual) == len(groups)
    for row in actual:
        group_rows = groups[row["language"], row["commentary_type"]]
        assert row["commentaries"] == len(group_rows)
        for estimate_column, key in (("movies", "movie_id"), ("songs", "song_id")):
            exact_count = len({group_row[key] for group_row in group_rows} - {None})
            assert row[estimate_column] == pytest.approx(exact_count, rel=0.03)


def test_length_quantiles_are_within_tolerance(spark, data):
    groups = defaultdict(list)
    for row in data.rows("commentaries"):
        groups[row["commentary_type"], row["language"]].append(
            len(row["commentary_text"])
        )
    actual = collect_rows(browsing.commentary_length_quantiles(spark, data.folder))
    assert len(actual) == len(groups)
    for row in actual:
        lengths = sorted(groups[row["commentary_type"], row["language"]])
        size = len(lengths)
        assert (row["commentaries"], row["max_length"]) == (size, lengths[-1])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            acceptable_lengths = [
                length
                for rank, length in enumerate(lengths, 1)
                if abs(rank - quantile * size) <= 0.005 * size + 1
            ]
            assert row[column] in acceptable_lengths
