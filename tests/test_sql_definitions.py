"""Tests that query results match their SQL definitions as evaluated by DuckDB."""

import pytest

from reelframe.queries import discover_queries, load_sql_definitions
from tests.support.tables import SCHEMAS, assert_same_rows, write_tables

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    "name",
    [
        "search_movies",
        "search_commentaries",
        "movie_commentaries",
        "complete_movie",
        "patch_commentaries",
        "merge_duplicate_movies",
    ],
)
def test_large_table_plans_match_sql(spark, supplied, name):
    assert_same_rows(
        discover_queries()[name](spark, supplied.folder),
        supplied.sql(SQL_DEFINITIONS[name]),
    )


@pytest.mark.parametrize(
    "name", ["costar_pairs", "similar_cast_movies", "merge_duplicate_movies"]
)
def test_duplicate_movie_cast_rows_are_counted_once(spark, awkward, tmp_path, name):
    tables = {table: awkward.rows(table) for table in SCHEMAS}
    tables["movie_cast"] += tables["movie_cast"][::2]
    with_duplicates = write_tables(tmp_path / "repeated", tables)
    assert_same_rows(
        discover_queries()[name](spark, with_duplicates.folder),
        awkward.sql(SQL_DEFINITIONS[name]),
    )
