"""Tests for movie detail documents: hot keys, edge-case rows and the number of commentary scans."""

import pytest
from pyspark.sql import functions as F

from reelframe import Catalog
from reelframe.operators.details import COMMENTARIES_PER_PAGE, movie_detail
from reelframe.plans.numbering import HOT_GROUP_THRESHOLD
from tests.support.tables import assert_same_rows, create_table_df

pytestmark = pytest.mark.usefixtures("large_tables")


def get_paged_commentary_ids(spark, movie_ids, commentaries_df):
    movies_df = create_table_df(
        spark, "movies", [{"movie_id": id_} for id_ in movie_ids]
    )
    documents_df = movie_detail(
        Catalog.of(spark, movies=movies_df, commentaries=commentaries_df)
    )
    return documents_df.select("movie_id", "page", "commentaries.commentary_id")


def pages(movie_id, commentary_ids) -> list[tuple]:
    offsets = range(0, len(commentary_ids) or 1, COMMENTARIES_PER_PAGE)
    return [
        (movie_id, page, list(commentary_ids[offset : offset + COMMENTARIES_PER_PAGE]))
        for page, offset in enumerate(offsets, 1)
    ]


@pytest.mark.parametrize(("largest", "reads"), [(250, 2), (HOT_GROUP_THRESHOLD + 1, 3)])
def test_commentaries_are_scanned_twice_plus_once_for_hot_keys(spark, largest, reads):
    total_rows = 4 * largest
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    commentaries_df = spark.range(total_rows).selectExpr(
        "id AS commentary_id", "if(id % 4 = 0, 0, id % 8) AS movie_id"
    )
    actual_df = get_paged_commentary_ids(
        spark,
        [0, 1, 4],
        commentaries_df.mapInArrow(count_rows_read, commentaries_df.schema),
    )
    expected = (
        pages(0, range(0, total_rows, 4))
        + pages(1, range(1, total_rows, 8))
        + pages(4, [])
    )
    assert_same_rows(actual_df, expected)
    assert rows_read.value == reads * total_rows


def test_pagination_preserves_duplicate_rows_and_null_commentary_ids(spark):
    commentary_ids = [None, *sorted(2 * list(range(60)))]
    rows = [
        {"movie_id": movie_id, "commentary_id": id_}
        for movie_id in (1, 9, None)
        for id_ in commentary_ids
    ]
    actual_df = get_paged_commentary_ids(
        spark, [1, 1, 2, None], create_table_df(spark, "commentaries", rows)
    )
    assert_same_rows(actual_df, 2 * pages(1, commentary_ids) + pages(2, []))


def test_catalog_without_commentaries(spark):
    assert_same_rows(
        get_paged_commentary_ids(
            spark, [1], create_table_df(spark, "commentaries", [])
        ),
        pages(1, []),
    )
    assert movie_detail(Catalog.of(spark)).isEmpty()


@pytest.mark.parametrize("as_frame", [False, True])
@pytest.mark.parametrize("ids", [[], [-1]])
def test_empty_or_unknown_movie_ids_return_no_documents(spark, catalog, ids, as_frame):
    movie_filter = (
        create_table_df(spark, "movies", [{"movie_id": id_} for id_ in ids])
        if as_frame
        else ids
    )
    assert movie_detail(catalog, movie_filter).isEmpty()
