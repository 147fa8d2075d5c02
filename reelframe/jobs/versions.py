"""Write catalog diffs and history. These jobs only read the catalog and commit elsewhere."""

from functools import partial

from pyspark.sql import DataFrame

from reelframe.catalog import Catalog
from reelframe.operators.decisions import decide_requests
from reelframe.operators.replay import settle_in_order
from reelframe.operators.versions import (
    MOVIE_REQUEST_TYPES,
    build_movie_history,
    table_differences,
)
from reelframe.plans.parallel import map_concurrently
from reelframe.plans.staging import scratch_scope
from reelframe.schemas import CATALOG_TABLES
from reelframe.sources.snapshots import Snapshot

MOVIE_HISTORY = "movie_history"

_DIFF_PREFIX = "differences/"


def write_catalog_diff(
    before: Catalog, after: Catalog, location: str
) -> dict[str, DataFrame]:
    """Write and return the per-table diff of two catalogs, with full before and after rows."""
    with scratch_scope():
        diffs = map_concurrently(
            before.spark, partial(table_differences, before, after), CATALOG_TABLES
        )
        snapshot = Snapshot.open(before.spark, location).replace_tables(
            {_DIFF_PREFIX + table: diff for table, diff in zip(CATALOG_TABLES, diffs)}
        )
    return {table: snapshot.read(_DIFF_PREFIX + table) for table in CATALOG_TABLES}


def write_movie_history(
    catalog: Catalog, change_log: DataFrame, location: str
) -> DataFrame:
    """Write and return every movie version produced by replaying ``change_log`` (SCD Type 2).

    A request's result, including the cast, is the version whose ``from_seq`` equals its ``seq``.
    The state after request ``n`` consists of the versions where ``from_seq`` is null or at most
    ``n``, and ``to_seq`` is null or greater than ``n``.
    """
    with scratch_scope():
        decisions = decide_requests(
            catalog, change_log, MOVIE_REQUEST_TYPES, partial(settle_in_order, catalog)
        )
        tables = {MOVIE_HISTORY: build_movie_history(catalog, decisions)}
        return (
            Snapshot.open(catalog.spark, location)
            .replace_tables(tables)
            .read(MOVIE_HISTORY)
        )
