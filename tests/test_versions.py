"""Tests for movie history and catalog diffs, checked against an in-memory reference model."""

from functools import partial

import pytest

from reelframe import Catalog
from reelframe.operators.decisions import decide_requests
from reelframe.operators.replay import settle_in_order
from reelframe.operators.versions import build_movie_history, table_differences
from reelframe.queries import changes
from reelframe.schemas import MOVIE_FIELDS, PRIMARY_KEYS
from reelframe.sources.tables import read_table
from tests.support.change_model import replay_requests, run_as_batch
from tests.support.loader_model import CatalogModel
from tests.support.tables import assert_same_rows, get_final_plan, create_table_df


def get_tracked_versions(data) -> list[list]:
    model = CatalogModel(data)

    def get_movie_state(movie: dict) -> list:
        names_by_id = {row["cast_id"]: row["cast_name"] for row in model.cast_members}
        links = model.children("movie_cast", movie)
        cast = sorted(
            {
                names_by_id[link["cast_id"]]
                for link in links
                if link["cast_id"] in names_by_id
            }
        )
        return [
            *(movie[field] for field in MOVIE_FIELDS),
            ", ".join(cast) if cast else None,
        ]

    latest = {
        m["movie_id"]: [m["movie_id"], None, None, None, *get_movie_state(m)]
        for m in model.movies
    }
    versions = list(latest.values())
    for request, outcome in replay_requests(model, data):
        seq = request["seq"]
        request_type = request["request_type"]
        movie_id = request["movie_id"]
        if outcome != "ok" or not request_type.endswith("movie"):
            continue
        if request_type == "create_movie":
            versions.append([None, seq, None, None, *get_movie_state(model.movies[-1])])
            continue
        latest[movie_id][2:4] = seq, request_type
        if request_type == "patch_movie":
            patched_state = get_movie_state(model.find("movies", movie_id=movie_id))
            latest[movie_id] = [movie_id, seq, None, None, *patched_state]
            versions.append(latest[movie_id])
    return versions


def test_history_contains_every_version(spark, data):
    assert_same_rows(
        changes.movie_history(spark, data.folder), get_tracked_versions(data)
    )


def test_history_forward_fills_values_across_blocks(spark, awkward, catalog):
    requests_df = read_table(spark, awkward.folder, "change_requests")
    decisions = decide_requests(
        catalog, requests_df, settle=partial(settle_in_order, catalog)
    )
    history_df = build_movie_history(catalog, decisions, block_requests=3).drop(
        "movie_id"
    )
    assert_same_rows(
        history_df, [version[1:] for version in get_tracked_versions(awkward)]
    )


def test_diff_returns_net_changes_of_batch(spark, data):
    before, (after, _), expected = CatalogModel(data), run_as_batch(data), []

    def lookup_value(model, table, row, key, column):
        matched_row = row.get(key) is not None and model.find(table, **{key: row[key]})
        return matched_row[column] if matched_row else None

    for table, key_columns in PRIMARY_KEYS.items():
        old, new = (
            {tuple(map(row.get, key_columns)): row for row in getattr(m, table)}
            for m in (before, after)
        )
        for pk in (pk for pk in old.keys() | new.keys() if old.get(pk) != new.get(pk)):
            change_type = (
                "delete" if pk not in new else "update" if pk in old else "insert"
            )
            model, row = (after, new[pk]) if pk in new else (before, old[pk])
            title = lookup_value(model, "movies", row, "movie_id", "movie_name")
            label = lookup_value(model, "cast_members", row, "cast_id", "cast_name")
            label = row.get(
                "commentary_text", row.get("song_name", row.get("movie_name", label))
            )
            id_existed = (
                pk in old
                or table == "movie_cast"
                and before.find("movies", movie_id=pk[0])
            )
            changed_columns = sorted(
                c for c in row if change_type == "update" and old[pk][c] != row[c]
            )
            expected.append(
                (
                    table,
                    change_type,
                    pk[0] if id_existed else None,
                    label,
                    title,
                    changed_columns,
                )
            )
    assert_same_rows(changes.diff_catalog_versions(spark, data.folder), expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("table", ["movies", "cast_members", "movie_cast", "songs"])
def test_narrow_table_diff_uses_one_scan_per_version_and_one_shuffle(
    spark, catalog, supplied, table
):
    new_catalog = Catalog.from_folder(spark, supplied.folder)
    plan = get_final_plan(table_differences(catalog, new_catalog, table))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("table", "field"), [("songs", "song_name"), ("commentaries", "language")]
)
def test_diff_handles_nulls_and_duplicate_keys(spark, table, field):
    (key,) = PRIMARY_KEYS[table]
    # Maps each id to (values in the old version, values in the new version).
    values_by_id = {
        None: (["a"], ["b"]),
        1: ([None], [None]),
        2: ([None], [""]),
        3: (["a", "a"], ["a"]),
        4: (["a", "a"], ["b", "b"]),
        5: (["a", "a"], []),
        6: ([], [None, None]),
        7: (["a", "b"], ["a", "b"]),
    }

    def build_catalog(version: int) -> Catalog:
        rows = [
            {key: id_, field: value}
            for id_, values in values_by_id.items()
            for value in values[version]
        ]
        return Catalog.of(spark, **{table: create_table_df(spark, table, rows)})

    diff_df = table_differences(build_catalog(0), build_catalog(1), table)
    assert_same_rows(
        diff_df.select(key, "change_type"),
        [(2, "update"), (4, "update"), (5, "delete"), (6, "insert"), (7, "update")],
    )
    unambiguous_df = diff_df.filter(f"{key} <> 7")
    assert_same_rows(
        unambiguous_df.selectExpr(
            key, "changed_columns", f"old.{field} AS was", f"new.{field}"
        ),
        [
            (2, [field], None, ""),
            (4, [field], "a", "b"),
            (5, [], "a", None),
            (6, [], None, None),
        ],
    )
    assert table_differences(Catalog.of(spark), Catalog.of(spark), table).isEmpty()
