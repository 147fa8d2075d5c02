"""Tests that change batches and change log replays match the pure-Python reference model."""

import json
from datetime import date, datetime
from functools import partial

import pytest

from reelframe import Catalog
from reelframe.catalog import init_catalog_from_export, commit_catalog
from reelframe.jobs.changes import (
    AFFECTED_ROWS,
    REJECTED_REQUESTS,
    apply_changes,
    replay_changes,
)
from reelframe.operators.changes import build_change_set
from reelframe.operators.decisions import decide_requests
from reelframe.operators.replay import settle_in_order
from reelframe.queries import changes as queries
from reelframe.sources.snapshots import Snapshot
from reelframe.sources.tables import read_table
from tests.support.catalogs import assert_same_catalog
from tests.support.change_model import (
    ENTITY_FIELDS,
    get_requests,
    run_as_batch,
    run_sequentially,
)
from tests.support.tables import assert_same_rows, create_table_df, collect_rows


def requests(spark, *rows: tuple[str, dict]):
    request_rows = [
        {"seq": seq, "request_type": request_type, **fields}
        for seq, (request_type, fields) in enumerate(rows)
    ]
    return create_table_df(spark, "change_requests", request_rows)


def collect_outcomes(decisions) -> list[str]:
    return [row["outcome"] for row in collect_rows(decisions.requests.orderBy("seq"))]


def assert_committed(spark, location, data, model, outcomes):
    snapshot = Snapshot.open(spark, location)
    assert_same_catalog(Catalog.from_snapshot(snapshot), model, data)
    rejected = [(seq, outcome) for seq, outcome in outcomes.items() if outcome != "ok"]
    assert_same_rows(snapshot.read(REJECTED_REQUESTS).select("seq", "reason"), rejected)
    accepted = [(seq,) for seq, outcome in outcomes.items() if outcome == "ok"]
    assert_same_rows(snapshot.read(AFFECTED_ROWS).select("seq"), accepted)


def assert_ids_above_existing(result_df, data, table, id_column):
    ids = [row[id_column] for row in collect_rows(result_df) if row["outcome"] == "ok"]
    assert (
        len(set(ids))
        == len(ids)
        == sum(row[id_column] is not None for row in collect_rows(result_df))
    )
    assert min(ids) > max(row[id_column] for row in data.rows(table))


def test_mixed_batch_matches_model(spark, data, location):
    result_df = queries.apply_change_batch(spark, data.folder, location)
    model, outcomes = run_as_batch(data)
    assert set(outcomes.values()) == {
        "ok",
        "invalid",
        "not_found",
        "wrong_parent",
        "duplicate",
    }
    assert_same_rows(result_df, model.summary(*result_df.columns))
    assert_committed(spark, location, data, model, outcomes)


def test_replay_matches_model_and_is_idempotent(spark, data, location):
    result_df = queries.replay_change_log(spark, data.folder, location)
    model, outcomes = run_sequentially(data)
    assert_same_rows(result_df.drop("request_type"), outcomes.items())
    assert_committed(spark, location, data, model, outcomes)

    version = Snapshot.open(spark, location).version
    rerun = replay_changes(
        spark, read_table(spark, data.folder, "change_requests"), location
    )
    assert rerun.snapshot.version == version


def test_replay_in_small_slices_matches_model(spark, awkward, catalog):
    requests_df = read_table(spark, awkward.folder, "change_requests")
    decisions = decide_requests(
        catalog,
        requests_df,
        settle=partial(settle_in_order, catalog, max_slice_claims=20),
    )
    assert_same_rows(
        decisions.requests.select("seq", "outcome"),
        run_sequentially(awkward)[1].items(),
    )


def test_chained_renames_succeed_only_if_first_name_is_released(spark):
    movies = [{"movie_id": n, "movie_name": f"title {n}"} for n in range(1_000)]
    catalog = Catalog.of(spark, movies=create_table_df(spark, "movies", movies))
    renames = [
        ("patch_movie", {"movie_id": n, "movie_name": f"title {n - 1}"})
        for n in range(1, 1_000)
    ]
    resolve_in_order = partial(settle_in_order, catalog, max_slice_claims=400)
    with_delete_df = requests(spark, ("delete_movie", {"movie_id": 0}), *renames)
    assert (
        collect_outcomes(
            decide_requests(catalog, with_delete_df, settle=resolve_in_order)
        )
        == ["ok"] * 1_000
    )
    assert (
        collect_outcomes(decide_requests(catalog, with_delete_df))
        == ["ok"] + ["duplicate"] * 999
    )
    decisions_without_delete = decide_requests(
        catalog, requests(spark, *renames), settle=resolve_in_order
    )
    assert collect_outcomes(decisions_without_delete) == ["duplicate"] * 999


def test_create_movies_matches_model(spark, data, location):
    result_df = queries.create_movies(spark, data.folder, location)
    model, outcomes = run_as_batch(data, "create_movie")
    expected = []
    for request in get_requests(data, "create_movie"):
        movie_values = [None] * 7
        if outcomes[request["seq"]] == "ok":
            release_date = request["release_date"] and date.fromisoformat(
                request["release_date"]
            )
            cast_names = sorted(set(request["cast_names"] or []))
            fields = request | {"release_date": release_date}
            movie_values = [
                *(fields[name] for name in ENTITY_FIELDS["movie"]),
                ", ".join(cast_names) if cast_names else None,
            ]
        expected.append((request["seq"], outcomes[request["seq"]], *movie_values))
    assert_same_rows(result_df.drop("movie_id"), expected)
    assert_ids_above_existing(result_df, data, "movies", "movie_id")
    assert_committed(spark, location, data, model, outcomes)


@pytest.mark.parametrize(
    ("query", "table", "noun"),
    [
        (queries.create_songs, "songs", "song"),
        (queries.create_commentaries, "commentaries", "commentary"),
    ],
)
def test_create_songs_and_commentaries_match_model(
    spark, data, location, query, table, noun
):
    result_df = query(spark, data.folder, location)
    model, outcomes = run_as_batch(data, f"create_{noun}")
    actual_df = result_df.drop(f"{noun}_id", "created_at")
    expected_rows = (
        row | {"outcome": outcomes[row["seq"]]}
        for row in get_requests(data, f"create_{noun}")
    )
    assert_same_rows(
        actual_df,
        [[row[column] for column in actual_df.columns] for row in expected_rows],
    )
    assert_ids_above_existing(result_df, data, table, f"{noun}_id")
    assert_committed(spark, location, data, model, outcomes)


def test_new_rows_share_created_at_and_patches_preserve_it(spark, awkward):
    result_df = queries.stamp_created_at(spark, awkward.folder)
    existing_rows = [
        (table, next(iter(row.values())), False, row["created_at"])
        for table in ("movies", "commentaries")
        for row in awkward.rows(table)
    ]
    assert_same_rows(result_df.filter("NOT is_new"), existing_rows)
    (batch_time,) = {
        row["created_at"] for row in collect_rows(result_df.filter("is_new"))
    }
    assert batch_time is not None


def test_deleted_row_id_is_not_reused(spark, location):
    created = apply_changes(
        spark, requests(spark, ("create_movie", {"movie_name": "First"})), location
    )
    (first_movie,) = collect_rows(created.after.movies)
    apply_changes(
        spark,
        requests(spark, ("delete_movie", {"movie_id": first_movie["movie_id"]})),
        location,
    )
    recreated = apply_changes(
        spark, requests(spark, ("create_movie", {"movie_name": "First"})), location
    )
    (second_movie,) = collect_rows(recreated.after.movies)
    assert second_movie["movie_id"] > first_movie["movie_id"]


def test_reserved_ids_are_not_reused_by_later_batches(spark, awkward, location):
    first_ids, second_ids = (
        {
            (row["table_name"], row["new_id"])
            for row in collect_rows(queries.assign_ids(spark, awkward.folder, location))
        }
        for _ in range(2)
    )
    assert len(first_ids) == len(second_ids)
    assert not first_ids & second_ids


def test_max_bigint_id_in_request_does_not_exhaust_id_range(spark):
    batch_df = requests(
        spark,
        ("delete_movie", {"movie_id": 2**63 - 1}),
        ("create_movie", {"movie_name": "A"}),
    )
    assert decide_requests(Catalog.of(spark), batch_df).id_marks["movies"] == 1


def test_new_ids_use_first_large_enough_gap_between_requested_ids(spark):
    deletes = [
        ("delete_movie", {"movie_id": unknown_id}) for unknown_id in (2, 4, 7, 2**40)
    ]
    creates = [("create_movie", {"movie_name": title}) for title in "AB"]
    decisions = decide_requests(Catalog.of(spark), requests(spark, *deletes, *creates))
    assert_same_rows(decisions.accepted("create_movie").select("row_id"), [(5,), (6,)])
    assert decisions.id_marks["movies"] == 6


def test_invalid_request_types_are_preserved_and_requests_deduplicated(spark):
    request_types = ["create_movie", "", "a/b=c", None]
    batch_df = requests(
        spark, *((request_type, {"movie_name": "A"}) for request_type in request_types)
    )
    decisions = decide_requests(Catalog.of(spark), batch_df.union(batch_df))
    decision_rows = collect_rows(decisions.requests.orderBy("seq"))
    assert [row["request_type"] for row in decision_rows] == request_types
    assert decisions.requests.columns[-3:] == ["outcome", "table_name", "row_id"]
    assert decisions.accepted_types == {"create_movie"}
    assert_same_rows(decisions.accepted("create_movie"), decision_rows[:1])
    assert_same_rows(
        decisions.rejected().drop("seq"), [("", "invalid"), ("a/b=c", "invalid")]
    )
    assert decisions.accepted().isEmpty()
    assert decide_requests(Catalog.of(spark), batch_df.limit(0)).rejected().isEmpty()


def test_commit_enables_shuffle_cleanup_and_restores_session_config(
    spark, location, monkeypatch
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    values_during_commit = []

    def commit_spy(*args, **kwargs):
        values_during_commit.append(spark.conf.get(config_key))
        return commit_catalog(*args, **kwargs)

    monkeypatch.setattr("reelframe.jobs.changes.commit_catalog", commit_spy)
    apply_changes(
        spark, requests(spark, ("create_movie", {"movie_name": "A"})), location
    )
    assert (values_during_commit, spark.conf.get(config_key)) == (["true"], "false")


def test_affected_movie_rows_include_cast_names(spark, location):
    for batch in (
        [
            ("create_movie", {"movie_name": title, "cast_names": ["Z", "Y", "Z"]})
            for title in "AB"
        ],
        [
            ("patch_movie", {"movie_id": 1, "cast_names": []}),
            ("patch_movie", {"movie_id": 2, "director": "D"}),
        ],
    ):
        snapshot = apply_changes(spark, requests(spark, *batch), location).snapshot
    affected_rows = collect_rows(
        snapshot.read(AFFECTED_ROWS).orderBy("request_type", "seq")
    )
    first_movie, second_movie = (
        dict.fromkeys(ENTITY_FIELDS["movie"])
        | {"movie_id": n, "movie_name": title, "cast_names": ["Y", "Z"]}
        for n, title in enumerate("AB", 1)
    )
    expected = [
        first_movie,
        second_movie,
        first_movie | {"cast_names": []},
        second_movie | {"director": "D"},
    ]
    assert [json.loads(row["row"]) for row in affected_rows] == expected


def test_changes_apply_to_dataframes_without_storage_location(spark, awkward, catalog):
    decisions = decide_requests(
        catalog, read_table(spark, awkward.folder, "change_requests")
    )
    updated_catalog = catalog.after(
        *build_change_set(catalog, decisions, datetime(2025, 2, 1))
    )
    assert_same_catalog(updated_catalog, run_as_batch(awkward)[0], awkward)


@pytest.mark.usefixtures("large_tables")
def test_deleting_movies_does_not_rewrite_cast_member_files(spark, awkward, location):
    before = init_catalog_from_export(spark, awkward.folder, location)
    requests_df = read_table(spark, awkward.folder, "change_requests")
    after = apply_changes(spark, requests_df, location, ["delete_movie"]).snapshot
    assert after.tables["cast_members"] == before.tables["cast_members"]
    assert_committed(spark, location, awkward, *run_as_batch(awkward, "delete_movie"))
