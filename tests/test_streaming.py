"""Tests that streaming results are independent of input order, batching and restarts."""

from pathlib import Path
from random import Random
from shutil import copy

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelframe import Catalog
from reelframe.jobs.changes import REJECTED_REQUESTS
from reelframe.jobs.loading import REJECTED_FILES
from reelframe.queries import load_sql_definitions, streams
from reelframe.sources.filesystem import SharedPath
from reelframe.sources.snapshots import Snapshot
from reelframe.streaming import activity, runner
from reelframe.streaming.movie_files import watch_movie_folder
from tests.support.awkward_data import to_yaml_bytes, build_movie_document
from tests.support.catalogs import assert_same_catalog
from tests.support.change_model import run_as_batch
from tests.support.loader_model import CatalogModel, read_documents, valid_documents
from tests.support.record_model import STORED_TYPES, TableModel, read_records
from tests.support.tables import SCHEMAS, create_arrow_table, assert_same_rows


@pytest.fixture
def in_three_deliveries(spark, awkward, tmp_path, location, monkeypatch):
    """Return a function that streams a table to a query in three randomly ordered batches.

    The query is made to fail once after a commit and once before one, and is restarted each time.
    """
    create_text = SharedPath.create_text

    def fail_on_stream_commit(commit: str):
        if '"stream ' in commit:
            raise OSError("stopped")

    def fail_before_commit(path, commit):
        fail_on_stream_commit(commit)
        create_text(path, commit)

    def fail_after_commit(path, commit):
        create_text(path, commit)
        fail_on_stream_commit(commit)

    def run(query, table: str, copies: int = 1):
        data_dir = tmp_path / "data"
        source_dir = tmp_path / "data" / f"{table}.parquet"
        source_dir.mkdir(parents=True)
        for static_table in SCHEMAS.keys() - {table}:
            copy(Path(awkward.folder) / f"{static_table}.parquet", data_dir)
        rows = awkward.rows(table) * copies
        Random(1).shuffle(rows)
        monkeypatch.setattr(runner, "COMMITS_PER_COMPACTION", 2)
        monkeypatch.setattr(activity, "SEQS_PER_BLOCK", 500)
        for batch_index, failing_write in enumerate(
            [fail_after_commit, fail_before_commit, None]
        ):
            pq.write_table(
                create_arrow_table(table, rows[batch_index::3]),
                source_dir / f"{batch_index}.parquet",
            )
            if failing_write:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(SharedPath, "create_text", failing_write)
                    query(spark, str(data_dir), location)
        return query(spark, str(data_dir), location)

    return run


def build_catalog_in_arrival_order(data) -> CatalogModel:
    return CatalogModel().load(
        sorted(valid_documents(data), key=lambda doc: (doc.modified_at, doc.path))
    )


def build_upserted_model(data) -> TableModel:
    return TableModel(data).merge_by_file(
        read_records(data, "yaml_data"), new_type="text"
    )


def project_stored_columns(model: TableModel) -> list[list]:
    return [[row.get(column) for column in STORED_TYPES] for row in model.rows.values()]


def test_streams_movie_files_in_single_batch(spark, supplied):
    result_df = streams.stream_movie_files(spark, supplied.folder)
    assert_same_rows(
        result_df, build_catalog_in_arrival_order(supplied).summary(*result_df.columns)
    )


def test_late_movie_files_are_applied_in_event_time_order(
    spark, awkward, location, in_three_deliveries
):
    result_df = in_three_deliveries(streams.stream_movie_files, "movie_files", copies=2)
    assert_same_rows(
        result_df, build_catalog_in_arrival_order(awkward).summary(*result_df.columns)
    )
    assert_same_catalog(
        Catalog.open(spark, location), build_catalog_in_arrival_order(awkward)
    )
    assert_same_rows(
        Snapshot.open(spark, location)
        .read(REJECTED_FILES)
        .select("file_path", "reason"),
        [(doc.path, doc.reason) for doc in read_documents(awkward) if doc.reason],
    )


def test_upserts_record_files_in_single_batch(spark, supplied):
    assert_same_rows(
        streams.stream_record_upserts(spark, supplied.folder),
        project_stored_columns(build_upserted_model(supplied)),
    )


def test_handles_out_of_order_commentary_requests(
    spark, awkward, location, in_three_deliveries
):
    result_df = in_three_deliveries(
        streams.stream_commentary_changes, "change_requests"
    )
    assert_same_rows(
        result_df, awkward.sql(load_sql_definitions()["stream_commentary_changes"])
    )

    final_snapshot = Snapshot.open(spark, location)
    _, outcomes = run_as_batch(
        awkward, "create_commentary", "patch_commentary", "delete_commentary"
    )
    assert_same_rows(
        final_snapshot.read(REJECTED_REQUESTS).select("seq", "reason"),
        [(seq, outcome) for seq, outcome in outcomes.items() if outcome != "ok"],
    )
    existing_ids = [row["commentary_id"] for row in awkward.rows("commentaries")]
    first_batch_df = Snapshot.open(spark, location, version=2).read("commentaries")
    first_inserts_df = first_batch_df.filter(f"commentary_id > {max(existing_ids)}")
    assert not first_inserts_df.isEmpty()
    assert first_inserts_df.exceptAll(final_snapshot.read("commentaries")).isEmpty()


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_change_activity, "change_requests"),
        (streams.stream_search_alerts, "commentaries"),
    ],
)
def test_counts_and_alerts_are_processed_exactly_once(
    awkward, in_three_deliveries, query, table
):
    assert_same_rows(
        in_three_deliveries(query, table),
        awkward.sql(load_sql_definitions()[query.__name__]),
    )


def test_watched_folder_loads_or_rejects_each_file_exactly_once(
    spark, tmp_path, location
):
    input_dir = tmp_path / "in box"
    (input_dir / "1971" / "...And Then").mkdir(parents=True)
    (input_dir / "empty.yaml").touch()
    paths = ["1971/One [a].yaml", "_u.yaml", "1971/...And Then/a.yaml"]
    for batch_paths in (paths[:2], paths[2:], []):
        for path in batch_paths:
            (input_dir / path).write_bytes(to_yaml_bytes(build_movie_document(path)))
        watch_movie_folder(spark, str(input_dir), location).awaitTermination()
    snapshot = Snapshot.open(spark, location)
    assert snapshot.version == 2
    assert_same_rows(snapshot.read("loaded_files").select("file_path"), zip(paths))
    assert_same_rows(
        snapshot.read(REJECTED_FILES).select("file_path"), [("empty.yaml",)]
    )
