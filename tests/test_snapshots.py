"""Tests that commits are atomic, rewrite only affected files and preserve earlier versions."""

from shutil import copytree

import pytest
from pyspark.errors import PySparkException

from reelframe import Catalog
from reelframe.plans.merging import TableChange
from reelframe.schemas import STRING, struct_of
from reelframe.sources.snapshots import (
    ConcurrentCommitError,
    SchemaMismatchError,
    Snapshot,
    StoredTable,
)
from tests.support.tables import assert_same_rows


def create_labelled_range(spark, start: int, end: int, label: str = "old"):
    return spark.range(start, end, numPartitions=4).selectExpr(
        "id", f"'{label}' AS label"
    )


@pytest.fixture
def first(spark, location) -> Snapshot:
    return Snapshot.open(spark, location).replace_tables(
        {"t": create_labelled_range(spark, 0, 40)}, note="kept"
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_only_files_with_changed_rows_are_rewritten(spark, first, location):
    change = TableChange(
        inserts=create_labelled_range(spark, 40, 41, "new"),
        patches=create_labelled_range(spark, 3, 4, "patched"),
        deletes=[spark.range(4, 6)],
    )
    first.commit({"t": change})
    second = Snapshot.open(spark, location)
    labels = {3: "patched", 40: "new"}
    assert_same_rows(
        second.read("t"),
        [(n, labels.get(n, "old")) for n in range(41) if n not in (4, 5)],
    )
    assert (
        len(set(first.read("t").inputFiles()) & set(second.read("t").inputFiles())) == 3
    )
    assert second.properties == {"note": "kept"}
    assert_same_rows(
        Snapshot.open(spark, location, version=1).read("t"),
        create_labelled_range(spark, 0, 40),
    )


def test_failed_write_leaves_all_tables_unchanged(spark, first, location):
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        first.replace_tables({"t": create_labelled_range(spark, 0, 1), "u": failing_df})
    assert Snapshot.open(spark, location).tables == first.tables


def test_rejects_concurrent_commit(spark, first, location):
    first.commit({}, winner="first")
    with pytest.raises(ConcurrentCommitError):
        first.commit({}, winner="second")
    assert Snapshot.open(spark, location).properties["winner"] == "first"


def test_open_finds_latest_version_after_each_commit(spark, location):
    for version in range(20):
        snapshot = Snapshot.open(spark, location)
        assert snapshot.version == version
        snapshot.commit({})


def test_compaction_preserves_rows_and_reduces_file_count(spark, first):
    compacted_df = first.compact().read("t")
    assert len(compacted_df.inputFiles()) == 1
    assert_same_rows(compacted_df, create_labelled_range(spark, 0, 40))


def test_copied_location_is_self_contained(spark, first, location, tmp_path):
    copied_df = Snapshot.open(
        spark, str(copytree(location, tmp_path / "elsewhere"))
    ).read("t")
    assert all("elsewhere" in file for file in copied_df.inputFiles())
    assert_same_rows(copied_df, first.read("t"))


def test_partitioned_folder_cannot_be_linked(spark, first, tmp_path):
    df = create_labelled_range(spark, 0, 4)
    df.write.parquet(str(tmp_path / "split"), partitionBy="label")
    with pytest.raises(ValueError, match="partitioned"):
        first.link({"u": StoredTable(df.schema, [str(tmp_path / "split")])})


def test_rejects_schema_mismatch(spark, first):
    with pytest.raises(SchemaMismatchError):
        first.verify("t", struct_of(id=STRING, label=STRING))
    with pytest.raises(SchemaMismatchError):
        first.commit({"t": TableChange(inserts=spark.range(1))})
    with pytest.raises(SchemaMismatchError):
        Catalog.from_snapshot(first.replace_tables({"movies": spark.range(1)}))
