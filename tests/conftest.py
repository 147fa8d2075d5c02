import os
from pathlib import Path

import pytest

from reelframe import Catalog, build_session
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.tables import DataSet, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> DataSet:
    """Realistic sample tables from ``TEST_DATA_DIR``."""
    return DataSet(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> DataSet:
    """Small edge-case tables with nulls, ties, duplicates, conflicts and malformed files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["awkward", "supplied"])
def data(request) -> DataSet:
    return request.getfixturevalue(request.param)


@pytest.fixture
def catalog(spark, awkward) -> Catalog:
    return Catalog.from_folder(spark, awkward.folder)


@pytest.fixture
def location(tmp_path) -> str:
    """Output path containing characters that are special in globs and URIs."""
    return str(tmp_path / "store [v1] 100%")


@pytest.fixture
def large_tables(spark):
    """Lower the broadcast threshold to simulate large tables with small batches and key sets."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        yield


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
