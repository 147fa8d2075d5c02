"""Helpers for reading, writing and comparing small test tables."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType
from pyspark.sql.pandas.types import to_arrow_schema

from reelframe.schemas import BIGINT, STRING, TABLES, struct_of

SCHEMAS = TABLES | {
    "yaml_data": struct_of(
        id=STRING,
        title=STRING,
        plays=BIGINT,
        rating=DoubleType(),
        restored=BooleanType(),
        tags=STRING,
        shelf=STRING,
    )
}


@dataclass(frozen=True)
class DataSet:
    """A test dataset stored as a directory with one Parquet file per table."""

    folder: str

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return pa.table(connection.sql(query))


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(SCHEMAS[table_name]))


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the table's declared schema; missing keys become null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> DataSet:
    """Write a complete dataset to Parquet; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return DataSet(str(output_dir))


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.11g}")
    return value


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets of rows, matching columns by position."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, collect_rows(result)))
        for result in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
