"""The film catalog: five related tables and the id high-water mark of each."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime, timezone
from functools import cache, cached_property
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelframe.plans.merging import TableChange, union_all
from reelframe.schemas import CATALOG_TABLES, ID_COLUMNS
from reelframe.sources.snapshots import (
    SchemaMismatchError,
    Snapshot,
    StoredTable,
    get_column_types,
)
from reelframe.sources.tables import (
    conform_to_schema,
    empty_table,
    read_table,
    get_table_path,
)

IdWatermarks = Mapping[str, int]


class Catalog:
    """An immutable view of the five tables. Each table is loaded lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        id_marks: IdWatermarks | None = None,
    ):
        self.spark = spark
        self.table = cache(load_table)
        self._id_marks = id_marks

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Catalog":
        """Create a catalog from any DataFrames, such as JDBC reads. Omitted tables are empty."""
        if unknown_tables := set(tables) - set(CATALOG_TABLES):
            raise ValueError(f"not catalog tables: {sorted(unknown_tables)}")

        def load_table(name: str) -> DataFrame:
            schema = CATALOG_TABLES[name]
            return (
                conform_to_schema(tables[name], schema)
                if name in tables
                else empty_table(spark, schema)
            )

        return cls(spark, load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        """Open a directory's committed catalog, falling back to ``movies.parquet`` and so on."""
        snapshot = Snapshot.open(spark, data_dir)
        if "movies" in snapshot.tables:
            return cls.from_snapshot(snapshot)
        return cls(spark, lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> "Catalog":
        """Open the catalog as of a snapshot. It is empty if nothing has been committed yet."""
        for name, expected_schema in CATALOG_TABLES.items():
            stored = snapshot.tables.get(name)
            if stored and get_column_types(stored.schema) != get_column_types(
                expected_schema
            ):
                raise SchemaMismatchError(
                    f"{name} is stored as {stored.schema.simpleString()}"
                )
        return cls(
            snapshot.spark,
            lambda name: snapshot.read(name, CATALOG_TABLES[name]),
            snapshot.properties.get("id_marks"),
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Catalog":
        """Open the latest committed catalog at a job output location."""
        snapshot = Snapshot.open(spark, location)
        if "movies" not in snapshot.tables:
            raise FileNotFoundError(f"no catalog has been committed at {location}")
        return cls.from_snapshot(snapshot)

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def cast_members(self) -> DataFrame:
        return self.table("cast_members")

    @property
    def movie_cast(self) -> DataFrame:
        return self.table("movie_cast")

    @property
    def songs(self) -> DataFrame:
        return self.table("songs")

    @property
    def commentaries(self) -> DataFrame:
        return self.table("commentaries")

    @property
    def id_marks(self) -> IdWatermarks:
        """The id watermark of each table: an inclusive upper bound on all ids used so far.

        Commits persist the watermarks, so the id of a deleted row is never reused. If none are
        stored, they are computed over both primary and foreign key columns, so that a new id cannot
        match an orphaned foreign key.
        """
        return self._id_marks or self._measured_ids["anywhere"].asDict()

    @property
    def highest_ids(self) -> IdWatermarks:
        """The maximum primary key of each table, or 0 if the table is empty."""
        return self._measured_ids["own"].asDict()

    @cached_property
    def _measured_ids(self) -> Row:
        def select_id_columns(table: str) -> DataFrame:
            columns = CATALOG_TABLES[table].names
            id_exprs = (
                key if key in columns else f"bigint(NULL) AS {key}"
                for key in ID_COLUMNS.values()
            )
            return self.table(table).selectExpr(f"'{table}' AS source", *id_exprs)

        global_max_sql = ", ".join(
            f"greatest(max({key}), 0) AS {table}" for table, key in ID_COLUMNS.items()
        )
        table_max_sql = ", ".join(
            f"coalesce(max({key}) FILTER (WHERE source = '{table}'), 0) AS {table}"
            for table, key in ID_COLUMNS.items()
        )
        ids = union_all([select_id_columns(table) for table in CATALOG_TABLES])
        return ids.selectExpr(
            f"struct({global_max_sql}) AS anywhere", f"struct({table_max_sql}) AS own"
        ).first()

    def after(
        self, changes: Mapping[str, TableChange], id_marks: IdWatermarks
    ) -> "Catalog":
        """Return a view of the catalog with ``changes`` applied, without writing anything."""

        def load_table(name: str) -> DataFrame:
            return _conform_inserts(name, changes.get(name, TableChange())).apply(
                self.table(name)
            )

        return Catalog(self.spark, load_table, id_marks)


def _conform_inserts(table: str, change: TableChange) -> TableChange:
    if table not in CATALOG_TABLES or change.inserts is None:
        return change
    return replace(
        change, inserts=conform_to_schema(change.inserts, CATALOG_TABLES[table])
    )


def commit_catalog(
    snapshot: Snapshot,
    changes: Mapping[str, TableChange],
    id_marks: IdWatermarks,
    **properties: Any,
) -> Snapshot:
    """Commit changes to catalog and auxiliary tables. Missing catalog tables are created empty."""
    empty_tables = {
        name: StoredTable(schema, []) for name, schema in CATALOG_TABLES.items()
    }
    return replace(snapshot, tables={**empty_tables, **snapshot.tables}).commit(
        {name: _conform_inserts(name, change) for name, change in changes.items()},
        id_marks=dict(id_marks),
        **properties,
    )


def init_catalog_from_export(
    spark: SparkSession, data_dir: str, location: str
) -> Snapshot:
    """Initialize a catalog at ``location`` from exported tables, unless one already exists.

    The exported files are referenced in place; later commits write only what changes.
    """
    snapshot = Snapshot.open(spark, location)
    if "movies" in snapshot.tables:
        return snapshot
    return snapshot.link(
        {
            name: StoredTable(schema, [get_table_path(data_dir, name)])
            for name, schema in CATALOG_TABLES.items()
        }
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching ``created_at``."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def add_created_at(df: DataFrame, batch_time: datetime) -> DataFrame:
    """Add ``created_at`` as one literal per batch, so task retries produce the same value."""
    return df.withColumn(
        "created_at", F.expr(f"TIMESTAMP_NTZ '{batch_time.isoformat(' ')}'")
    )
