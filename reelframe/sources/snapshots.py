"""Versioned snapshots of Parquet tables with atomic multi-table commits.

Spark's Parquet writer commits one table at a time. To commit several atomically, every write goes
to a new folder under ``<location>/data``, and a small JSON manifest under ``<location>/commits``
then lists the paths that make up each table. Readers use the highest-numbered manifest, so they
never see a partial commit. Committed data is never overwritten or deleted.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe.plans.joins import is_broadcastable, skew_join
from reelframe.plans.merging import TableChange, union_all
from reelframe.plans.parallel import map_concurrently
from reelframe.sources.filesystem import SharedPath
from reelframe.sources.tables import empty_table, literal_path, read_parquet

SMALL_FILE_BYTES = 16 << 20


class SchemaMismatchError(ValueError):
    """A stored table does not have the expected columns and types."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed to the location first; reopen it and run the job again."""


class StoredTable(NamedTuple):
    schema: StructType
    paths: list[str]


def get_column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return (name, type) pairs for comparing schemas, ignoring nullability and metadata."""
    return [(column.name, column.dataType.simpleString()) for column in schema]


@dataclass(frozen=True)
class Snapshot:
    """The tables at a location as of one commit. Version 0 is a location without commits."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Snapshot":
        """Load the snapshot at ``location`` as of ``version``, which defaults to the latest."""
        empty_snapshot = cls(spark, str(SharedPath(spark, location)))
        version = empty_snapshot._newest_version() if version is None else version
        if version == 0:
            return empty_snapshot
        manifest = json.loads(empty_snapshot._commit_file(version).read_text())
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                [
                    f"{empty_snapshot.location}/{p}" if p.startswith("data/") else p
                    for p in table["paths"]
                ],
            )
            for name, table in manifest["tables"].items()
        }
        return replace(
            empty_snapshot,
            version=version,
            tables=tables,
            properties=manifest["properties"],
        )

    def read(self, name: str, fallback_schema: StructType | None = None) -> DataFrame:
        """Read a table. If it does not exist, return an empty one with ``fallback_schema``."""
        if name in self.tables:
            return read_parquet(
                self.spark, self.tables[name].paths, self.tables[name].schema
            )
        if fallback_schema is None:
            raise LookupError(f"{self.location} has no table {name!r}")
        return empty_table(self.spark, fallback_schema)

    def verify(self, name: str, expected_schema: StructType) -> None:
        """Validate the schema in a table's Parquet footers against ``expected_schema``."""
        actual_schema, paths = self.tables[name]
        if paths:
            actual_schema = self.spark.read.parquet(
                *map(literal_path, paths), mergeSchema=True
            ).schema
        if get_column_types(actual_schema) != get_column_types(expected_schema):
            raise SchemaMismatchError(
                f"{name} is {actual_schema.simpleString()}, expected {expected_schema.simpleString()}"
            )

    def link(self, tables: Mapping[str, StoredTable]) -> "Snapshot":
        """Commit existing Parquet files as tables, without copying or ever modifying them.

        Each file must contain every column, so partitioned folders are rejected.
        """
        for path in (path for table in tables.values() for path in table.paths):
            if SharedPath(self.spark, f"{literal_path(path)}/*=*").matches_any():
                raise ValueError(
                    f"{path} is partitioned; publish a copy instead of linking it"
                )
        linked_tables = {
            name: StoredTable(
                schema, [str(SharedPath(self.spark, path)) for path in paths]
            )
            for name, (schema, paths) in tables.items()
        }
        return self._publish(linked_tables, {})

    def commit(
        self, changes: Mapping[str, TableChange], **properties: Any
    ) -> "Snapshot":
        """Write all changes, then publish them atomically with JSON-serializable ``properties``."""
        written_tables = map_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), changes
        )
        return self._publish(dict(zip(changes, written_tables)), properties)

    def replace_tables(
        self, tables: Mapping[str, DataFrame], **properties: Any
    ) -> "Snapshot":
        """Commit full tables, replacing any existing tables with the same names."""
        changes = {
            name: TableChange(inserts=df, truncate=True) for name, df in tables.items()
        }
        return self.commit(changes, **properties)

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> "Snapshot":
        """Compact each table's small files, which frequent commits produce, into larger ones."""

        def compact_table(name: str) -> StoredTable:
            table_df, (schema, paths) = self.read(name), self.tables[name]
            small_files_df = table_df.filter(
                f"_metadata.file_size < {small_file_bytes}"
            )
            small_files = _collect_distinct_files(
                small_files_df.select("_metadata.file_path")
            )
            if len(small_files) < 2:
                return self.tables[name]
            rebalanced_df = read_parquet(self.spark, small_files, schema).hint(
                "rebalance"
            )
            retained_paths = _exclude_files(paths, table_df, small_files)
            return StoredTable(
                schema, retained_paths + self._write_folder(name, rebalanced_df)
            )

        compacted_tables = map_concurrently(self.spark, compact_table, self.tables)
        return self._publish(dict(zip(self.tables, compacted_tables)), {})

    def _write(self, name: str, change: TableChange) -> StoredTable:
        """Write the change for one table using copy-on-write.

        For a large table, only files that contain an updated or deleted row are rewritten. A small
        table is rewritten in full, which is faster than finding the affected files.
        """
        schema = (
            self.tables[name].schema
            if change.inserts is None
            else change.inserts.schema
        )
        if change.truncate or name not in self.tables:
            return StoredTable(schema, self._write_folder(name, change.inserts))
        if not set(get_column_types(self.tables[name].schema)) <= set(
            get_column_types(schema)
        ):
            raise SchemaMismatchError(
                f"the change would drop or retype a column of {name}"
            )

        retained_paths = self.tables[name].paths
        output_df = change.inserts
        if retained_paths and change.touched_keys:
            table_df = self.read(name)
            if is_broadcastable(table_df):
                retained_paths, output_df = [], change.apply(
                    read_parquet(self.spark, retained_paths, schema)
                )
            elif affected_files := _find_files_with_keys(table_df, change.touched_keys):
                retained_paths = _exclude_files(
                    retained_paths, table_df, affected_files
                )
                output_df = change.apply(
                    read_parquet(self.spark, affected_files, schema)
                )
        return StoredTable(schema, retained_paths + self._write_folder(name, output_df))

    def _write_folder(self, name: str, df: DataFrame | None) -> list[str]:
        """Write ``df`` to a new folder and return ``[path]``, or ``[]`` if there were no rows."""
        if df is None:
            return []
        sanitized_name = re.sub(r"[^A-Za-z0-9]+", "_", name).strip("_")[:40]
        folder = f"{self.location}/data/{sanitized_name}-{uuid.uuid4().hex}"
        observation = Observation()
        df.observe(observation, F.expr("count(*) AS written")).write.parquet(folder)
        return [folder] if observation.get["written"] else []

    def _publish(
        self, tables: Mapping[str, StoredTable], properties: Mapping
    ) -> "Snapshot":
        new_snapshot = replace(
            self,
            version=self.version + 1,
            tables={**self.tables, **tables},
            properties={**self.properties, **properties},
        )
        manifest_tables = {
            name: {
                "schema": schema.jsonValue(),
                "paths": [path.removeprefix(f"{self.location}/") for path in paths],
            }
            for name, (schema, paths) in new_snapshot.tables.items()
        }
        try:
            self._commit_file(new_snapshot.version).create_text(
                json.dumps(
                    {"tables": manifest_tables, "properties": new_snapshot.properties}
                )
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(f"{error} already exists") from error
        return new_snapshot

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/commits/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; versions have no gaps, so none is listed."""
        latest_version, step = 0, 1
        while step:
            if self._commit_file(latest_version + step).exists():
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version


def _normalize_file_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _collect_distinct_files(uris_df: DataFrame) -> list[str]:
    return sorted(_normalize_file_uri(row[0]) for row in uris_df.distinct().collect())


def _find_files_with_keys(table_df: DataFrame, key_dfs: list[DataFrame]) -> list[str]:
    matched_dfs = [
        skew_join(
            table_df.selectExpr(*keys_df.columns, "_metadata.file_path AS _file"),
            keys_df,
            keys_df.columns,
            "semi",
        ).select("_file")
        for keys_df in key_dfs
    ]
    return _collect_distinct_files(union_all(matched_dfs))


def _exclude_files(
    paths: list[str], table_df: DataFrame, files: list[str]
) -> list[str]:
    """Return ``paths`` without ``files``, expanding only affected folders into individual files."""
    excluded_files = set(files)
    affected_folders = set(map(posixpath.dirname, files)) & set(paths)
    input_files = map(
        _normalize_file_uri, table_df.inputFiles() if affected_folders else []
    )
    expanded_paths = {
        *paths,
        *(file for file in input_files if posixpath.dirname(file) in affected_folders),
    }
    return sorted(expanded_paths - affected_folders - excluded_files)
