"""List, read and write directory trees of small files on the executors.

Spark's ``binaryFile`` source keeps the whole listing on the driver, and silently skips empty
files and names that start with ``_`` or ``.``, which a movie title can. This module builds the
listing as a DataFrame, one directory level at a time. Folders must be URIs supported by
``pyarrow.fs`` or paths mounted on every executor.
"""

import os
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType
from pyspark.sql.pandas.types import to_arrow_schema

from reelframe.plans.merging import union_all
from reelframe.plans.staging import stage_with_metrics
from reelframe.schemas import BIGINT, STRING, TIMESTAMP, struct_of
from reelframe.sources.tables import create_small_dataframe

# A folder path, or a DataFrame with ``file_path``, ``modified_at`` and ``file_bytes`` columns.
Source = str | DataFrame

FOLDERS_PER_TASK = 200
ENTRIES_PER_BATCH = 10_000
BYTES_PER_TASK = 64 << 20

_LISTING_SCHEMA = struct_of(
    file_path=STRING, modified_at=TIMESTAMP, size_bytes=BIGINT, is_folder=BooleanType()
)


def _to_absolute_path(folder: str) -> str:
    """Normalize the path so that executors can open it from any working directory."""
    folder = re.sub(r"^file:/+", "/", re.sub(r"^s3[an]://", "s3://", str(folder)))
    return folder.rstrip("/") if "://" in folder else os.path.abspath(folder)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(folder)
        if "://" in folder
        else (fs.LocalFileSystem(), folder)
    )


def _to_listing_row(path: str, info: fs.FileInfo) -> tuple:
    return path, (info.mtime_ns or 0) // 1_000, info.size, not info.is_file


def _list_directory(filesystem: fs.FileSystem, path: str) -> Iterable[fs.FileInfo]:
    """List a directory, lazily if it is local. For a URI, pyarrow only returns the full list."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return (filesystem.get_file_info(entry.path) for entry in os.scandir(path))
    return filesystem.get_file_info(fs.FileSelector(path))


def _list_children(parents_df: DataFrame, folder: str) -> DataFrame:
    """List the files and folders directly under each ``file_path`` in ``parents_df``."""
    row_type = pa.struct(to_arrow_schema(_LISTING_SCHEMA))

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(folder)
        children = (
            _to_listing_row(posixpath.join(parent, child.base_name), child)
            for batch in batches
            for parent in batch["file_path"].to_pylist()
            for child in _list_directory(filesystem, posixpath.join(base_path, parent))
            if child.type in (fs.FileType.File, fs.FileType.Directory)
        )
        for chunk in batched(children, ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return parents_df.select("file_path").mapInArrow(list_batches, _LISTING_SCHEMA)


def _list_files_recursively(
    spark: SparkSession, folder: str, max_folders: int | None
) -> DataFrame:
    """List the files in a tree, repartitioned so that each task reads about ``BYTES_PER_TASK``."""
    level_dfs, total_bytes = [], 0
    parents_df = spark.sql("SELECT '' AS file_path")
    parent_count = 1
    while parent_count and (max_folders is None or len(level_dfs) <= max_folders):
        repartitioned_df = parents_df.repartition(
            parent_count // FOLDERS_PER_TASK + 1, "file_path"
        )
        level_df, metrics = stage_with_metrics(
            _list_children(repartitioned_df, folder),
            folders="count_if(is_folder)",
            size="coalesce(sum(size_bytes), 0)",
        )
        level_dfs.append(level_df.where("NOT is_folder"))
        parents_df = level_df.where("is_folder")
        parent_count = metrics["folders"]
        total_bytes += metrics["size"]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )
    return union_all(level_dfs).repartition(num_partitions, "file_path")


def scan_folder(
    spark: SparkSession, folder: str, max_folders: int | None = None
) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``file_bytes`` for a file or all files in a tree.

    Paths are relative to ``folder`` and at most ``max_folders`` levels deep, if set; ``origin``
    is the absolute path. A file is opened only if its row passes the filters on the other columns
    and the query uses ``file_bytes``.
    """
    folder = _to_absolute_path(folder)
    filesystem, base_path = _resolve_filesystem(folder)
    root_info = filesystem.get_file_info(base_path)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(folder)
    if root_info.is_file:
        folder = posixpath.dirname(folder)
        listing_df = create_small_dataframe(
            spark, [_to_listing_row(root_info.base_name, root_info)], _LISTING_SCHEMA
        )
    else:
        listing_df = _list_files_recursively(spark, folder, max_folders)

    @F.arrow_udf(BinaryType())
    def read_files(paths: pa.Array) -> pa.Array:
        filesystem, base_path = _resolve_filesystem(folder)

        def read_file(path: str) -> bytes:
            with filesystem.open_input_stream(
                posixpath.join(base_path, path), compression=None
            ) as file:
                return file.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return listing_df.select(
        "file_path",
        "modified_at",
        read_files("file_path").alias("file_bytes"),
        F.concat(F.lit(posixpath.join(folder, "")), "file_path").alias("origin"),
    )


def with_origin(files_df: DataFrame) -> DataFrame:
    """Add ``origin``, the unique file identifier, if it is missing. Defaults to ``file_path``."""
    return (
        files_df
        if "origin" in files_df.columns
        else files_df.withColumn("origin", F.col("file_path"))
    )


def read_source_files(
    spark: SparkSession, source: Source, max_folders: int | None = None
) -> DataFrame:
    """Return the files from a folder or an existing DataFrame, with an ``origin`` column."""
    if isinstance(source, DataFrame):
        return with_origin(source)
    return scan_folder(spark, source, max_folders)


def write_folder(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``file_bytes`` to its ``file_path`` in a new folder; return the file count.

    Task retries are idempotent. A ``_SUCCESS`` marker indicates that the output is complete.
    """
    folder = _to_absolute_path(folder)
    filesystem, base_path = _resolve_filesystem(folder)
    if filesystem.get_file_info(base_path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    filesystem.create_dir(base_path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(folder)
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path} would lie outside {folder}")
                target_path = posixpath.join(base_path, path)
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(
                    target_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    batch_counts_df = files_df.select("file_path", "file_bytes").mapInArrow(
        write_batches, "files bigint"
    )
    file_count = batch_counts_df.selectExpr("coalesce(sum(files), 0)").first()[0]
    filesystem.open_output_stream(posixpath.join(base_path, "_SUCCESS")).close()
    return file_count
