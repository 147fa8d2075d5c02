"""Upsert record files into their tables as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelframe.jobs.records import MergeMode, merge_files
from reelframe.streaming.runner import start_merge_query


def stream_record_upserts(
    files: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming files field by field, so a late file never overwrites newer values."""
    merge_fn = partial(merge_files, mode=MergeMode.ANY_ORDER)
    return start_merge_query(
        files, location, "record_upserts", merge_fn, trigger_interval
    )
