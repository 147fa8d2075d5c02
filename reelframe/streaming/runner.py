"""Exactly-once merging of micro-batches into a storage location."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelframe.plans.staging import scratch_scope
from reelframe.sources.snapshots import Snapshot

COMMITS_PER_COMPACTION = 50

MergeFunction = Callable[[Snapshot, DataFrame], Snapshot]


def start_merge_query(
    stream: DataFrame,
    location: str,
    name: str,
    merge_fn: MergeFunction,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge_fn``, which must commit at most once.

    The commit also records the batch ID, so a batch replayed after a restart is skipped. The query
    runs every ``trigger_interval`` (e.g. ``"1 minute"``); without one, it processes all available
    data and stops. The checkpoint is stored under ``location``.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        snapshot = Snapshot.open(spark, location)
        if snapshot.properties.get(progress_key, -1) >= batch_id:
            # Stateful operators only commit their state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            new_snapshot = merge_fn(
                replace(
                    snapshot, properties={**snapshot.properties, progress_key: batch_id}
                ),
                batch_df,
            )
        if (
            new_snapshot.version > snapshot.version
            and new_snapshot.version % COMMITS_PER_COMPACTION == 0
        ):
            new_snapshot.compact()

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{location}/streams/{name}").start()
