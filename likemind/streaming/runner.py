"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from likemind.session import SHUFFLE_PARTITIONS, parallelism
from likemind.sources.output import Output
from likemind.sources.upserts import UpsertTable

FILES_PER_BATCH = 1_000

# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 1


def upsert_sink(changes: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Build a sink that upserts a streaming aggregation's updated rows into ``table`` on each micro-batch."""
    return changes.writeStream.outputMode("update").foreachBatch(table.upsert)


def foreach_batch_sink(
    stream: DataFrame, mode: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that stages each micro-batch and passes it to ``handler`` as a DataFrame in the caller's session.

    Joins need this staging step: they may read their input twice or not at all, which stateful operators do not
    allow. A stateful stream's own session also has AQE disabled, so it cannot optimize skewed joins.
    """
    staging = Output(stream.sparkSession)

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        handler(staging.table("batch", batch_df), batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(stage_and_process)


def run_streams(
    output: Output, interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run named streaming queries concurrently until all available input is processed.

    With ``interval``, use a processing-time trigger and run until any query terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    active_queries = []
    try:
        with _apply_state_defaults(output.spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", output.path(f"progress/{name}")
                )
                active_queries.append(checkpointed_writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if interval and len(active_queries) < len(writers):
                break
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. Streaming queries copy them at startup."""
    defaults = {**STATE_DEFAULTS, SHUFFLE_PARTITIONS: str(parallelism(spark))}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
