"""Start streaming queries and write their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payrisk.sources.batch_table import BatchTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _build_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` or, without one, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_append_sink(
    stream: DataFrame, path: str, interval: str | None
) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder, checkpointing to a sibling folder."""
    return (
        _build_writer(stream, f"{path}_checkpoint", interval)
        .format("parquet")
        .start(path)
    )


def start_update_sink(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], bool],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to ``handle_batch``, which returns whether it consumed them.

    These jobs never drop late rows, so their state never expires. Unless the session configures a state store
    provider, state is kept in RocksDB rather than on the heap.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not handle_batch(batch_df, batch_id):
            # A batch replayed after a restart may already be written, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        _build_writer(stream, f"{output_dir}/checkpoint", interval)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_SETTING)


def start_upsert_sink(
    stream: DataFrame, keys: list[str], output_dir: str, interval: str | None
) -> StreamingQuery:
    """Upsert an aggregated stream into the ``BatchTable`` named ``table``."""
    table = BatchTable.open_or_create(stream, f"{output_dir}/table", keys)
    return start_update_sink(stream, table.write, output_dir, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
