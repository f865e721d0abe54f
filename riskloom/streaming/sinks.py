"""Exactly-once streaming sinks."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.runtime import cached
from riskloom.sources.layered_tables import LayeredTable
from riskloom.sources.storage import list_complete_dirs, mark_complete, save_table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start_append_stream(
    stream_df: DataFrame,
    path: str,
    interval: str | None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides uncommitted files."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start(writer.partitionBy(*partition_by), path, interval)


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: LayeredTable,
    interval: str | None,
    state_partitions: int,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into `table`.

    Each micro-batch writes only the updated groups, as a layer numbered by its batch ID. Writes are
    therefore idempotent: a batch replayed after a restart overwrites its earlier attempt. The first
    run fixes `state_partitions` for the lifetime of the checkpoint.
    """
    # Shuffle partitions can't be set per query, so run the query in a separate session.
    isolated_df = _copy_to_isolated_session(
        aggregated_df, {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)}
    )
    writer = isolated_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.write(batch_id, batch_df)
    )
    return _start(writer, table.path, interval)


def start_batch_append_stream(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and write the result to a per-batch directory.

    A replayed batch overwrites its own directory.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            save_table(transform(batch_df), f"{path}/batch={batch_id}")
        mark_complete(batch_df.sparkSession, f"{path}/batch={batch_id}")

    return _start(stream_df.writeStream.foreachBatch(write_batch), path, interval)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the completed batches written by `start_batch_append_stream`."""
    return spark.read.schema(schema).parquet(
        *list_complete_dirs(spark, f"{path}/batch=*")
    )


def _copy_to_isolated_session(
    df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    spark = df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    session = spark.newSession()
    for name, value in (spark.conf.getAll | conf_overrides).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _start(writer: DataStreamWriter, path: str, interval: str | None) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}_checkpoint")
        .trigger(**trigger)
        .start()
    )
