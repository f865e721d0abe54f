"""Job execution helpers: bounded collects, small DataFrames, caching and concurrent actions."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Timer
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import SizeError

MAX_COLLECTED_ROWS = 100_000
MAX_CONCURRENT_JOBS = 10
_SPLIT_BYTES = 128 << 20
_HEAVY_TASK_BYTES = 16 << 20
_UNKNOWN_BYTES = 2**63 - 1
_PY4J_RELEASE_SECONDS = 3

Action = Callable[[], Any]


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect up to `limit` rows, raising `SizeError` instead of truncating a larger result."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeError(f"found more than {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted values without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it is off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Return a partition count for a compute-heavy shuffle that Spark must not coalesce by size.

    Uses one partition per 16 MB of the input files of `df`, and at least one per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        cores
        if df.isStreaming
        else max(cores, estimate_partitions_by_size(df, _HEAVY_TASK_BYTES))
    )


def estimate_partitions_by_size(
    df: DataFrame, partition_bytes: int = _SPLIT_BYTES
) -> int:
    """Return how many partitions of `partition_bytes` are needed for the input files of `df`.

    Falls back to `spark.sql.shuffle.partitions` if the input size is unknown.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if total_bytes >= _UNKNOWN_BYTES:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-total_bytes // partition_bytes), 1)


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table stored in a few small files so that expensive stages use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df._jdf.inputFiles()) >= cores or estimate_partitions_by_size(df) > cores:
        return df
    return df.repartition(cores, key)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection to free the shuffle files of completed jobs.

    Spark deletes shuffle files only after their plan is garbage collected, which it otherwise
    forces only every 30 minutes. The JVM GC is delayed so Py4J can release its plan references.
    """
    gc.collect()
    gc_timer = Timer(_PY4J_RELEASE_SECONDS, spark._jvm.System.gc)
    gc_timer.daemon = True
    gc_timer.start()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` and unpersist it on exit. Lost partitions are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def shared_with_tasks(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value whose size is bounded by the settings, and destroy it on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def in_background(
    spark: SparkSession, at_once: int = MAX_CONCURRENT_JOBS
) -> Iterator[Callable[[Action], Future]]:
    """Yield a function that submits Spark actions to a thread pool, and wait for them on exit."""

    def run_with_session(action: Action) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(at_once) as pool:
        yield lambda action: pool.submit(
            inheritable_thread_target(spark)(run_with_session), action
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Action], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, any actions that have not started are cancelled.
    """
    with in_background(spark, at_once) as submit:
        futures = [submit(action) for action in actions]
        for pending in wait(futures, return_when=FIRST_EXCEPTION).not_done:
            pending.cancel()
    return [future.result() for future in futures]
