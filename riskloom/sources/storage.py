"""Shared storage helpers: scratch tables, default output directories and completion markers."""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskloom.errors import StaleOutputError
from riskloom.runtime import create_small_dataframe

log = logging.getLogger(__name__)

# Snappy, the default codec, compresses float arrays poorly.
WIDE_ROW_CODEC = "zstd"

_FINISHED = "_FINISHED"
_ORIGIN = "_ORIGIN"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/riskloom-{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in the shared directory."""
    if output_dir is None:
        output_dir = new_shared_path(spark, "output")
        log.info("writing to %s", output_dir)
    return output_dir


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites the table at `path`, raising if it holds unrelated files."""
    file_system, hadoop_path = _locate(df.sparkSession, path)
    if file_system.exists(hadoop_path):
        for entry in file_system.listStatus(hadoop_path):
            name = entry.getPath().getName()
            if not (name.startswith(("part-", "_", ".")) or "=" in name):
                raise FileExistsError(
                    f"{path} holds {name}, which isn't part of a written table"
                )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing table, and return the table read back.

    `codec` defaults to the session's compression codec.
    """
    create_overwrite_writer(df, path).partitionBy(*partition_by).parquet(
        path, compression=codec
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str, path: str
) -> DataFrame:
    """Save fitted values or a short report as a single-file table."""
    return save_table(create_small_dataframe(spark, rows, ddl).coalesce(1), path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory that survives executor loss and is deleted on application exit."""
    path = new_shared_path(spark, "scratch")
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `df` once and store it as a table in a directory from `create_scratch_dir`."""
    return save_table(df, create_scratch_dir(df.sparkSession), partition_by)


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the context exits."""
    path = create_scratch_dir(df.sparkSession)
    try:
        yield save_table(df, path)
    finally:
        remove_owned_dir(df.sparkSession, path)


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def mark_complete(
    spark: SparkSession, directory: str, provenance: str | None = None
) -> None:
    """Write a completion marker to `directory`. Overwriting the directory clears the marker.

    `provenance` describes the input and settings used to produce the contents.
    """
    if provenance is not None:
        write_text_file(spark, f"{directory}/{_ORIGIN}", provenance)
    write_text_file(spark, f"{directory}/{_FINISHED}", "")


def is_complete(
    spark: SparkSession, directory: str, provenance: str | None = None
) -> bool:
    """Return whether `directory` has a completion marker.

    Raises `StaleOutputError` if it does and a given `provenance` differs from the stored one.
    """
    has_marker = exists(spark, f"{directory}/{_FINISHED}")
    if (
        has_marker
        and provenance is not None
        and provenance != read_provenance(spark, directory)
    ):
        raise StaleOutputError(
            f"the input or settings differ from those behind {directory}"
        )
    return has_marker


def read_provenance(spark: SparkSession, directory: str) -> str | None:
    """Return the provenance recorded for `directory`, if any."""
    return read_text_file(spark, f"{directory}/{_ORIGIN}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`, or return None if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_complete_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern and have a completion marker."""
    file_system, marker_glob = _locate(spark, f"{pattern}/{_FINISHED}")
    return [
        marker.getPath().getParent().toString()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
