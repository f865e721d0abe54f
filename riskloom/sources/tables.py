"""Readers for the source tables, each stored as a Parquet file or directory `<table>.parquet`."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import DataError
from riskloom.functions.names import quoted
from riskloom.operators.columns import with_expressions
from riskloom.operators.splits import union_splits
from riskloom.sources.schemas import APPLICANT_ID, SCHEMAS, TARGET

log = logging.getLogger(__name__)

_STREAM_BYTES_PER_CORE = 512 << 20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a source table under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a source table, optionally selecting only `columns`.

    Uses the table's declared schema unless `schema` is given. NaN values are replaced with null.
    """
    df = spark.read.schema(schema or SCHEMAS[table]).parquet(
        table_path(data_dir, table)
    )
    return _replace_nan_with_null(df.selectExpr(*columns) if columns else df)


def fingerprint_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Fingerprint the tables by file path, size and modification time, without opening any file."""
    paths = [table_path(data_dir, table) for table in tables]
    files_df = spark.read.option("recursiveFileLookup", True).load(paths, "binaryFile")
    return fingerprint(files_df.drop("content"))


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    return "{} rows, sum {}".format(
        *df.selectExpr("count(1)", "sum(xxhash64(*) + 0BD)").first()
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and `target` of every training applicant."""
    return read_table(spark, data_dir, "application_train", [APPLICANT_ID, TARGET])


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test applications and add `split`. `target` is null for test rows."""
    return union_splits(
        read_table(spark, data_dir, "application_train"),
        read_table(spark, data_dir, "application_test"),
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table as a file stream, using its declared schema.

    A large backlog is split into several micro-batches, so an interruption loses at most one
    batch of work.
    """
    max_batch_bytes = _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return _replace_nan_with_null(
        reader.parquet(table_path(data_dir, "{" + table + "}"))
    )


def validate_table_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise `DataError` if a declared column is missing from the table or has a different type.

    Undeclared columns are logged as a warning, since no job reads them.
    """
    stored_schema = spark.read.parquet(table_path(data_dir, table)).schema
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    mismatches = [
        f.simpleString()
        for f in SCHEMAS[table]
        if stored_types.get(f.name) != f.dataType
    ]
    if mismatches:
        raise DataError(f"{table} lacks the declared columns {', '.join(mismatches)}")
    if extra_columns := sorted(stored_types.keys() - set(SCHEMAS[table].names)):
        log.warning(
            "%s has undeclared columns, which are ignored: %s", table, extra_columns
        )


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    exprs = {
        name: f"nanvl({quoted(name)}, {dtype}(NULL))"
        for name, dtype in float_types.items()
    }
    return with_expressions(df, exprs) if exprs else df
