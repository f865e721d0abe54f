"""Stage zipped CSV archives as typed tables, quarantining corrupt archives and invalid records."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.names import literal
from riskloom.runtime import run_concurrently
from riskloom.sources.archives import (
    DAMAGED_ARCHIVE_REASON,
    QUARANTINE_COLUMNS,
    RECORD_KEY,
    explode_archive_fields,
    archive_name,
    parse_archive_records,
    read_archive_files,
)
from riskloom.sources.csv_files import infer_types
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.storage import exists, resolve_output_dir, save_table
from riskloom.sources.tables import read_table, table_path

INGEST_SCHEMAS = {
    table: schema for table, schema in SCHEMAS.items() if table != "csv_archives"
}
"""Default schemas of the tables that can be ingested from archives. Callers may pass their own."""

OUTCOME_COLUMN = "outcome"
"""The partition column of a staged table: `accepted` or `rejected`."""


def parse_table_archives(
    archives: DataFrame, table: str, schemas: Mapping[str, StructType] = INGEST_SCHEMAS
) -> DataFrame:
    """Parse one table's archives into typed records and add `OUTCOME_COLUMN`."""
    table_archives = archives.filter(f"file_name = {literal(archive_name(table))}")
    outcome_expr = f"if(reason IS NULL, 'accepted', 'rejected') AS {OUTCOME_COLUMN}"
    return parse_archive_records(table_archives, schemas[table]).selectExpr(
        "*", outcome_expr
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid records with their record key and table columns."""
    return records.filter(f"{OUTCOME_COLUMN} = 'accepted'").drop(
        "file_name", "reason", OUTCOME_COLUMN
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the location and rejection `reason` of each invalid record and corrupt archive."""
    return records.filter(f"{OUTCOME_COLUMN} = 'rejected'").selectExpr(
        *QUARANTINE_COLUMNS
    )


def list_tables_with_archives(
    archives: DataFrame, tables: Iterable[str] = INGEST_SCHEMAS
) -> list[str]:
    """Return the sorted names of the given tables that have at least one archive."""
    table_by_file_name = {archive_name(table): table for table in tables}
    file_names = (
        archives.filter(archives["file_name"].isin(*table_by_file_name))
        .select("file_name")
        .distinct()
    )
    return sorted(table_by_file_name[name] for (name,) in file_names.collect())


def stage_archives(
    archives: DataFrame,
    output_dir: str,
    schemas: Mapping[str, StructType] = INGEST_SCHEMAS,
    always: Sequence[str] = ("bureau",),
) -> dict[str, DataFrame]:
    """Overwrite `staged/<table>` and `quarantine`, and return the valid records by table.

    A table in `schemas` is staged if it has an archive, was previously staged, or is listed in
    `always`. Each archive is parsed once: valid and invalid records go to separate partitions of
    a single write.
    """
    spark = archives.sparkSession
    staging_dir = f"{output_dir}/staged"
    existing_tables = [
        table for table in schemas if exists(spark, f"{staging_dir}/{table}")
    ]
    tables = sorted(
        {
            *list_tables_with_archives(archives, schemas),
            *existing_tables,
            *schemas.keys() & always,
        }
    )

    def stage_table(table: str) -> DataFrame:
        records = parse_table_archives(archives, table, schemas)
        return save_table(
            records, f"{staging_dir}/{table}", partition_by=[OUTCOME_COLUMN]
        )

    staged = run_concurrently(spark, [partial(stage_table, table) for table in tables])
    _save_quarantine(archives, tables, staged, output_dir)
    return dict(zip(tables, map(accepted, staged)))


def import_zip_folder(
    spark: SparkSession,
    zip_dir: str,
    data_dir: str,
    schemas: Mapping[str, StructType] = INGEST_SCHEMAS,
) -> None:
    """Import a directory of `<table>.csv.zip` files into `data_dir` as source tables for the jobs."""
    archives = read_archive_files(spark, zip_dir)
    for table, records in stage_archives(
        archives, data_dir, schemas, always=()
    ).items():
        save_table(
            records.drop(*RECORD_KEY).hint("rebalance"), table_path(data_dir, table)
        )


def ingest_zipped_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the archives of all tables and return the valid `bureau` records."""
    archives = read_table(spark, data_dir, "csv_archives")
    return stage_archives(archives, resolve_output_dir(spark, output_dir))["bureau"]


def archive_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the quarantine table, to report corrupt archives and records to the supplier."""
    archives = read_table(spark, data_dir, "csv_archives")
    tables = list_tables_with_archives(archives)
    records = [parse_table_archives(archives, table) for table in tables]
    return _save_quarantine(
        archives, tables, records, resolve_output_dir(spark, output_dir)
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column from all records, without using the declared schemas."""
    fields = explode_archive_fields(read_table(spark, data_dir, "csv_archives"))
    return infer_types(fields, ["file_name", "column_name"], "text")


def _save_quarantine(
    archives: DataFrame,
    tables: Sequence[str],
    records: Sequence[DataFrame],
    output_dir: str,
) -> DataFrame:
    is_known_archive = archives["file_name"].isin(list(map(archive_name, tables)))
    unknown_archives = archives.filter(~is_known_archive).selectExpr(
        "archive_id",
        "0L AS record_no",
        "file_name",
        f"'{DAMAGED_ARCHIVE_REASON}' AS reason",
    )
    quarantine = reduce(DataFrame.unionByName, map(rejected, records), unknown_archives)
    return save_table(quarantine, f"{output_dir}/quarantine")
