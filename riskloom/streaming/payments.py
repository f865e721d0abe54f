"""Streaming ingestion of payment archives and running payment totals per applicant."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.names import prefixed
from riskloom.functions.statistics import statistics
from riskloom.plans.features.payments import (
    PAYMENT_COUNT,
    PAYMENT_STATISTICS,
    aggregate_payment_statistics,
)
from riskloom.plans.ingestion.deliveries import (
    OUTCOME_COLUMN,
    accepted,
    parse_table_archives,
)
from riskloom.runtime import estimate_partitions_by_size
from riskloom.sources.layered_tables import LayeredTable
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.storage import resolve_output_dir
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.sinks import start_append_stream, start_upsert_stream

RUNNING_STATISTICS = {
    column: PAYMENT_STATISTICS[column]
    for column in ("dpd", "dbd", "payment_diff", "amt_payment")
}

_PAYMENTS_TABLE = "installments_payments"
_SPARE_STATE_PARTITIONS = 7


def start_archive_ingest(
    archives_df: DataFrame, table: str, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that parses one table's archives into a staging table.

    Malformed records and corrupt archives are written to the `outcome=rejected` partition.
    """
    return start_append_stream(
        parse_table_archives(archives_df, table), path, interval, (OUTCOME_COLUMN,)
    )


def start_payment_totals(
    payments_df: DataFrame,
    path: str,
    state_partitions: int,
    interval: str | None = None,
    retire_layers: bool = False,
) -> StreamingQuery:
    """Start a query that upserts `RUNNING_STATISTICS` for each applicant.

    Late payments are always counted, so there is no watermark. The state is one fixed-size row per
    applicant, and hot keys are partially aggregated before the shuffle. `state_partitions` can't
    change after the first run, so size it for the expected number of applicants.
    """
    table = replace(
        payment_totals(payments_df.sparkSession, path), retire_own_layers=retire_layers
    )
    totals_df = aggregate_payment_statistics(payments_df, RUNNING_STATISTICS)
    return start_upsert_stream(totals_df, table, interval, state_partitions)


def payment_totals(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table maintained by `start_payment_totals`."""
    return LayeredTable(spark, path, [APPLICANT_ID])


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new payment archives and return all valid records staged so far."""
    path = f"{resolve_output_dir(spark, output_dir)}/staged_payments"
    archives_df = stream_table(spark, data_dir, "csv_archives")
    start_archive_ingest(archives_df, _PAYMENTS_TABLE, path).awaitTermination()
    return accepted(
        spark.read.schema(
            parse_table_archives(archives_df, _PAYMENTS_TABLE).schema
        ).parquet(path)
    )


def stream_installment_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each applicant's delinquency and payment statistics with new payments and return them.

    The state store gets one partition per 128 MB of payments present on the first run, plus
    headroom.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/payment_totals"
    state_partitions = (
        estimate_partitions_by_size(read_table(spark, data_dir, _PAYMENTS_TABLE))
        + _SPARE_STATE_PARTITIONS
    )
    start_payment_totals(
        stream_table(spark, data_dir, _PAYMENTS_TABLE), path, state_partitions
    ).awaitTermination()
    columns = prefixed("instal_", statistics(RUNNING_STATISTICS))
    return (
        payment_totals(spark, path)
        .read()
        .selectExpr(APPLICANT_ID, *PAYMENT_COUNT, *columns)
    )
