"""Streaming enrichment of new applications."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.names import aliased
from riskloom.operators.aggregates import roll_up
from riskloom.operators.joins import left_join_features
from riskloom.operators.target_encoding import (
    TARGET_MAPS_SCHEMA,
    TARGET_MEAN_PREFIX,
    apply_target_maps,
    fit_target_maps,
)
from riskloom.plans.features.applications import AFFORDABILITY_RATIOS, SCORE_STATISTICS
from riskloom.plans.features.credits import ANNUITY_BURDEN, ANNUITY_TOTAL
from riskloom.plans.features.payments import PAYMENT_COUNT
from riskloom.runtime import run_concurrently
from riskloom.sources.bucketed_tables import BUCKET_BYTES, BucketedTable
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.storage import (
    is_complete,
    mark_complete,
    resolve_output_dir,
    save_table,
)
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.sinks import start_batch_append_stream, read_batches

_ENCODED_COLUMN = "name_education_type"
_HISTORY_SCHEMA = "sk_id_curr bigint, bureau_sum_annuity double, instal_count bigint"
_ENRICHED_SCHEMA = (
    "sk_id_curr bigint, annuity_length double, bureau_sum_annuity double, "
    "sum_annuity_div_income double, new_ext_sources_mean double, instal_count bigint, "
    f"{TARGET_MEAN_PREFIX}{_ENCODED_COLUMN} double"
)


def save_lookups(
    spark: SparkSession, data_dir: str, path: str, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Pre-aggregate the static tables into lookup tables, so micro-batches don't rescan them."""
    read_source = partial(read_table, spark, data_dir)
    annuity_totals_df = roll_up(read_source("bureau"), APPLICANT_ID, ANNUITY_TOTAL)
    payment_counts_df = roll_up(
        read_source("installments_payments"), APPLICANT_ID, PAYMENT_COUNT
    )
    target_maps_df = fit_target_maps(
        read_source("application_train"), [_ENCODED_COLUMN]
    )
    history_df = annuity_totals_df.join(payment_counts_df, APPLICANT_ID, "full")
    write_tasks = [
        lambda: _get_history_table(spark, path).create(history_df, bucket_bytes),
        lambda: save_table(target_maps_df, f"{path}/target_maps"),
    ]
    run_concurrently(spark, write_tasks)
    mark_complete(spark, path)


def enrich(applications: DataFrame, lookups: str) -> DataFrame:
    """Return each application's ratios, credit history and target-encoded education type.

    Uses the lookup tables saved under `lookups`. Only the history buckets that contain these
    applicants are read.
    """
    spark = applications.sparkSession
    history_df = _get_history_table(spark, lookups).look_up(applications)
    target_maps_df = spark.read.schema(TARGET_MAPS_SCHEMA).parquet(
        f"{lookups}/target_maps"
    )
    encoded_df = apply_target_maps(applications, target_maps_df, [_ENCODED_COLUMN])
    features = {
        "annuity_length": AFFORDABILITY_RATIOS["annuity_length"],
        **ANNUITY_BURDEN,
        "new_ext_sources_mean": SCORE_STATISTICS["new_ext_sources_mean"],
    }
    return left_join_features(encoded_df, [history_df], APPLICANT_ID).selectExpr(
        APPLICANT_ID,
        *aliased(features),
        *PAYMENT_COUNT,
        TARGET_MEAN_PREFIX + _ENCODED_COLUMN,
    )


def start_enrichment(
    applications: DataFrame, lookups: str, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that enriches incoming applications and appends them to the table at `path`."""
    return start_batch_append_stream(
        applications, partial(enrich, lookups=lookups), path, interval
    )


def stream_applicant_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich new test applications and return all applications enriched so far."""
    output_dir = resolve_output_dir(spark, output_dir)
    lookups = f"{output_dir}/applicant_lookups"
    path = f"{output_dir}/enriched_applicants"
    if not is_complete(spark, lookups):
        save_lookups(spark, data_dir, lookups)
    applications = stream_table(spark, data_dir, "application_test")
    start_enrichment(applications, lookups, path).awaitTermination()
    return read_batches(spark, path, _ENRICHED_SCHEMA)


def _get_history_table(spark: SparkSession, lookups: str) -> BucketedTable:
    return BucketedTable(spark, f"{lookups}/history", _HISTORY_SCHEMA, APPLICANT_ID)
