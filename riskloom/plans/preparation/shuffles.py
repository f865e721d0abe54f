"""Deterministic subsets, folds, batches and swap noise for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import sampling
from riskloom.operators.sampling import NoiseSchedule
from riskloom.plans.features.applications import DOUBLE_COLUMNS
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, ROW_KEY, TARGET
from riskloom.sources.tables import read_applications, read_labels, read_table


def limit_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Return the `n` bureau credits with the lowest IDs, a deterministic subset for trial runs."""
    return sampling.limit_rows(read_table(spark, data_dir, "bureau"), n, [CREDIT_ID])


def stratified_folds(
    spark: SparkSession, data_dir: str, runs: int = 10, folds: int = 10
) -> DataFrame:
    """Assign each training applicant to a stratified fold for each cross-validation run."""
    labels = read_labels(spark, data_dir)
    return sampling.repeated_stratified_folds(
        labels, APPLICANT_ID, TARGET, folds, range(1, runs + 1)
    )


def shuffle_into_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: Sequence[int] = (0, 1, 2),
    batch_size: int = 128,
) -> DataFrame:
    """Assign training and test applicants to equal-sized batches, reshuffling for each epoch."""
    applicants = read_applications(spark, data_dir).selectExpr(*ROW_KEY)
    return sampling.shuffle_into_batches(applicants, ROW_KEY, batch_size, epochs)


def swap_noise(spark: SparkSession, data_dir: str, rate: float = 0.6) -> DataFrame:
    """Replace a fraction of the numeric application values with those of other applicants."""
    return sampling.swap_noise(
        read_applications(spark, data_dir), ROW_KEY, DOUBLE_COLUMNS, rate
    )


def scheduled_swap_noise(
    spark: SparkSession,
    data_dir: str,
    epochs: Sequence[int] = (0, 200, 250, 299),
    schedule: NoiseSchedule = NoiseSchedule(),
) -> DataFrame:
    """Apply swap noise for each of the given training epochs at its scheduled rate."""
    applications = read_applications(spark, data_dir)
    noisy_df = sampling.scheduled_swap_noise(
        applications, ROW_KEY, DOUBLE_COLUMNS, schedule, epochs
    )
    return noisy_df.drop("original")
