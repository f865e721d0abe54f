"""Categorical encoding: one-hot encoding, value counts, target encoding and saved encoders."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import aliased, feature_name
from riskloom.operators import encoding, target_encoding
from riskloom.operators.columns import fill_constant, melt
from riskloom.operators.encoding import (
    fit_vocabulary,
    load_vocabulary,
    one_hot,
    save_vocabulary,
)
from riskloom.operators.imputation import filled, fit_means
from riskloom.operators.sampling import stratified_folds
from riskloom.operators.splits import IS_TRAIN
from riskloom.operators.target_encoding import (
    MIN_COUNT,
    apply_target_maps,
    fit_target_maps,
)
from riskloom.plans.features.applications import (
    DOUBLE_COLUMNS,
    TEXT_COLUMNS,
    nullify_employment_placeholder,
)
from riskloom.plans.features.credits import CREDIT_CATEGORY_PREFIXES
from riskloom.runtime import collect_bounded, run_concurrently, repartition_small_input
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, FOLD, ROW_KEY, TARGET
from riskloom.sources.storage import resolve_output_dir, save_rows, save_table
from riskloom.sources.tables import read_applications, read_table

log = logging.getLogger(__name__)

ONE_HOT_PREFIX = "flag_ohe_"
TARGET_ENCODED_COLUMNS = [
    target_encoding.TARGET_MEAN_PREFIX + column for column in TEXT_COLUMNS
]

_MEANS_SCHEMA = "position int, column_name string, mean double"


def add_target_encodings(
    applications: DataFrame,
    folds: int = 10,
    seed: int = 1,
    min_count: int = MIN_COUNT,
    test_fold: int | None = None,
) -> DataFrame:
    """Add `fold` and `TARGET_ENCODED_COLUMNS`, using out-of-fold means for training rows.

    Test rows use the means of the full training set, or are assigned to `test_fold` if it is set.
    """
    with_folds = stratified_folds(applications, APPLICANT_ID, TARGET, folds, seed)
    target_maps = fit_target_maps(
        with_folds.filter(IS_TRAIN), TEXT_COLUMNS, folds, min_count
    )
    if test_fold is not None:
        with_folds = fill_constant(with_folds, [FOLD], test_fold)
    return apply_target_maps(with_folds, target_maps, TEXT_COLUMNS)


def fit_encoders(train: DataFrame, path: str, min_count: int = MIN_COUNT) -> None:
    """Fit the vocabulary, imputation means and target maps on the training set and save them."""
    spark, train = train.sparkSession, nullify_employment_placeholder(train)

    def save_means() -> None:
        means = fit_means(train, DOUBLE_COLUMNS).items()
        save_rows(
            spark,
            [(i, *entry) for i, entry in enumerate(means)],
            _MEANS_SCHEMA,
            f"{path}/means",
        )

    target_maps = fit_target_maps(train, TEXT_COLUMNS, min_count=min_count)
    save_tasks = [
        lambda: save_vocabulary(
            spark, fit_vocabulary(train, TEXT_COLUMNS), f"{path}/vocabulary"
        ),
        lambda: save_table(target_maps, f"{path}/target_maps"),
        save_means,
    ]
    run_concurrently(spark, save_tasks)


def apply_encoders(applications: DataFrame, path: str) -> DataFrame:
    """Encode applications to the training feature schema using only the saved encoders."""
    spark = applications.sparkSession
    vocabulary = load_vocabulary(spark, f"{path}/vocabulary")
    saved_means = collect_bounded(
        spark.read.schema(_MEANS_SCHEMA).parquet(f"{path}/means"), "columns"
    )
    means = {row.column_name: row.mean for row in sorted(saved_means)}
    target_maps = spark.read.schema(target_encoding.TARGET_MAPS_SCHEMA).parquet(
        f"{path}/target_maps"
    )
    return apply_target_maps(
        nullify_employment_placeholder(applications), target_maps, list(vocabulary)
    ).selectExpr(
        APPLICANT_ID,
        *aliased(filled(means) | encoding.indicators(vocabulary, ONE_HOT_PREFIX)),
        *(target_encoding.TARGET_MEAN_PREFIX + column for column in vocabulary),
    )


def one_hot_shared(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode all string columns with one saved vocabulary so both splits share features."""
    categoricals = read_applications(spark, data_dir).selectExpr(
        *ROW_KEY, *TEXT_COLUMNS
    )
    vocabulary = fit_vocabulary(categoricals, TEXT_COLUMNS)
    save_vocabulary(
        spark, vocabulary, f"{resolve_output_dir(spark, output_dir)}/vocabulary"
    )
    encoded, _ = one_hot(
        repartition_small_input(categoricals, APPLICANT_ID), vocabulary, ONE_HOT_PREFIX
    )
    return melt(encoded, ROW_KEY)


def one_hot_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical `bureau` columns, including a level for nulls."""
    credits = read_table(
        spark, data_dir, "bureau", [CREDIT_ID, *CREDIT_CATEGORY_PREFIXES]
    )
    vocabulary = fit_vocabulary(credits, list(CREDIT_CATEGORY_PREFIXES))
    encoded, new_columns = one_hot(
        repartition_small_input(credits, CREDIT_ID), vocabulary, null_level=True
    )
    log.info("new features: %s", [feature_name(column) for column in new_columns])
    return melt(encoded, [CREDIT_ID])


def value_counts(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count each level in the training set and flag those frequent enough for target encoding."""
    train = read_table(spark, data_dir, "application_train")
    return encoding.value_counts(train, TEXT_COLUMNS, min_count)


def frequent_category_filter(
    spark: SparkSession,
    data_dir: str,
    column: str = "name_income_type",
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Keep training applications whose level is frequent enough to estimate a default rate."""
    train = read_table(spark, data_dir, "application_train")
    return encoding.keep_frequent_levels(train, column, min_count)


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each string column as its level's out-of-fold default rate to avoid target leakage."""
    encoded = add_target_encodings(read_applications(spark, data_dir))
    return encoded.selectExpr(*ROW_KEY, FOLD, *TARGET_ENCODED_COLUMNS)


def apply_saved_encoders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save encoders on the training split, then apply them to the test split."""
    path = f"{resolve_output_dir(spark, output_dir)}/encoders"
    fit_encoders(read_table(spark, data_dir, "application_train"), path)
    applicants = repartition_small_input(
        read_table(spark, data_dir, "application_test"), APPLICANT_ID
    )
    return melt(apply_encoders(applicants, path), [APPLICANT_ID])
