"""Application-level features: ratios, external score statistics and median incomes."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType

from riskloom.functions import arithmetic
from riskloom.functions.arithmetic import finite_or_null, ratio, smoothed_ratio
from riskloom.functions.names import aliased, array_of
from riskloom.functions.row_statistics import (
    row_mean,
    row_product,
    row_std,
    row_variance,
)
from riskloom.operators import aggregates
from riskloom.operators.columns import (
    feature_columns,
    sentinel_to_null,
    with_expressions,
)
from riskloom.operators.joins import lookup_join
from riskloom.runtime import repartition_small_input
from riskloom.sources.schemas import (
    APPLICANT_ID,
    DAYS_PLACEHOLDER,
    ROW_KEY,
    SCHEMAS,
    SPLIT,
)
from riskloom.sources.tables import read_applications

TEXT_COLUMNS = feature_columns(SCHEMAS["application_train"], StringType)
DOUBLE_COLUMNS = feature_columns(SCHEMAS["application_train"], DoubleType)
INT_COLUMNS = feature_columns(SCHEMAS["application_train"], IntegerType)
EXT_SOURCE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

AFFORDABILITY_RATIOS = {
    "annuity_length": ratio("amt_credit", "amt_annuity"),
    "income_per_fam": ratio("amt_income_total", "cnt_fam_members"),
    "days_employed_perc": ratio("days_employed", "days_birth"),
    "annuity_income_perc": ratio("amt_annuity", "amt_income_total"),
}

DERIVED_RATIOS = {
    "new_credit_to_annuity_ratio": ratio("amt_credit", "amt_annuity"),
    "new_credit_to_goods_ratio": ratio("amt_credit", "amt_goods_price"),
    "new_credit_to_income_ratio": ratio("amt_credit", "amt_income_total"),
    "new_inc_per_chld": smoothed_ratio("amt_income_total", "cnt_children"),
    "new_annuity_to_income_ratio": smoothed_ratio("amt_annuity", "amt_income_total"),
    "new_car_to_birth_ratio": ratio("own_car_age", "days_birth"),
    "new_car_to_employ_ratio": ratio("own_car_age", "days_employed"),
    "new_phone_to_birth_ratio": ratio("days_last_phone_change", "days_birth"),
    "new_phone_to_birth_ratio_employer": ratio(
        "days_last_phone_change", "days_employed"
    ),
}

SCORE_STATISTICS = {
    "new_sources_prod": row_product(EXT_SOURCE_COLUMNS),
    "new_ext_sources_mean": row_mean(EXT_SOURCE_COLUMNS),
    "ext_source_var": row_variance(EXT_SOURCE_COLUMNS),
    "new_scores_std": row_std(EXT_SOURCE_COLUMNS),
}

# Input columns for the pairwise ratios. Order matters: the earlier column is the numerator.
RATIO_INPUTS = (
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
    "days_registration",
    "own_car_age",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "obs_30_cnt_social_circle",
    "def_30_cnt_social_circle",
)
PAIRWISE_RATIOS = arithmetic.pairwise_ratios(RATIO_INPUTS)

EMPLOYER_TYPE = (SPLIT, "organization_type")


def nullify_employment_placeholder(applications: DataFrame) -> DataFrame:
    """Replace the `days_employed` sentinel, used for applicants who aren't employed, with null."""
    return sentinel_to_null(applications, ["days_employed"], DAYS_PLACEHOLDER)


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test applications and replace the employment sentinel with null."""
    return nullify_employment_placeholder(read_applications(spark, data_dir))


def median_income_by_org_type(applications: DataFrame) -> DataFrame:
    """Compute the median income per `EMPLOYER_TYPE` as `new_inc_by_org`."""
    medians = aggregates.group_median(applications, EMPLOYER_TYPE, "amt_income_total")
    return medians.selectExpr(*EMPLOYER_TYPE, "median AS new_inc_by_org")


def mean_score_stddev_by_split(applications: DataFrame) -> DataFrame:
    """Compute the mean standard deviation of the external scores per split as `usual_spread`."""
    mean_expr = f"avg({finite_or_null('new_scores_std')})"
    score_stats = applications.selectExpr(SPLIT, *aliased(SCORE_STATISTICS))
    return aggregates.aggregate(score_stats, [SPLIT], {"usual_spread": mean_expr})


def add_score_statistics(applications: DataFrame, mean_stddevs: DataFrame) -> DataFrame:
    """Add `SCORE_STATISTICS`, imputing a null standard deviation with the mean for its split."""
    imputed = {
        "new_scores_std": f"coalesce({SCORE_STATISTICS['new_scores_std']}, usual_spread)"
    }
    joined = lookup_join(applications, mean_stddevs, [SPLIT])
    return with_expressions(joined, SCORE_STATISTICS | imputed).drop("usual_spread")


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four affordability ratios and the cleaned `days_employed` per applicant."""
    applications = clean_applications(spark, data_dir)
    return applications.selectExpr(
        *ROW_KEY, "days_employed", *aliased(AFFORDABILITY_RATIOS)
    )


def application_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `DERIVED_RATIOS` and the median income for each applicant's organization type."""
    applications = clean_applications(spark, data_dir)
    applications = lookup_join(
        applications, median_income_by_org_type(applications), EMPLOYER_TYPE
    )
    return applications.selectExpr(*ROW_KEY, *aliased(DERIVED_RATIOS), "new_inc_by_org")


def external_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product, mean, variance and stddev of each applicant's three external scores."""
    applications = read_applications(spark, data_dir)
    applications = add_score_statistics(
        applications, mean_score_stddev_by_split(applications)
    )
    return applications.selectExpr(*ROW_KEY, *SCORE_STATISTICS)


def pairwise_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise ratios of `RATIO_INPUTS`, with one row per applicant and feature."""
    index_pairs = combinations(range(len(RATIO_INPUTS)), 2)
    pairs = array_of(
        f"('{name}', {a}, {b})" for name, (a, b) in zip(PAIRWISE_RATIOS, index_pairs)
    )
    return (
        repartition_small_input(clean_applications(spark, data_dir), APPLICANT_ID)
        .selectExpr(*ROW_KEY, f"{array_of(RATIO_INPUTS)} AS inputs")
        .selectExpr("*", f"inline({pairs}) AS (feature, a, b)")
        .selectExpr(*ROW_KEY, "feature", f"{ratio('inputs[a]', 'inputs[b]')} AS value")
    )


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median income per split and organization type."""
    applications = read_applications(spark, data_dir)
    medians = aggregates.group_median(applications, EMPLOYER_TYPE, "amt_income_total")
    return medians.toDF(*EMPLOYER_TYPE, "n_incomes", "median_income")
