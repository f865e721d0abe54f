"""Features from credits with other lenders (`bureau`) and their monthly balance reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from riskloom.functions.arithmetic import count_odds, ratio
from riskloom.functions.names import Expressions, aliased, literal, prefixed
from riskloom.functions.statistics import (
    count_where,
    counts,
    indicator_statistics,
    means,
    segment_statistics,
    condition_shares,
    statistic,
    statistics,
)
from riskloom.operators import aggregates
from riskloom.operators.aggregates import (
    repartition_small_groups,
    roll_up,
    roll_up_segments,
    with_roll_up,
)
from riskloom.operators.columns import feature_columns, melt
from riskloom.operators.encoding import Vocabulary, fit_vocabulary, level_conditions
from riskloom.operators.joins import left_join_features
from riskloom.runtime import run_concurrently
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, ROW_KEY
from riskloom.sources.tables import read_applications, read_table

# Categorical `bureau` columns, mapped to the name prefixes of their share features.
CREDIT_CATEGORY_PREFIXES = {
    "credit_active": "ca__",
    "credit_currency": "cu__",
    "credit_type": "ty__",
}

# Two-stage aggregation: monthly reports per credit, then credits per applicant.
BALANCE_STATISTICS = {"months_balance": ("min", "max", "size")}
CREDIT_STATISTICS = {
    "days_credit": ("min", "max", "mean", "var"),
    "credit_day_overdue": ("max", "mean"),
    "days_credit_enddate": ("min", "max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "cnt_credit_prolong": ("sum",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "days_credit_update": ("min", "max", "mean"),
    "amt_annuity": ("max", "mean"),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
CREDIT_SEGMENTS = {
    "buro": None,
    "act": "credit_active <=> 'Active'",
    "cls": "credit_active <=> 'Closed'",
}

# Terminal values of `credit_active`.
FINISHED_STATUSES = ("Bad debt", "Closed", "Sold")

ANNUITY_TOTAL = {"bureau_sum_annuity": statistic("sum", "amt_annuity")}
ANNUITY_BURDEN = {
    "bureau_sum_annuity": "coalesce(bureau_sum_annuity, 0D)",
    "sum_annuity_div_income": ratio(
        "coalesce(bureau_sum_annuity, 0D)", "amt_income_total"
    ),
}
"""Expressions evaluated on applications after joining the `ANNUITY_TOTAL` aggregate."""


def credit_features(
    credits: DataFrame,
    reports: DataFrame,
    categories: Vocabulary,
    statuses: Vocabulary,
    null_level: bool = True,
) -> DataFrame:
    """Build all bureau features per applicant, aggregating each table once.

    `avg_buro_avg_buro_bal_flag_missing` and `avg_buro_flag_missing` are 0 when history exists.
    """
    balance_means = _balance_mean_exprs(statuses)
    balance_shares = _category_share_exprs(statuses, null_level)
    enriched_credits = with_roll_up(
        credits,
        reports,
        CREDIT_ID,
        balance_means,
        balance_shares,
        statistics(BALANCE_STATISTICS),
    )
    missing_flags = {
        "avg_buro_flag_missing": "0",
        "avg_buro_avg_buro_bal_flag_missing": "int(count(months_balance_size) = 0)",
    }
    return roll_up(
        repartition_small_groups(enriched_credits, APPLICANT_ID, counted=credits),
        APPLICANT_ID,
        _credit_mean_exprs(credits, categories, balance_means),
        missing_flags,
        ANNUITY_TOTAL,
        _credit_status_exprs(categories["credit_active"]),
        segment_statistics(CREDIT_STATISTICS, CREDIT_SEGMENTS),
        _credit_share_exprs(categories, balance_shares, null_level),
    )


def aggregate_credit_statistics(credits: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute `CREDIT_STATISTICS`, with one row per applicant and segment."""
    enriched_credits = with_roll_up(
        credits, reports, CREDIT_ID, statistics(BALANCE_STATISTICS)
    )
    return roll_up_segments(
        enriched_credits, APPLICANT_ID, CREDIT_STATISTICS, CREDIT_SEGMENTS
    )


def balance_history_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reporting month, report count and status shares per bureau credit."""
    reports = read_table(spark, data_dir, "bureau_balance")
    agg_exprs = _balance_mean_exprs(fit_vocabulary(reports, ["status"]))
    return melt(roll_up(reports, CREDIT_ID, agg_exprs), [CREDIT_ID])


def external_credit_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average bureau credits per applicant, weighting them equally regardless of history length."""
    credits, reports = read_credits(spark, data_dir)
    categories, statuses = _fit_vocabularies(credits, reports)
    balance_means = _balance_mean_exprs(statuses)
    enriched_credits = with_roll_up(credits, reports, CREDIT_ID, balance_means)
    agg_exprs = _credit_mean_exprs(credits, categories, balance_means)
    return melt(roll_up(enriched_credits, APPLICANT_ID, agg_exprs), [APPLICANT_ID])


def external_credit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit category and monthly status shares per applicant, including null levels."""
    credits, reports = read_credits(spark, data_dir)
    categories, statuses = _fit_vocabularies(credits, reports)
    balance_shares = _category_share_exprs(statuses)
    enriched_credits = with_roll_up(credits, reports, CREDIT_ID, balance_shares)
    return melt(
        roll_up(
            enriched_credits,
            APPLICANT_ID,
            _credit_share_exprs(categories, balance_shares),
        ),
        [APPLICANT_ID],
    )


def external_credit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per applicant over all, active and closed bureau credits."""
    return aggregate_credit_statistics(*read_credits(spark, data_dir))


def credit_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's credits by status and compute the odds of active to finished ones."""
    credits = read_table(spark, data_dir, "bureau")
    agg_exprs = _credit_status_exprs(
        fit_vocabulary(credits, ["credit_active"])["credit_active"]
    )
    return melt(roll_up(credits, APPLICANT_ID, agg_exprs), [APPLICANT_ID])


def annuity_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's total bureau annuity and its ratio to income."""
    totals = roll_up(read_table(spark, data_dir, "bureau"), APPLICANT_ID, ANNUITY_TOTAL)
    applicants = left_join_features(
        read_applications(spark, data_dir), [totals], APPLICANT_ID
    )
    return applicants.selectExpr(*ROW_KEY, *aliased(ANNUITY_BURDEN))


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median amount per credit type using a mergeable quantile sketch."""
    credits = read_table(spark, data_dir, "bureau")
    medians = aggregates.approx_group_median(credits, ["credit_type"], "amt_credit_sum")
    return medians.toDF("credit_type", "n_amounts", "median_amount")


def read_credits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the bureau credits and their monthly balance reports."""
    return read_table(spark, data_dir, "bureau"), read_table(
        spark, data_dir, "bureau_balance"
    )


def _fit_vocabularies(credits: DataFrame, reports: DataFrame) -> list[Vocabulary]:
    fit_tasks = [
        partial(fit_vocabulary, credits, list(CREDIT_CATEGORY_PREFIXES)),
        partial(fit_vocabulary, reports, ["status"]),
    ]
    return run_concurrently(credits.sparkSession, fit_tasks)


def _balance_mean_exprs(statuses: Vocabulary) -> Expressions:
    agg_exprs = {
        **means(["months_balance"]),
        "buro_count": statistic("count", "months_balance"),
        **condition_shares(level_conditions(statuses, {"status": "buro_bal_status_"})),
    }
    return prefixed("avg_buro_bal_", agg_exprs)


def _credit_mean_exprs(
    credits: DataFrame, categories: Vocabulary, balance_means: Expressions
) -> Expressions:
    agg_exprs = {
        CREDIT_ID: statistic("size", CREDIT_ID),
        **means(feature_columns(credits.schema, NumericType)),
        **condition_shares(level_conditions(categories, CREDIT_CATEGORY_PREFIXES)),
        **means(balance_means),
    }
    return prefixed("avg_buro_", agg_exprs)


def _category_share_exprs(
    vocabulary: Vocabulary, null_level: bool = True
) -> Expressions:
    return indicator_statistics(
        level_conditions(vocabulary, null_level=null_level), ["mean"]
    )


def _credit_share_exprs(
    categories: Vocabulary, balance_shares: Expressions, null_level: bool = True
) -> Expressions:
    mean_balance_shares = statistics(dict.fromkeys(balance_shares, ["mean"]))
    return prefixed(
        "buro_", _category_share_exprs(categories, null_level) | mean_balance_shares
    )


def _credit_status_exprs(levels: list[str]) -> Expressions:
    active_count, *finished_counts = (
        count_where(f"credit_active <=> {literal(status)}")
        for status in ("Active", *FINISHED_STATUSES)
    )
    status_counts = prefixed(
        "count_", counts(level_conditions({"credit_active": levels}))
    )
    return status_counts | {
        "credit_active_frac_active": count_odds(active_count, finished_counts)
    }
