"""Features from the lender's own history: prior applications, POS/cash and card snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from riskloom.functions.arithmetic import ratio
from riskloom.functions.names import Expressions, prefixed
from riskloom.functions.statistics import (
    indicator_statistics,
    means,
    segment_statistics,
    condition_shares,
    statistic,
    statistics,
)
from riskloom.operators.aggregates import (
    repartition_small_groups,
    roll_up,
    roll_up_segments,
)
from riskloom.operators.columns import (
    feature_columns,
    melt,
    sentinel_to_null,
    with_expressions,
)
from riskloom.operators.encoding import Vocabulary, fit_levels, level_conditions
from riskloom.operators.joins import require_distinct_names
from riskloom.plans.settings import LOAN_DATE_COLUMNS, BlockOptions
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, DAYS_PLACEHOLDER
from riskloom.sources.tables import read_table

# Aggregations computed over each applicant's prior applications.
PRIOR_APPLICATION_STATISTICS = {
    "amt_annuity": ("min", "max"),
    "amt_application": ("min", "max"),
    "amt_credit": ("min", "max"),
    "app_credit_perc": ("min", "max", "var"),
    "amt_down_payment": ("min", "max"),
    "amt_goods_price": ("min", "max"),
    "hour_appr_process_start": ("min", "max"),
    "rate_down_payment": ("min", "max"),
    "days_decision": ("min", "max"),
    "cnt_payment": ("sum",),
}
PRIOR_APPLICATION_SEGMENTS = {
    "prev": None,
    "apr": "name_contract_status <=> 'Approved'",
    "ref": "name_contract_status <=> 'Refused'",
}
APPLICATION_CREDIT_RATIO = {"app_credit_perc": ratio("amt_application", "amt_credit")}

CARD_STATISTICS = ("min", "max", "sum", "var")
POS_MISSING_FLAG = "pos_flag_missing"

_STATUS_COLUMN = "name_contract_status"


def history_mean_exprs(
    history: DataFrame, conditions: Expressions | None = None
) -> Expressions:
    """Build expressions for the row count (as `sk_id_prev`), numeric means and condition shares."""
    numeric_columns = feature_columns(history.schema, NumericType)
    require_distinct_names([LOAN_ID, *numeric_columns, *(conditions or {})])
    return {
        LOAN_ID: statistic("size", LOAN_ID),
        **means(numeric_columns),
        **condition_shares(conditions or {}),
    }


def prior_application_features(
    prior: DataFrame, levels: Vocabulary, options: BlockOptions = BlockOptions()
) -> DataFrame:
    """Compute means, shares and segment statistics of prior applications in one aggregation."""
    prior = sentinel_to_null(prior, options.placeholder_columns, DAYS_PLACEHOLDER)
    return roll_up(
        with_expressions(
            repartition_small_groups(prior, APPLICANT_ID), APPLICATION_CREDIT_RATIO
        ),
        APPLICANT_ID,
        _prior_application_mean_exprs(prior, levels),
        {"avg_prev_flag_missing": "0"},
        segment_statistics(PRIOR_APPLICATION_STATISTICS, PRIOR_APPLICATION_SEGMENTS),
    )


def build_pos_features(
    snapshots: DataFrame, levels: Vocabulary, options: BlockOptions = BlockOptions()
) -> DataFrame:
    """Compute means and status shares of POS/cash loan snapshots per applicant.

    Status shares use the unprefixed level name unless it could collide with another feature name.
    """
    reserved_names = history_mean_exprs(snapshots)
    status_prefix = f"{_STATUS_COLUMN}_"
    statuses = levels[_STATUS_COLUMN]
    ambiguous = [
        level
        for level in statuses
        if level in reserved_names or level.startswith(status_prefix)
    ]
    conditions = {
        **level_conditions(
            {_STATUS_COLUMN: [x for x in statuses if x not in ambiguous]},
            {_STATUS_COLUMN: ""},
        ),
        **level_conditions(levels | {_STATUS_COLUMN: ambiguous}),
    }
    agg_exprs = prefixed(options.pos_prefix, history_mean_exprs(snapshots, conditions))
    return roll_up(
        snapshots,
        APPLICANT_ID,
        agg_exprs,
        {POS_MISSING_FLAG: "0"} if options.pos_flag else {},
    )


def build_card_features(
    snapshots: DataFrame, levels: Vocabulary, options: BlockOptions = BlockOptions()
) -> DataFrame:
    """Compute means, shares and statistics of credit card snapshots in one aggregation."""
    return roll_up(
        snapshots,
        APPLICANT_ID,
        _card_mean_exprs(snapshots, levels),
        {"avg_cc_bal_flag_missing": "0"},
        _card_statistic_exprs(snapshots, levels, options.null_level),
    )


def prior_application_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and category shares of prior applications per applicant."""
    prior = read_table(spark, data_dir, "previous_application")
    prior = sentinel_to_null(prior, LOAN_DATE_COLUMNS, DAYS_PLACEHOLDER)
    return melt(
        roll_up(
            prior, APPLICANT_ID, _prior_application_mean_exprs(prior, fit_levels(prior))
        ),
        [APPLICANT_ID],
    )


def prior_application_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per applicant over all, approved and refused prior applications."""
    prior = read_table(spark, data_dir, "previous_application")
    prior = with_expressions(prior, APPLICATION_CREDIT_RATIO)
    return roll_up_segments(
        prior, APPLICANT_ID, PRIOR_APPLICATION_STATISTICS, PRIOR_APPLICATION_SEGMENTS
    )


def pos_balance_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and status shares of `pos_cash_balance` per applicant."""
    snapshots = read_table(spark, data_dir, "pos_cash_balance")
    return melt(build_pos_features(snapshots, fit_levels(snapshots)), [APPLICANT_ID])


def card_balance_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and status shares of `credit_card_balance` per applicant."""
    snapshots = read_table(spark, data_dir, "credit_card_balance")
    agg_exprs = _card_mean_exprs(snapshots, fit_levels(snapshots))
    return melt(roll_up(snapshots, APPLICANT_ID, agg_exprs), [APPLICANT_ID])


def card_balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `CARD_STATISTICS` of each numeric card column and status indicator per applicant."""
    snapshots = read_table(spark, data_dir, "credit_card_balance")
    agg_exprs = _card_statistic_exprs(snapshots, fit_levels(snapshots))
    return melt(roll_up(snapshots, APPLICANT_ID, agg_exprs), [APPLICANT_ID])


def _prior_application_mean_exprs(prior: DataFrame, levels: Vocabulary) -> Expressions:
    return prefixed("avg_prev_", history_mean_exprs(prior, level_conditions(levels)))


def _card_mean_exprs(snapshots: DataFrame, levels: Vocabulary) -> Expressions:
    conditions = level_conditions(levels, {_STATUS_COLUMN: "cc_bal_status__"})
    return prefixed("avg_cc_bal_", history_mean_exprs(snapshots, conditions))


def _card_statistic_exprs(
    snapshots: DataFrame, levels: Vocabulary, null_level: bool = True
) -> Expressions:
    numeric_columns = feature_columns(snapshots.schema, NumericType)
    agg_exprs = {
        **statistics(dict.fromkeys(numeric_columns, CARD_STATISTICS)),
        **indicator_statistics(
            level_conditions(levels, null_level=null_level), CARD_STATISTICS
        ),
        "count": statistic("size", LOAN_ID),
    }
    return prefixed("cc_", agg_exprs)
