"""Features from instalment payments, the largest and most skewed history table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.arithmetic import difference, positive_part, ratio
from riskloom.functions.names import Expressions, aliased, prefixed
from riskloom.functions.statistics import AggregationSpec, statistic, statistics
from riskloom.operators.aggregates import roll_up
from riskloom.operators.columns import with_expressions
from riskloom.operators.encoding import Vocabulary, level_conditions
from riskloom.operators.joins import with_group_size
from riskloom.plans.features.loans import history_mean_exprs
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID
from riskloom.sources.tables import read_table

PAYMENT_BEHAVIOUR = {
    "payment_perc": ratio("amt_payment", "amt_instalment"),
    "payment_diff": difference("amt_instalment", "amt_payment"),
    "dpd": positive_part(difference("days_entry_payment", "days_instalment")),
    "dbd": positive_part(difference("days_instalment", "days_entry_payment")),
}
"""Per-payment expressions: fraction paid, shortfall, days past due and days before due."""

# Aggregations computed over each applicant's payments.
PAYMENT_STATISTICS = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "sum"),
    "dbd": ("max", "sum"),
    "payment_perc": ("max", "sum", "var"),
    "payment_diff": ("max", "sum", "var"),
    "amt_instalment": ("max", "sum"),
    "amt_payment": ("min", "max", "sum"),
    "days_entry_payment": ("max", "sum"),
}

PAYMENT_COUNT = {"instal_count": statistic("size", LOAN_ID)}


def aggregate_payment_statistics(
    payments: DataFrame, spec: AggregationSpec, *extra_exprs: Expressions
) -> DataFrame:
    """Add `PAYMENT_BEHAVIOUR`, then compute `spec` and the payment count per applicant."""
    agg_exprs = prefixed("instal_", statistics(spec))
    enriched_payments = with_expressions(payments, PAYMENT_BEHAVIOUR)
    return roll_up(
        enriched_payments, APPLICANT_ID, *extra_exprs, agg_exprs, PAYMENT_COUNT
    )


def build_payment_features(payments: DataFrame, levels: Vocabulary) -> DataFrame:
    """Compute payment means and statistics in one aggregation."""
    mean_exprs = prefixed(
        "avg_inst_", history_mean_exprs(payments, level_conditions(levels))
    )
    return aggregate_payment_statistics(
        payments, PAYMENT_STATISTICS, mean_exprs, {"avg_inst_flag_missing": "0"}
    )


def installment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment count and the mean of each numeric payment column per applicant."""
    payments = read_table(spark, data_dir, "installments_payments")
    return roll_up(
        payments, APPLICANT_ID, prefixed("avg_inst_", history_mean_exprs(payments))
    )


def installment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of payment timing and amounts per applicant."""
    payments = read_table(spark, data_dir, "installments_payments")
    return aggregate_payment_statistics(payments, PAYMENT_STATISTICS)


def payment_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its `PAYMENT_BEHAVIOUR` columns and the applicant's payment count."""
    payments = read_table(spark, data_dir, "installments_payments")
    return with_group_size(payments, APPLICANT_ID, "applicant_rows").selectExpr(
        LOAN_ID,
        APPLICANT_ID,
        "days_instalment",
        *aliased(PAYMENT_BEHAVIOUR),
        "applicant_rows"
    )
