"""Model evaluation: ROC AUC, log loss, score histograms and early stopping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.arithmetic import quantize_score
from riskloom.functions.names import literal
from riskloom.operators.aggregates import aggregate
from riskloom.runtime import collect_bounded, create_small_dataframe

AUC_TOLERANCE = 0.001
AUC_BINS = 4096
LOG_LOSS_EPSILON = 1e-7


def roc_auc(
    df: DataFrame, label: str, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `auc` per group, counting ties as half.

    `label` and `score` are SQL expressions; rows where either is null are ignored. `auc` is null
    unless both classes are present.

    Rows are first aggregated by distinct score, which collapses ties. The scores are then
    range-partitioned evenly, and concordant pairs are counted within and across partitions, so no
    task sorts an entire group.
    """
    ranges = _aggregate_by_score(df, label, score, group_by).repartitionByRange(
        *group_by, "_score"
    )
    ranges = ranges.selectExpr("*", "spark_partition_id() AS _range")
    range_totals = _merge_ordered_ranges(ranges, [*group_by, "_range"], "_score")
    return auc_from_ranges(range_totals, group_by, "_range").drop("from_ties")


def auc_from_ranges(
    ranges: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Combine disjoint score ranges into class counts and `auc` per group.

    Each range has `_positive` and `_negative` row counts, a concordant pair count `_pairs`, and
    `_tied`, the part of `_pairs` due to ties. `from_ties` is the contribution of ties to the AUC.
    """
    total_pairs = "double(_positive) * _negative"
    return _merge_ordered_ranges(ranges, group_by, order_by).selectExpr(
        *group_by,
        "coalesce(_positive, 0) AS n_positive",
        "coalesce(_negative, 0) AS n_negative",
        f"try_divide(_pairs, {total_pairs}) AS auc",
        f"coalesce(try_divide(_tied, {total_pairs}), 0D) AS from_ties",
    )


def approx_roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    group_by: Sequence[str],
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Approximate `roc_auc` to within `tolerance` using a fixed-size histogram per group.

    The bins assume scores are probabilities. Only pairs in the same bin can be misranked, which
    bounds each group's error; groups whose bound exceeds the tolerance fall back to the exact AUC.
    """
    bin_expr = f"floor(least(greatest({score}, 0D), 1D) * {AUC_BINS})"
    bin_counts = _aggregate_by_score(
        df, f"if(({score}) IS NULL, NULL, {label})", bin_expr, group_by
    )
    auc_df = auc_from_ranges(bin_counts, group_by, "_score")
    rows = collect_bounded(auc_df, "groups to rate")
    ddl = auc_df.schema.toDDL()
    over_tolerance = [row for row in rows if row.from_ties > tolerance]
    within_tolerance = [row for row in rows if row.from_ties <= tolerance]
    estimates = create_small_dataframe(df.sparkSession, within_tolerance, ddl).drop(
        "from_ties"
    )
    if not over_tolerance:
        return estimates
    fallback_groups = broadcast(
        create_small_dataframe(df.sparkSession, over_tolerance, ddl)
    )
    join_condition = [
        df[column].eqNullSafe(fallback_groups[column]) for column in group_by
    ]
    return estimates.unionByName(
        roc_auc(
            df.join(fallback_groups, join_condition, "left_semi"),
            label,
            score,
            group_by,
        )
    )


def log_loss(label: str, probability: str) -> str:
    """Build an aggregate expression for the mean log loss, ignoring rows with a null input."""
    likelihood = (
        f"CASE {label} WHEN 1 THEN {probability} WHEN 0 THEN 1 - {probability} END"
    )
    return f"avg(-ln({likelihood} + {literal(LOG_LOSS_EPSILON)}))"


def histogram_bin(score: str, bins: int, low: float, high: float) -> str:
    """Build an expression for a score's zero-based bin index, compared at 12 decimal places.

    The last bin includes `high`. Out-of-range scores go to an overflow bin with index `bins`.
    """
    start = round(low * 1e12)
    length = round((high - low) * 1e12)
    offset = f"({quantize_score(score)} - {start}D)"
    bin_index = f"least(int(bigint({offset}) * {bins} DIV {length}L), {bins - 1})"
    return f"if({offset} BETWEEN 0 AND {length}D, {bin_index}, {bins})"


def score_histogram(
    df: DataFrame,
    score: str,
    group_by: str,
    groups: Sequence[str],
    bins: int,
    low: float,
    high: float,
) -> DataFrame:
    """Compute `n_rows` and `density` per `bin` for each of the `groups`, including empty bins."""
    binned_df = df.filter(f"({score}) IS NOT NULL").selectExpr(
        group_by, f"{histogram_bin(score, bins, low, high)} AS bin"
    )
    all_bins = [(group, bin_index) for group in groups for bin_index in range(bins)]
    counts_df = create_small_dataframe(
        df.sparkSession, all_bins, f"{group_by} string, bin int"
    ).join(
        aggregate(binned_df, [group_by, "bin"], {"_rows": "count(1)"}),
        [group_by, "bin"],
        "left",
    )
    area = f"{literal((high - low) / bins)} * sum(_rows) OVER (PARTITION BY {group_by})"
    return counts_df.selectExpr(
        group_by,
        "bin",
        "coalesce(_rows, 0) AS n_rows",
        f"coalesce(_rows, 0) / ({area}) AS density",
    )


def early_stopping(
    epoch_metrics: DataFrame, group_by: Sequence[str], patience: int
) -> DataFrame:
    """Truncate a table of `auc` per `epoch` where training would stop, and flag `is_best`.

    Only a strictly greater AUC counts as an improvement, and null ranks lowest. Training stops
    after `patience` epochs without improvement.
    """
    if patience < 1:
        raise ValueError("patience must be at least 1")
    partition_clause = f"PARTITION BY {', '.join(group_by)}"
    running_window = f"{partition_clause} ORDER BY epoch"
    best_epoch = f"max_by(epoch, struct(coalesce(auc, -1), -epoch)) OVER ({running_window}) AS _best"
    stop_epoch = f"min(if(epoch - _best >= {patience}, epoch, NULL)) OVER ({partition_clause}) AS _stop"
    return (
        epoch_metrics.selectExpr("*", best_epoch)
        .selectExpr("*", stop_epoch)
        .filter("_stop IS NULL OR epoch <= _stop")
        .selectExpr(
            *epoch_metrics.columns,
            f"epoch = max(_best) OVER ({partition_clause}) AS is_best",
        )
    )


def _aggregate_by_score(
    df: DataFrame, label: str, score: str, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate each distinct score into its own range, in which all pairs are tied."""
    scores_df = df.selectExpr(*group_by, f"{label} AS _label", f"{score} AS _score")
    classes = {"_positive": 1, "_negative": 0}
    count_exprs = {
        name: f"count_if(_score IS NOT NULL AND _label = {y})"
        for name, y in classes.items()
    }
    tie_exprs = (
        f"0.5D * _positive * _negative AS {name}" for name in ("_pairs", "_tied")
    )
    return aggregate(scores_df, [*group_by, "_score"], count_exprs).selectExpr(
        "*", *tie_exprs
    )


def _merge_ordered_ranges(
    ranges: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Sum the ranges in each group. A range's positives outrank the negatives of earlier ranges."""
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    prior_negatives = f"sum(_negative) OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - _negative"
    agg_exprs = {name: f"sum({name})" for name in ("_positive", "_negative", "_tied")}
    agg_exprs["_pairs"] = "sum(_pairs + double(_positive) * _earlier)"
    return aggregate(
        ranges.selectExpr("*", f"{prior_negatives} AS _earlier"), group_by, agg_exprs
    )
