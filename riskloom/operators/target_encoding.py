"""Target encoding: map each categorical level to its mean label in the training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.names import array_of, feature_name, literal, quoted
from riskloom.operators.aggregates import aggregate
from riskloom.operators.arrays import constant_array
from riskloom.operators.columns import (
    unpivot_by_position,
    feature_name_at,
    with_expressions,
    with_feature_names,
)
from riskloom.operators.joins import skewed_join
from riskloom.sources.schemas import FOLD, TARGET
from riskloom.sources.storage import materialize

TARGET_MEAN_PREFIX = "target_mean_"
MIN_COUNT = 500
MAX_INLINE_LEVELS = 500

TARGET_MAPS_SCHEMA = (
    "column_name string, level string, n_rows bigint, means array<double>"
)


def fit_target_maps(
    train_df: DataFrame,
    columns: Sequence[str],
    n_folds: int = 0,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Compute the label `means` for each level with more than `min_count` training rows.

    With `n_folds`, `means[f]` is the out-of-fold mean for fold f. The last element is the mean over
    all rows. A single aggregation covers all columns and folds: each fold's sums are excluded from
    the level's totals.
    """
    folds_df = train_df if n_folds else with_expressions(train_df, {FOLD: "0"})
    long_df = unpivot_by_position(folds_df, [FOLD, TARGET], columns).withColumnRenamed(
        "value", "level"
    )
    fold_stats = aggregate(
        long_df.filter("level IS NOT NULL"),
        ["position", "level", FOLD],
        {"n": f"count({TARGET})", "total": f"sum({TARGET})"},
    )
    out_of_fold_means = [
        f"try_divide(sum(if({FOLD} = {fold}, 0, total)), sum(if({FOLD} = {fold}, 0, n)))"
        for fold in range(n_folds)
    ]
    means_expr = array_of([*out_of_fold_means, "try_divide(sum(total), sum(n))"])
    target_maps = aggregate(
        fold_stats, ["position", "level"], {"n_rows": "sum(n)", "means": means_expr}
    )
    return with_feature_names(target_maps.filter(f"n_rows > {min_count}"), columns)


def apply_target_maps(
    df: DataFrame,
    target_maps: DataFrame,
    columns: Sequence[str],
    max_inline_levels: int = MAX_INLINE_LEVELS,
) -> DataFrame:
    """Add `target_mean_<column>` columns, which are null for levels missing from `target_maps`.

    Rows with a `fold` get the out-of-fold mean; all others get the level's overall mean. Maps with
    up to `max_inline_levels` levels are inlined as literals in one projection; larger ones are joined.
    """
    mean_index = f"coalesce({FOLD} + 1, -1)" if FOLD in df.columns else "-1"
    rows = target_maps.limit(max_inline_levels + 1).collect()
    if len(rows) > max_inline_levels:
        return _join_target_maps(df, target_maps, columns, mean_index)

    def build_encoding(column: str) -> str:
        level_rows = [row for row in rows if row.column_name == feature_name(column)]
        map_entries = ", ".join(
            f"{literal(row.level)}, {constant_array(row.means)}" for row in level_rows
        )
        lookup_expr = (
            f"element_at(map({map_entries})[{quoted(column)}], {mean_index})"
            if level_rows
            else "NULL"
        )
        return f"double({lookup_expr})"

    return with_expressions(
        df, {TARGET_MEAN_PREFIX + column: build_encoding(column) for column in columns}
    )


def _join_target_maps(
    df: DataFrame, target_maps: DataFrame, columns: Sequence[str], mean_index: str
) -> DataFrame:
    """Look up all columns in a single join, once per distinct combination of levels and fold."""
    inputs_expr = (
        f"struct({mean_index} AS entry, {array_of(map(quoted, columns))} AS levels)"
    )
    keyed_df = df.selectExpr("*", f"sha2(to_json({inputs_expr}), 256) AS _combination")
    long_df = (
        materialize(
            keyed_df.selectExpr("_combination", f"{inputs_expr} AS inputs").distinct()
        )
        .select("_combination", "inputs.*")
        .selectExpr("_combination", "entry", "posexplode(levels) AS (position, level)")
        .selectExpr("*", f"{feature_name_at(columns, 'position')} AS column_name")
    )
    ordered_means = "array_sort(collect_list(struct(position, element_at(means, entry) AS mean))).mean"
    mapped_df = skewed_join(long_df, target_maps, ["column_name", "level"])
    means_df = aggregate(mapped_df, ["_combination"], {"_means": ordered_means})
    joined_df = skewed_join(keyed_df, means_df, ["_combination"])
    encoding_exprs = {
        TARGET_MEAN_PREFIX + column: f"_means[{i}]" for i, column in enumerate(columns)
    }
    return with_expressions(joined_df, encoding_exprs).drop("_combination", "_means")
