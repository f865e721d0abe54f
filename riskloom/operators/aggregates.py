"""Per-key aggregations, column summaries and grouped medians."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.arithmetic import clamp
from riskloom.functions.names import (
    Expressions,
    aliased,
    array_of,
    feature_name,
    literal,
    quoted,
)
from riskloom.functions.statistics import (
    AggregationSpec,
    segment_statistics,
    statistics,
)
from riskloom.operators.columns import stack_expr
from riskloom.operators.joins import (
    materialize_adaptively,
    left_join_features,
    lookup_join,
    require_distinct_names,
)

# The quantile sketch's rank error is at most 1 / accuracy of the group size.
SKETCH_ACCURACY = 10_000
MAX_COLLECTED_VALUES = 1_000_000
# Roughly the number of narrow rows that a task reads from one input split.
ROWS_PER_TASK = 2_000_000
_SMALL_GROUP_ROWS = 16


def aggregate(
    df: DataFrame, group_cols: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by `group_cols` and compute named aggregate expressions."""
    return df.groupBy(*group_cols).agg(*map(expr, aliased(expressions)))


def roll_up(df: DataFrame, key: str, *agg_maps: Mapping[str, str]) -> DataFrame:
    """Compute all aggregates in `agg_maps` in a single pass, returning one row per non-null key.

    With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    require_distinct_names([key, *(name for agg_map in agg_maps for name in agg_map)])
    agg_exprs = {
        name: expression for agg_map in agg_maps for name, expression in agg_map.items()
    }
    return aggregate(df.filter(f"{quoted(key)} IS NOT NULL"), [key], agg_exprs)


def repartition_small_groups(
    df: DataFrame,
    key: str,
    counted: DataFrame | None = None,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by `key` before a `roll_up` whose output rows are much wider than its input rows.

    When each key has a few rows spread across partitions, partial aggregation has nothing to
    combine, and would spill and shuffle a wide partial result for nearly every row. `df` is returned
    unchanged if groups are large on average, or if any key has more than `task_rows` rows. Pass
    `counted` to measure group sizes on a cheaper DataFrame with the same keys.
    """
    group_sizes = roll_up(
        df if counted is None else counted, key, {"_rows": "count(1)"}
    )
    has_small_groups = (
        f"avg(_rows) <= {_SMALL_GROUP_ROWS} AND max(_rows) <= {task_rows}"
    )
    return (
        df.repartition(key)
        if group_sizes.selectExpr(has_small_groups).first()[0]
        else df
    )


def with_roll_up(
    parent_df: DataFrame, child_df: DataFrame, key: str, *agg_maps: Mapping[str, str]
) -> DataFrame:
    """Aggregate `child_df` by `key` and left join the result to `parent_df`.

    This is the inner step of a two-level aggregation.
    """
    return left_join_features(parent_df, [roll_up(child_df, key, *agg_maps)], key)


def roll_up_segments(
    df: DataFrame, key: str, spec: AggregationSpec, segments: Mapping[str, str | None]
) -> DataFrame:
    """Return one row per key and `segment`, including empty segments, with statistics as doubles."""
    segment_exprs = {
        segment: {
            name: f"double({quoted(f'{segment}_{name}')})" for name in statistics(spec)
        }
        for segment in segments
    }
    wide_df = roll_up(df, key, segment_statistics(spec, segments))
    return wide_df.selectExpr(quoted(key), stack_expr("segment", segment_exprs))


def summarize_columns(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], Expressions]
) -> DataFrame:
    """Return one row per `column_name` with the aggregates from `build_aggs`, in a single pass."""
    column_aggs = {
        feature_name(column): build_aggs(quoted(column)) for column in columns
    }
    if not column_aggs:
        return df.selectExpr(
            stack_expr("column_name", {"": build_aggs("double(NULL)")})
        ).limit(0)
    return df.selectExpr(stack_expr("column_name", column_aggs))


def approx_group_median(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Return the non-null count `n` and approximate `median` for each group with non-null keys."""
    quoted_col = quoted(column)
    median_expr = f"approx_percentile({quoted_col}, 0.5, {SKETCH_ACCURACY})"
    return aggregate(
        df.dropna(subset=list(group_cols)),
        group_cols,
        {"n": f"count({quoted_col})", "median": median_expr},
    )


def group_median(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return the non-null count `n` and exact `median` for each group with non-null keys.

    Spark's built-in `median` collects every distinct value of a group in one task. To limit that, a
    quantile sketch first finds bounds around each group's median and values are clamped to those
    bounds, which preserves the median. The bounds are narrowed until they contain at most
    `max_collected_values` values, and the final pass verifies that they contain the median.
    """
    values_df = df.selectExpr(
        *group_cols, f"double({quoted(column)}) AS _value"
    ).dropna(subset=list(group_cols))
    margin = 3 / SKETCH_ACCURACY
    quantiles = array_of([literal(0.5 - margin), literal(0.5 + margin)])
    bounds_expr = f"approx_percentile(_value, {quantiles}, {SKETCH_ACCURACY})"
    initial_aggs = {
        "_low": f"{bounds_expr}[0]",
        "_high": f"{bounds_expr}[1]",
        "_inside": f"count(_value) * {literal(3 * margin)}",
    }
    bounds_df = materialize_adaptively(aggregate(values_df, group_cols, initial_aggs))
    while not bounds_df.filter(f"_inside > {max_collected_values}").isEmpty():
        bounds_df = materialize_adaptively(
            _narrow_median_bounds(
                lookup_join(values_df, bounds_df, group_cols), group_cols
            )
        )
    max_tail_count = "greatest(count_if(_value < _low), count_if(_value > _high))"
    median_expr = f"""CASE WHEN 2 * {max_tail_count} < greatest(count(_value), 1)
        THEN median({clamp("_value", "_low", "_high")})
        ELSE raise_error('the sketch missed the middle of a group') END"""
    final_aggs = {"n": "count(_value)", "median": median_expr}
    return aggregate(
        lookup_join(values_df, bounds_df, group_cols), group_cols, final_aggs
    )


def _narrow_median_bounds(
    bounded_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Split each group's bounds into 1,000 quantile bins and keep the few around the median."""
    value_in_bounds = "if(_value > _low AND _value < _high, _value, NULL)"
    num_bins = 1000
    quantiles = array_of(literal(i / num_bins) for i in range(num_bins + 1))
    agg_exprs = {
        "_steps": f"approx_percentile({value_in_bounds}, {quantiles}, {SKETCH_ACCURACY})",
        "_middle": "count(_value) / 2 - count_if(_value <= _low)",
        "_inside": f"count({value_in_bounds})",
    }

    def build_bound_expr(direction: int) -> str:
        quantile = f"try_divide(_middle + {2 * direction}, _inside)"
        return (
            f"get(_steps, try_cast({num_bins} * {quantile} + {2 * direction} AS int))"
        )

    return aggregate(bounded_df, [*group_cols, "_low", "_high"], agg_exprs).selectExpr(
        *group_cols,
        f"coalesce(if(_middle >= 2, {build_bound_expr(-1)}, NULL), _low) AS _low",
        f"coalesce({build_bound_expr(+1)}, _high) AS _high",
        "_inside / 100 AS _inside",
    )
