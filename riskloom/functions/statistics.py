"""Aggregate expressions for rolling up child rows to their parent entity.

Statistics ignore nulls and never return NaN. The builders return named expressions rather than
DataFrames, so any number of them can share one `groupBy` (see `operators.aggregates.roll_up`).
"""

from collections.abc import Iterable, Mapping, Sequence

from riskloom.functions.names import Expressions, quoted

AggregationSpec = Mapping[str, Sequence[str]]
"""Mapping of column name to the statistics to compute for it."""

_STATISTICS = {
    "count": "count({x})",
    "nunique": "count(DISTINCT {x})",
    "min": "min({x})",
    "max": "max({x})",
    "mean": "nanvl(avg({x}), NULL)",
    "sum": "nanvl(coalesce(sum({x}), 0D), NULL)",
    # Force 0 when all values are equal, as merging partial variances leaves floating-point noise.
    "var": "nanvl(var_samp({x}) * int(min({x}) < max({x})), NULL)",
}

# Equivalent statistics for a 0/1 indicator, where `ones` is the group's count of 1s.
_INDICATOR_STATISTICS = {
    "min": "int({ones} = count(1))",
    "max": "int({ones} > 0)",
    "mean": "{ones} / count(1)",
    "sum": "{ones}",
    "var": "try_divide({ones} / count(1) * (count(1) - {ones}), count(1) - 1)",
}


def count_where(condition: str) -> str:
    """Count the rows where `condition` is true."""
    return f"count_if({condition})"


def statistic(name: str, value: str, where: str | None = None) -> str:
    """Build an aggregate: size, count, nunique, min, max, mean, sum or var (sample variance).

    The sum of an all-null group is 0. If `where` is given, only matching rows are aggregated, and
    every statistic is null for a group with no matching rows.
    """
    if name == "size":
        return statistic("count", "1", where)
    if name not in _STATISTICS:
        raise ValueError(f"unknown statistic {name!r}")
    if where is None:
        return _STATISTICS[name].format(x=value)
    filtered_agg = statistic(name, f"if({where}, {value}, NULL)")
    if name in ("count", "nunique", "sum"):
        return f"if({count_where(where)} > 0, {filtered_agg}, NULL)"
    return filtered_agg


def statistics(spec: AggregationSpec, where: str | None = None) -> Expressions:
    """Build a `<column>_<statistic>` aggregate for each column and statistic in `spec`."""
    return {
        f"{column}_{name}": statistic(name, quoted(column), where)
        for column, names in spec.items()
        for name in names
    }


def segment_statistics(
    spec: AggregationSpec, segments: Mapping[str, str | None]
) -> Expressions:
    """Build `<segment>_<column>_<statistic>`. A segment is a filter, or None for all rows."""
    return {
        f"{segment}_{name}": expression
        for segment, where in segments.items()
        for name, expression in statistics(spec, where).items()
    }


def means(columns: Iterable[str]) -> Expressions:
    """Return the mean of each column, keyed by column name."""
    return {column: statistic("mean", quoted(column)) for column in columns}


def condition_shares(conditions: Mapping[str, str]) -> Expressions:
    """Return the fraction of all rows in the group matching each condition, keyed by its name."""
    return {
        name: _indicator_statistic("mean", condition)
        for name, condition in conditions.items()
    }


def counts(conditions: Mapping[str, str]) -> Expressions:
    """Return the number of rows matching each condition, keyed by its name."""
    return {name: count_where(condition) for name, condition in conditions.items()}


def indicator_statistics(
    conditions: Mapping[str, str], names: Sequence[str]
) -> Expressions:
    """Build `<condition>_<statistic>` for 0/1 indicators, using a single count per condition."""
    return {
        f"{indicator}_{name}": _indicator_statistic(name, condition)
        for indicator, condition in conditions.items()
        for name in names
    }


def _indicator_statistic(name: str, condition: str) -> str:
    return _INDICATOR_STATISTICS[name].format(ones=count_where(condition))
