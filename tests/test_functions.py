from math import inf, sqrt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions import arithmetic
from riskloom.functions.names import column_name, feature_name, literal
from riskloom.functions.statistics import indicator_statistics, statistic, statistics
from riskloom.operators.aggregates import roll_up, roll_up_segments
from tests.odd_rows import EDGE_CASE_LEVELS
from tests.support import collect_sorted_rows


def values(df, expression):
    return [row[0] for row in df.selectExpr(expression).collect()]


@settings(database=None, deadline=None)
@given(st.text() | st.text("aA^%+. 4"))
def test_column_names_are_reversible_and_distinct_ignoring_case(feature):
    assert feature_name(column_name(feature)) == feature
    if feature != feature.swapcase():
        assert column_name(feature).lower() != column_name(feature.swapcase()).lower()


def test_literals_round_trip_through_spark_sql(spark):
    inputs = [*EDGE_CASE_LEVELS, 0.1, -inf, 5e-324, np.float64(1.5), 3, True, None]
    assert list(spark.range(1).selectExpr(*map(literal, inputs)).first()) == inputs


def test_ratio_with_zero_denominator_is_signed_infinity_and_never_nan(table):
    pairs = [
        (6, 3),
        (1, 0),
        (-1, 0),
        (1, -0.0),
        (0, 0),
        (None, 2),
        (2, None),
        (inf, inf),
    ]
    df = table("a double, b double", pairs)
    assert values(df, arithmetic.ratio("a", "b")) == [2, inf, -inf, inf, *[None] * 4]
    assert values(df, arithmetic.ratio("a", "b", on_zero="null")) == [2, *[None] * 7]
    with pytest.raises(ValueError):
        arithmetic.ratio("a", "b", on_zero="zero")


def test_arithmetic_helpers(table):
    df = table("a double, b double", [(5, 1), (-3, -1), (None, 0)])
    assert values(df, arithmetic.positive_part("a")) == [5, 0, 0]
    assert values(df, arithmetic.smoothed_ratio("a", "b")) == [2.5, -inf, None]
    assert values(df, arithmetic.count_odds("2", ["b", "1"])) == [1, inf, 2]
    assert values(df, arithmetic.clamp("a", "-1", "1")) == [1, -1, None]
    assert values(df, arithmetic.weighted_average(["a", "b"], [3, 1])) == [
        4,
        -2.5,
        None,
    ]


def test_statistics_handle_nulls_infinities_and_constant_values(table):
    groups = {
        1: [None, None],
        2: [inf, -inf, 1],
        3: [inf, inf],
        4: [0.1] * 97,
        5: [2],
        None: [1],
    }
    df = table(
        "k int, x double", [(k, x) for k in groups for x in groups[k]]
    ).repartition(7)
    spec = {"x": ("size", "count", "nunique", "min", "sum", "var")}
    assert collect_sorted_rows(roll_up(df, "k", statistics(spec))) == [
        (1, 2, 0, 0, None, 0, None),
        (2, 3, 3, 3, -inf, None, None),
        (3, 2, 2, 1, inf, inf, None),
        (4, 97, 97, 1, 0.1, pytest.approx(9.7), 0),
        (5, 1, 1, 1, 2, 2, None),
    ]
    with pytest.raises(ValueError):
        statistic("mode", "x")


def test_empty_segment_is_null_and_all_null_segment_sums_to_zero(table):
    df = table("k int, status string, x double", [(1, "open", None)])
    segments = {"open": "status = 'open'", "shut": "status = 'shut'"}
    result = roll_up_segments(df, "k", {"x": ("sum", "mean", "size")}, segments)
    assert collect_sorted_rows(result) == [
        (1, "open", 0, None, 1),
        (1, "shut", None, None, None),
    ]


def test_indicator_statistics_match_direct_aggregation(table):
    df = table(
        "k int, x int", [(1, 1), (2, 0), (2, 1), (2, 1), (3, 0), (3, 0), (4, 1), (4, 1)]
    )
    stat_names = ("min", "max", "mean", "sum", "var")
    expected = collect_sorted_rows(roll_up(df, "k", statistics({"x": stat_names})))
    actual = collect_sorted_rows(
        roll_up(df, "k", indicator_statistics({"x": "x = 1"}, stat_names))
    )
    assert actual == [pytest.approx(row) for row in expected]
