"""Check that history tables with few rows per applicant are shuffled before wide aggregations."""

import re

import pyarrow.parquet as pq
import pytest

from riskloom.operators.aggregates import repartition_small_groups, roll_up
from riskloom.operators.encoding import fit_levels
from riskloom.plans.features.credits import credit_features
from riskloom.plans.features.loans import prior_application_features
from riskloom.sources.schemas import SCHEMAS
from tests.support import get_query_plan, collect_sorted_rows


def make_history_df(spark, table_name):
    columns = [
        f"CAST(id % 20 AS {f.dataType.simpleString()}) AS {f.name}"
        for f in SCHEMAS[table_name]
    ]
    return spark.range(0, 60, 1, 3).selectExpr(*columns)


@pytest.mark.parametrize(
    ("features", "names"),
    [
        (credit_features, ["bureau", "bureau_balance"]),
        (prior_application_features, ["previous_application"]),
    ],
)
def test_wide_partial_aggregates_are_not_shuffled(spark, features, names):
    tables = [make_history_df(spark, name) for name in names]
    plan = get_query_plan(features(*tables, *map(fit_levels, tables)))
    operators = re.findall(
        r"(Aggregate|Exchange)(?:\(keys?=\[| hashpartitioning\()sk_id_curr", plan
    )
    assert operators == ["Aggregate", "Aggregate", "Exchange"]


def test_repartitioning_preserves_aggregation_results(spark):
    df = spark.range(0, 90, 1, 3).selectExpr("nullif(id % 30, 0) AS key", "id % 4 AS x")
    aggregations = {"n": "count(1)", "total": "sum(x)"}
    repartitioned_df = repartition_small_groups(df, "key")
    assert repartitioned_df is not df
    assert collect_sorted_rows(
        roll_up(repartitioned_df, "key", aggregations)
    ) == collect_sorted_rows(roll_up(df, "key", aggregations))


def test_skewed_keys_and_large_groups_keep_map_side_aggregation(spark):
    skewed_df = spark.range(200).selectExpr("greatest(id, 100) AS key")
    large_groups_df = spark.range(200).selectExpr("id % 5 AS key")
    for df in (skewed_df, large_groups_df, skewed_df.limit(0)):
        assert repartition_small_groups(df, "key", task_rows=100) is df
