from math import inf

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from riskloom.errors import DataError
from riskloom.plans.features.hierarchies import Block, TableSpec, schema_driven_features
from tests.support import to_pandas


def reference_table_features(
    df: pd.DataFrame, null_level: bool = False
) -> pd.DataFrame:
    df = df[[name for name in df if not name.endswith("key") and name != "c_name"]]
    features = df.select_dtypes("number").astype(float)
    for name, values in df.select_dtypes(object).items():
        for level in {*values.dropna(), *["nan"] * null_level}:
            features[f"{name}_{level}"] = 1.0 * (
                values.fillna("nan" if null_level else "") == level
            )
    return features


def reference_child_aggregates(
    children: pd.DataFrame,
    foreign_keys,
    parent_keys,
    prefix: str,
    statistics: list[str],
) -> pd.DataFrame:
    groups = children.groupby(foreign_keys)
    aggregates = groups.agg(statistics)
    aggregates.columns = [
        f"{feature}_{statistic}" for feature, statistic in aggregates.columns
    ]
    aggregates = (
        aggregates.assign(count=groups.size())
        .reindex(parent_keys)
        .reset_index(drop=True)
    )
    return aggregates.assign(flag_missing=1.0 * aggregates["count"].isna()).add_prefix(
        prefix
    )


def test_customer_features_match_pandas_reference(spark, data_root):
    tpch_dir = data_root / "sf0.001"
    customers, orders, items = (
        pd.read_parquet(tpch_dir / f"{name}.parquet")
        for name in ("customer", "orders", "lineitem")
    )
    item_features = reference_table_features(
        items.assign(l_discount=items.l_discount.replace(0, np.nan)), True
    )
    order_features = reference_table_features(orders).join(
        reference_child_aggregates(
            item_features, items.l_orderkey, orders.o_orderkey, "li_", ["mean"]
        )
    )
    statistics = ["mean", "min", "max", "sum", "var"]
    expected = reference_table_features(customers).join(
        reference_child_aggregates(
            order_features, orders.o_custkey, customers.c_custkey, "ord_", statistics
        )
    )
    long_df = to_pandas(schema_driven_features(spark, str(tpch_dir)))
    actual = long_df.pivot(index="c_custkey", columns="feature", values="value")
    assert sorted(actual.columns) == sorted(expected.columns) and len(actual) == len(
        customers
    )
    aligned = actual.loc[customers.c_custkey, expected.columns]
    np.testing.assert_allclose(aligned, expected, atol=1e-9)


def test_supports_custom_schemas_and_options(spark, table, tmp_path, caplog):
    parents = [(1, "A", True), (2, "a", None), (3, None, None)]
    table("id int, `my.kind` string, seen boolean", parents).write.parquet(
        f"{tmp_path}/p.parquet"
    )
    children = [(1, 2.0, "x", 0)] * 2 + [
        (2, inf, None, 0),
        (2, -9.0, "x", 0),
        (7, 1.0, "y", 0),
    ]
    table("of int, V double, t string, extra int", children).write.parquet(
        f"{tmp_path}/c.parquet"
    )
    schema = StructType.fromDDL("of int, V double, t string")
    child = TableSpec("c", schema=schema, placeholders={"V": -9})
    parent = TableSpec(
        "p", "id", [Block(child, "of", "C ", ["sum"], missing_flag=False)]
    )
    with caplog.at_level("INFO", "riskloom"):
        rows = (
            schema_driven_features(spark, str(tmp_path), parent=parent)
            .orderBy("id")
            .collect()
        )
    assert {
        row.feature: [x.value for x in rows if x.feature == row.feature] for row in rows
    } == {
        "my.kind_A": [1, 0, 0],
        "my.kind_a": [0, 1, 0],
        "C V_sum": [4, 0, None],
        "C t_x_sum": [2, 1, None],
        "C t_y_sum": [0, 0, None],
        "C count": [2, 2, None],
    }
    assert "['id', 'seen']" in caplog.text
    with pytest.raises(DataError, match="repeated key"):
        schema_driven_features(spark, str(tmp_path), parent=TableSpec("c", "of"))
