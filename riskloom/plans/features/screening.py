"""Detect constant and duplicate features for the drop list."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.aggregates import aggregate
from riskloom.operators.arrays import constant_array
from riskloom.operators.columns import DropList
from riskloom.plans.features.matrix import assemble_features
from riskloom.sources.schemas import APPLICANT_ID, FEATURES
from riskloom.sources.storage import save_rows

_DROP_LIST_SCHEMA = "names array<string>, containing array<string>"


def find_redundant(matrix: DataFrame, feature_names: list[str]) -> DataFrame:
    """Find features that are `constant` or a `copy` of the earlier feature named in `same_as`.

    To avoid pairwise comparisons, one aggregation hashes each column's values and applicant ids
    into a 128-bit fingerprint. Columns with the same fingerprint are treated as duplicates.
    """
    exploded = matrix.selectExpr(
        APPLICANT_ID, f"posexplode_outer({FEATURES}) AS (position, value)"
    )
    agg_exprs = {
        "is_constant": "count(value) = 0 OR (count(value) = count(1) AND min(value) = max(value))",
        "print_1": f"bit_xor(xxhash64({APPLICANT_ID}, value))",
        "print_2": f"bit_xor(xxhash64(2, value, {APPLICANT_ID}))",
    }
    first_position_expr = "min(position) OVER (PARTITION BY print_1, print_2) AS first"
    return (
        aggregate(exploded, ["position"], agg_exprs)
        .selectExpr(
            "*", first_position_expr, f"{constant_array(feature_names)} AS names"
        )
        .filter("is_constant OR first < position")
        .selectExpr(
            "names[position] AS feature",
            "if(is_constant, 'constant', 'copy') AS reason",
            "if(is_constant, NULL, names[first]) AS same_as",
        )
    )


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drop list candidates: constant and duplicate features in the full feature matrix."""
    return find_redundant(*assemble_features(spark, data_dir, DropList()))


def save_drop_list(spark: SparkSession, drop_list: DropList, path: str) -> None:
    """Save a drop list as a table, which preserves names that contain line breaks."""
    save_rows(spark, [astuple(drop_list)], _DROP_LIST_SCHEMA, path)


def load_drop_list(spark: SparkSession, path: str) -> DropList:
    """Load a drop list written by `save_drop_list`."""
    return DropList(
        *map(tuple, spark.read.schema(_DROP_LIST_SCHEMA).parquet(path).first())
    )
