"""Schema-driven features for any parent table, aggregated recursively from its child tables.

Numeric columns are used as features, and string columns are one-hot encoded. Every child feature
is aggregated to the parent, including features aggregated from the child's own children.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructType

from riskloom.functions.arithmetic import finite_or_null
from riskloom.functions.names import (
    Expressions,
    aliased,
    column_name,
    literal,
    prefixed,
    quoted,
)
from riskloom.functions.statistics import indicator_statistics, statistic
from riskloom.operators.aggregates import roll_up
from riskloom.operators.checks import require_unique_key
from riskloom.operators.columns import melt
from riskloom.operators.encoding import fit_vocabulary, level_conditions
from riskloom.operators.joins import left_join_features, require_distinct_names
from riskloom.runtime import run_concurrently
from riskloom.sources.storage import resolve_output_dir, save_table
from riskloom.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table in the data directory, with its column options and child aggregation blocks."""

    name: str
    key: str | None = None
    """The primary key column. Required only for the root table and tables with blocks."""
    blocks: Sequence["Block"] = ()
    schema: StructType | None = None
    """The read schema. Defaults to all stored columns."""
    ignored: Sequence[str] = ()
    """Column name patterns to exclude from the features. Supports * and ? wildcards."""
    placeholders: Mapping[str, float] = field(default_factory=dict)
    """Numeric columns mapped to the sentinel value to treat as null."""
    null_level: bool = False
    """Whether to add a `nan` level to each string column, matching null and the string "nan"."""


@dataclass(frozen=True)
class Block:
    """A child table, its foreign key (`link`) and the statistics to aggregate to the parent.

    Adds `<prefix><feature>_<statistic>` and `<prefix>count`, all null for parents with no children.
    """

    table: TableSpec
    link: str
    prefix: str
    statistics: Sequence[str] = ("mean",)
    """Any of mean, min, max, sum and var."""
    missing_flag: bool = True
    """Whether to add `<prefix>flag_missing`: 1 for a parent with no children, otherwise 0."""


_LINE_ITEMS = TableSpec(
    "lineitem", ignored=["*key"], placeholders={"l_discount": 0}, null_level=True
)
_ORDERS = TableSpec(
    "orders", "o_orderkey", [Block(_LINE_ITEMS, "l_orderkey", "li_")], ignored=["*key"]
)
CUSTOMERS = TableSpec(
    "customer",
    "c_custkey",
    [Block(_ORDERS, "o_custkey", "ord_", ("mean", "min", "max", "sum", "var"))],
    ignored=["c_name", "*key"],
)
"""The customer -> orders -> line items hierarchy."""


class _FeatureExpressions(NamedTuple):
    rows: DataFrame
    numbers: Expressions
    conditions: Expressions


def roll_up_hierarchy(
    spark: SparkSession, data_dir: str, parent: TableSpec
) -> DataFrame:
    """Return the parent key and a double column per feature, named by `functions.names.column_name`.

    Non-finite and sentinel values become null. Child rows are not deduplicated, and orphan rows
    only contribute category levels. A null or duplicate parent key raises an error.
    """
    df, numeric_exprs, conditions = _features(spark, data_dir, parent)
    feature_exprs = {
        name: f"double({expr})" for name, expr in (numeric_exprs | conditions).items()
    }
    return df.selectExpr(quoted(parent.key), *aliased(feature_exprs))


def schema_driven_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parent: TableSpec = CUSTOMERS,
) -> DataFrame:
    """Save the wide `roll_up_hierarchy` table and return it as one row per parent and feature."""
    path = f"{resolve_output_dir(spark, output_dir)}/{parent.name}_features"
    return melt(
        save_table(roll_up_hierarchy(spark, data_dir, parent), path), [parent.key]
    )


def _features(
    spark: SparkSession, data_dir: str, table: TableSpec, foreign_key: str | None = None
) -> _FeatureExpressions:
    """Join a table to its child aggregates and build expressions for the features of both."""
    reader = spark.read.schema(table.schema) if table.schema else spark.read
    df = reader.parquet(table_path(data_dir, table.name))
    numeric_columns, string_columns = (
        [
            column.name
            for column in df.schema
            if isinstance(column.dataType, data_type)
            and column.name not in (table.key, foreign_key)
            and not any(fnmatchcase(column.name, pattern) for pattern in table.ignored)
        ]
        for data_type in (NumericType, StringType)
    )
    unused_columns = [
        name for name in df.columns if name not in (*numeric_columns, *string_columns)
    ]
    log.info("columns of %s that give no feature: %s", table.name, unused_columns)

    vocabulary, _, *child_aggs = run_concurrently(
        spark,
        [
            lambda: fit_vocabulary(df, string_columns),
            lambda: table.key and require_unique_key(df, [table.key], table.name),
            *(
                partial(_roll_up_block, spark, data_dir, block, table.key)
                for block in table.blocks
            ),
        ],
    )
    numeric_exprs = [
        (column_name(name), _number(name, table.placeholders))
        for name in numeric_columns
    ]
    for block, child_agg in zip(table.blocks, child_aggs):
        numeric_exprs += [
            (name, quoted(name)) for name in child_agg.columns if name != table.key
        ]
        if block.missing_flag:
            flag_column, count_column = (
                column_name(block.prefix + name) for name in ("flag_missing", "count")
            )
            numeric_exprs.append((flag_column, f"int({quoted(count_column)} IS NULL)"))
    conditions = level_conditions(vocabulary, null_level=table.null_level)
    require_distinct_names([*(name for name, _ in numeric_exprs), *conditions])
    return _FeatureExpressions(
        left_join_features(df, child_aggs, table.key), dict(numeric_exprs), conditions
    )


def _roll_up_block(
    spark: SparkSession, data_dir: str, block: Block, parent_key: str
) -> DataFrame:
    df, numeric_exprs, conditions = _features(spark, data_dir, block.table, block.link)
    numeric_aggs = {
        f"{feature}_{stat}": statistic(stat, expr)
        for feature, expr in numeric_exprs.items()
        for stat in block.statistics
    }
    agg_exprs = (
        numeric_aggs
        | indicator_statistics(conditions, block.statistics)
        | {"count": "count(1)"}
    )
    prefix = block.prefix and column_name(block.prefix)
    aggregated = roll_up(df, block.link, prefixed(prefix, agg_exprs))
    return aggregated.withColumnRenamed(block.link, parent_key)


def _number(column: str, placeholders: Mapping[str, float]) -> str:
    expr = finite_or_null(f"double({quoted(column)})")
    return (
        f"nullif({expr}, {literal(placeholders[column])})"
        if column in placeholders
        else expr
    )
