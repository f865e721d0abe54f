"""Data quality checks for unique keys, referential integrity and nulls."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.errors import DataError
from riskloom.functions.names import literal, quoted
from riskloom.operators.aggregates import aggregate, summarize_columns
from riskloom.operators.columns import feature_columns
from riskloom.runtime import collect_bounded


class ForeignKey(NamedTuple):
    """A child table that references a parent table through a shared key column."""

    children: DataFrame
    parents: DataFrame
    key: str


def require_unique_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise `DataError` if any key value is null or duplicated."""
    is_invalid = " OR ".join(
        ["count > 1", *(f"{quoted(column)} IS NULL" for column in key)]
    )
    invalid_row = df.groupBy(*key).count().filter(is_invalid).first()
    if invalid_row is not None:
        raise DataError(
            f"{table_name} has a null or repeated key: {invalid_row.asDict()}"
        )


def require_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise `DataError` if any of the columns contains a null."""
    if not df.filter(
        " OR ".join(f"{quoted(column)} IS NULL" for column in columns)
    ).isEmpty():
        raise DataError(f"{table_name} has a null in {' or '.join(columns)}")


def fail_where(
    df: DataFrame, condition: str, error_message: str, key: Sequence[str]
) -> DataFrame:
    """Fail the job on any row matching `condition`. The check is lazy and needs no extra pass."""
    message_expr = (
        f"concat({literal(error_message + ': ')}, to_json(struct({', '.join(key)})))"
    )
    return df.filter(
        f"CASE WHEN {condition} THEN raise_error({message_expr}) ELSE true END"
    )


def check_flag_completeness(df: DataFrame, strict: bool = False) -> DataFrame:
    """Count the nulls in each column with `flag` in its name. If `strict`, raise on any null."""
    flag_columns = feature_columns(df.schema, containing="flag")
    null_counts = summarize_columns(
        df, flag_columns, lambda flag: {"n_missing": f"count(1) - count({flag})"}
    )
    report = null_counts.selectExpr("*", "n_missing = 0 AS passed")
    if strict:
        failures = collect_bounded(report.filter("NOT passed"), "flag columns")
        if failures:
            raise DataError(
                f"flags have nulls: {', '.join(row.column_name for row in failures)}"
            )
    return report


def audit_foreign_keys(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Report orphan rows, childless parents, duplicate rows and key skew per `table_name`."""
    key_dfs, distinct_counts = [], []
    for name, (children, parents, key) in foreign_keys.items():
        table_expr = f"{literal(name)} AS table_name"
        key_dfs.append(
            children.selectExpr(table_expr, f"{key} AS key", "true AS is_child")
        )
        key_dfs.append(
            parents.selectExpr(table_expr, f"{key} AS key", "false AS is_child")
        )
        distinct_counts.append(
            children.distinct().selectExpr(table_expr, "count(1) AS n_distinct")
        )
    key_stats = aggregate(
        reduce(DataFrame.union, key_dfs),
        ["table_name", "key"],
        {"n": "count_if(is_child)", "orphaned": "every(is_child)"},
    )
    agg_exprs = {
        "n_rows": "sum(n)",
        "n_keys": "count_if(n > 0)",
        "max_rows_per_key": "max(n)",
        "n_orphan_rows": "sum(if(orphaned, n, 0))",
        "n_childless_parents": "count_if(n = 0)",
    }
    return (
        reduce(DataFrame.union, distinct_counts)
        .join(aggregate(key_stats, ["table_name"], agg_exprs), "table_name", "left")
        .fillna(0)
        .selectExpr("table_name", *agg_exprs, "n_rows - n_distinct AS n_repeated_rows")
    )
