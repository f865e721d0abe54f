"""Select, rename, clean and reshape columns. Each operator is a single projection."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from riskloom.functions.names import aliased, array_of, feature_name, literal, quoted
from riskloom.sources.schemas import NON_FEATURE_COLUMNS


@dataclass(frozen=True)
class DropList:
    """Features to drop, matched by exact name (`names`) or by substring (`containing`)."""

    names: tuple[str, ...] = ()
    containing: tuple[str, ...] = ()

    def matches(self, feature: str) -> bool:
        """Return whether the feature should be dropped."""
        return feature in self.names or any(
            substring in feature for substring in self.containing
        )

    def keep(self, columns: Iterable[str]) -> list[str]:
        """Return the columns whose feature names do not match the drop list."""
        return [column for column in columns if not self.matches(feature_name(column))]

    def unmatched(self, features: Sequence[str]) -> list[str]:
        """Return the entries that match no feature, which usually indicates a typo."""
        return [name for name in self.names if name not in features] + [
            substring
            for substring in self.containing
            if not any(substring in feature for feature in features)
        ]


def feature_columns(
    schema: StructType, data_type: type[DataType] = DataType, containing: str = ""
) -> list[str]:
    """Return column names filtered by type and name substring, excluding IDs, split and label."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, data_type)
        and containing in feature_name(field.name)
        and field.name not in NON_FEATURE_COLUMNS
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, preserving the existing column order."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased(expressions))
    return df.selectExpr(
        *aliased({**{name: quoted(name) for name in df.columns}, **expressions})
    )


def prune_features(
    df: DataFrame,
    drop_list: DropList,
    keep_columns: Sequence[str] = NON_FEATURE_COLUMNS,
) -> tuple[DataFrame, list[str]]:
    """Drop the listed features except `keep_columns`. Also return unmatched drop list entries."""
    column_by_feature = {
        feature_name(column): column
        for column in df.columns
        if column not in keep_columns
    }
    to_drop = [
        column
        for feature, column in column_by_feature.items()
        if drop_list.matches(feature)
    ]
    return df.drop(*to_drop), drop_list.unmatched(list(column_by_feature))


def sentinel_to_null(
    df: DataFrame, columns: Iterable[str], sentinel: float
) -> DataFrame:
    """Replace a sentinel value with null."""
    return with_expressions(
        df, {c: f"nullif({quoted(c)}, {literal(sentinel)})" for c in columns}
    )


def fill_constant(df: DataFrame, columns: Iterable[str], value: float) -> DataFrame:
    """Fill nulls with a constant, widening the column types if necessary."""
    return with_expressions(
        df, {c: f"coalesce({quoted(c)}, {literal(value)})" for c in columns}
    )


def downcast(df: DataFrame) -> DataFrame:
    """Downcast 64-bit features to 32 bits, leaving ID columns unchanged.

    Out-of-range doubles overflow to infinity. Out-of-range integers raise an error.
    """
    float_casts = {
        c: f"float({quoted(c)})" for c in feature_columns(df.schema, DoubleType)
    }
    int_casts = {c: f"int({quoted(c)})" for c in feature_columns(df.schema, LongType)}
    return with_expressions(df, float_casts | int_casts)


def unpivot_by_position(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, with the `keys`, the `position` in `columns` and the `value`.

    Packing the columns into an array first keeps the explode narrow enough for whole-stage code
    generation, whereas `unpivot` compiles a projection per column.
    """
    if not columns:
        return df.selectExpr(*keys, "0 AS position", "0 AS value").limit(0)
    if len(columns) == 1:
        return df.selectExpr(*keys, "0 AS position", f"{quoted(columns[0])} AS value")
    packed_df = df.selectExpr(*keys, f"{array_of(map(quoted, columns))} AS _values")
    return packed_df.selectExpr(*keys, "posexplode_outer(_values) AS (position, value)")


def with_feature_names(
    df: DataFrame, columns: Sequence[str], name_column: str = "column_name"
) -> DataFrame:
    """Replace `position` with the feature name. Positions are much cheaper to group by."""
    name_expr = f"{feature_name_at(columns, 'position')} AS {name_column}"
    return df.selectExpr(
        *(name_expr if c == "position" else quoted(c) for c in df.columns)
    )


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    name_column: str = "feature",
) -> DataFrame:
    """Unpivot to long format: the `keys`, the exact feature name in `name_column`, and `value`."""
    if columns is None:
        columns = [column for column in df.columns if column not in keys]
    return with_feature_names(
        unpivot_by_position(df, keys, columns), columns, name_column
    )


def stack_expr(name_column: str, rows: Mapping[str, Mapping[str, str]]) -> str:
    """Build an expression emitting one row per entry: its key as `name_column`, then its fields."""
    structs = (
        aliased({name_column: literal(name), **fields}) for name, fields in rows.items()
    )
    return (
        "inline(" + array_of(f"struct({', '.join(fields)})" for fields in structs) + ")"
    )


def feature_name_at(columns: Sequence[str], position: str) -> str:
    """Build an expression for the exact feature name at `position` in `columns`."""
    return f"string({array_of(literal(feature_name(column)) for column in columns)}[{position}])"
