"""Vocabularies and one-hot encoding for categorical string columns.

Levels are matched exactly: case, whitespace and Unicode normalization form are all significant.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from riskloom.functions.names import Expressions, array_of, column_name, literal, quoted
from riskloom.operators.aggregates import aggregate
from riskloom.operators.arrays import constant_array
from riskloom.operators.columns import (
    unpivot_by_position,
    feature_columns,
    with_expressions,
    with_feature_names,
)
from riskloom.operators.joins import require_distinct_names, semi_join
from riskloom.runtime import collect_bounded
from riskloom.sources.storage import save_rows

Vocabulary = dict[str, list[str]]
"""Maps each column name to its sorted non-null levels."""

MAX_LEVELS = 20_000
NULL_LEVEL = "nan"

_VOCABULARY_SCHEMA = "position int, column_name string, levels array<string>"


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> Vocabulary:
    """Collect the distinct levels of all `columns` in a single pass.

    Each level becomes its own column, so more than `max_levels` in total raises an error.
    """
    if not columns:
        return {}
    levels_df = (
        unpivot_by_position(df, [], columns).filter("value IS NOT NULL").distinct()
    )
    vocabulary = {column: [] for column in columns}
    for position, level in sorted(
        collect_bounded(levels_df, "category levels", max_levels)
    ):
        vocabulary[columns[position]].append(level)
    return vocabulary


def fit_levels(df: DataFrame) -> Vocabulary:
    """Fit a vocabulary on all string feature columns."""
    return fit_vocabulary(df, feature_columns(df.schema, StringType))


def save_vocabulary(spark: SparkSession, vocabulary: Vocabulary, path: str) -> None:
    """Save a vocabulary so that new data can be encoded with the same schema."""
    save_rows(
        spark,
        [(i, *entry) for i, entry in enumerate(vocabulary.items())],
        _VOCABULARY_SCHEMA,
        path,
    )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary written by `save_vocabulary`."""
    rows = collect_bounded(
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(path), "encoded columns"
    )
    return {row.column_name: row.levels for row in sorted(rows)}


def level_conditions(
    vocabulary: Vocabulary,
    prefixes: Mapping[str, str] | None = None,
    null_level: bool = False,
) -> Expressions:
    """Build a SQL condition for each column and level, named `<prefix><level>`.

    The prefix defaults to `<column>_` unless overridden in `prefixes`. With `null_level`, every
    column also gets the level `nan`, which matches both null and the string "nan".
    """
    named_conditions = []
    for column, levels in vocabulary.items():
        prefix = (prefixes or {}).get(column, f"{column}_")
        conditions = {
            level: f"{quoted(column)} <=> {literal(level)}" for level in levels
        }
        if null_level:
            conditions[NULL_LEVEL] = (
                f"coalesce({quoted(column)} = '{NULL_LEVEL}', true)"
            )
        named_conditions += [
            (column_name(prefix + level), expr) for level, expr in conditions.items()
        ]
    require_distinct_names(name for name, _ in named_conditions)
    return dict(named_conditions)


def indicators(
    vocabulary: Vocabulary, prefix: str = "", null_level: bool = False
) -> Expressions:
    """Build a 0/1 expression named `<prefix><column>_<level>` for each column and level."""
    conditions = level_conditions(vocabulary, null_level=null_level)
    return {
        prefix + name: f"int({condition})" for name, condition in conditions.items()
    }


def indicator_array(vocabulary: Vocabulary) -> str:
    """Build one float array of the `indicators` in order, looping to avoid per-level codegen."""
    level_arrays = array_of(
        f"CAST({constant_array(x)} AS array<string>)" for x in vocabulary.values()
    )
    encode_lambda = "(own, levels) -> transform(levels, level -> float(own <=> level))"
    return f"flatten(zip_with({array_of(map(quoted, vocabulary))}, {level_arrays}, {encode_lambda}))"


def one_hot(
    df: DataFrame, vocabulary: Vocabulary, prefix: str = "", null_level: bool = False
) -> tuple[DataFrame, list[str]]:
    """Replace the vocabulary's columns with one-hot indicators. Also return the new column names."""
    indicator_exprs = indicators(vocabulary, prefix, null_level)
    require_distinct_names([*df.columns, *indicator_exprs])
    return with_expressions(df, indicator_exprs).drop(*vocabulary), list(
        indicator_exprs
    )


def value_counts(df: DataFrame, columns: Sequence[str], min_count: int) -> DataFrame:
    """Count rows per non-null level, flagging it as `frequent` if the count exceeds `min_count`."""
    long_df = unpivot_by_position(df, [], columns).filter("value IS NOT NULL")
    agg_exprs = {"n_rows": "count(1)", "frequent": f"count(1) > {min_count}"}
    counts_df = aggregate(long_df, ["position", "value"], agg_exprs)
    return with_feature_names(counts_df, columns).withColumnRenamed("value", "category")


def keep_frequent_levels(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Keep the rows whose level occurs more than `min_count` times."""
    frequent_levels = value_counts(df, [column], min_count).filter("frequent")
    return semi_join(df, frequent_levels.selectExpr(f"category AS {quoted(column)}"))
