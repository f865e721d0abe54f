"""Many-to-one joins. The right side has one row per key, so left rows are never duplicated."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit
from pyspark.sql.types import NumericType

from riskloom.errors import DataError
from riskloom.functions.names import quoted
from riskloom.sources.storage import materialize

MAX_INLINE_ROWS = 5_000
BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise `DataError` on duplicate column names, compared case-insensitively as in Spark."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise DataError(f"more than one column is named {', '.join(duplicates)}")


def left_join_features(
    df: DataFrame, feature_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join feature tables that have at most one row per key. Unmatched keys get nulls."""
    new_columns = [
        column
        for feature_df in feature_dfs
        for column in feature_df.columns
        if column != key
    ]
    require_distinct_names([*df.columns, *new_columns])
    for feature_df in feature_dfs:
        df = df.join(feature_df, key, "left")
    return df


def copartitioned_left_join(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    key: Sequence[str],
    partition_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left-join a table with one row per key, reusing a shuffle that `wide_df` already needs.

    `partition_fn` partitions rows by a subset of the key columns. It is applied to the union of
    both tables, so the wide rows are shuffled once instead of twice.
    """
    new_columns = [column for column in narrow_df.columns if column not in key]
    union_df = wide_df.withColumn("_is_wide", lit(True)).unionByName(
        narrow_df.dropna(subset=list(key)), allowMissingColumns=True
    )
    key_window = f"OVER (PARTITION BY {', '.join(map(quoted, key))})"
    lookup_exprs = [
        f"max({column}) {key_window} AS {column}" for column in map(quoted, new_columns)
    ]
    joined_df = partition_fn(union_df).selectExpr(
        *map(quoted, wide_df.columns), "_is_wide", *lookup_exprs
    )
    return joined_df.filter("_is_wide").drop("_is_wide")


def fits_broadcast(
    materialized_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> bool:
    """Scan a materialized table and return whether it is small enough to broadcast."""
    return _estimate_size_in_bytes(materialized_df) <= broadcast_bytes


def broadcast_if_small(
    materialized_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Scan a materialized table and add a broadcast hint if it is small; else joins shuffle it."""
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df, broadcast_bytes)
        else materialized_df
    )


def materialize_adaptively(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame: inline it in the plan if small, otherwise write a scratch table."""
    inlined_df = _inline_if_small(df)
    return materialize(df) if inlined_df is None else inlined_df


def lookup_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a lookup table. A small lookup is broadcast without being written to storage."""
    inlined_df = _inline_if_small(lookup_df)
    if inlined_df is None:
        return skewed_join(df, lookup_df, on)
    return df.join(broadcast(inlined_df), list(on), "left")


def skewed_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join a table with one row per key to a DataFrame whose keys may be heavily skewed.

    The lookup is materialized, then broadcast if its measured size is small. Otherwise only its
    rows for the `max_hot_keys` most frequent keys are broadcast. The remaining rows use a shuffle
    join, in which no key accounts for more than `1 / max_hot_keys` of the table.
    """
    on = list(on)
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, broadcast_bytes):
        return df.join(broadcast(lookup_df), on, "left")

    hot_keys = df.groupBy(*on).count().orderBy(desc("count"), *on).limit(max_hot_keys)
    hot_lookup = materialize(hot_keys.select(*on).join(lookup_df, on, "left"))
    hot_lookup = broadcast(
        hot_lookup.withColumnsRenamed({column: f"_hot_{column}" for column in on})
    )
    is_hot = expr(" AND ".join(f"{quoted(c)} <=> {quoted(f'_hot_{c}')}" for c in on))
    hot_rows = df.join(hot_lookup, is_hot).drop(*(f"_hot_{column}" for column in on))
    return (
        df.join(hot_lookup, is_hot, "left_anti")
        .join(lookup_df, on, "left")
        .unionByName(hot_rows)
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that match `keys_df`, which must be distinct. Handles key skew in `df`."""
    flagged_df = lookup_join(df, _with_match_flag(keys_df), keys_df.columns)
    return flagged_df.filter("_matched = 1").selectExpr(*map(quoted, df.columns))


def semi_join_distinct(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like `semi_join`, but may deduplicate before shuffling. Use when row counts don't matter."""
    return semi_join(
        df if _can_broadcast(keys_df) else materialize(df.distinct()), keys_df
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply `semi_join` to rows that will be aggregated by key and left-joined onto `keys_df`.

    If `keys_df` is too large to broadcast, filtering is deferred to that later join, which
    shuffles one row per key instead of all rows.
    """
    return semi_join(df, keys_df) if _can_broadcast(keys_df) else df


def with_group_size(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add the row count per key to every row, without shuffling a hot key into a single task."""
    return skewed_join(
        df, df.groupBy(key).agg(expr(f"count(1) AS {quoted(output_column)}")), [key]
    )


def _with_match_flag(keys_df: DataFrame) -> DataFrame:
    return keys_df.selectExpr("*", "1 AS _matched")


def _can_broadcast(keys_df: DataFrame) -> bool:
    return fits_broadcast(_with_match_flag(keys_df))


def _inline_if_small(df: DataFrame) -> DataFrame | None:
    head = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if head.num_rows > MAX_INLINE_ROWS or head.nbytes > BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(head, df.schema)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size: 8 bytes per field and per row, plus variable-length data."""
    length_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_size = " + ".join([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
