"""Deterministic sampling: cross-validation folds, mini-batches and swap noise.

Every random value is a hash of the seed and the row key, so results are independent of row order
and partitioning, and retried tasks produce the same output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.names import array_of, case_when, literal, quoted
from riskloom.operators.columns import feature_name_at
from riskloom.operators.joins import BROADCAST_BYTES, lookup_join
from riskloom.runtime import get_broadcast_threshold, repartition_small_input
from riskloom.sources.schemas import FOLD

_BUCKETS_PER_TASK = 2
_DONOR_OVERHEAD_WORDS = 6


@dataclass(frozen=True)
class NoiseSchedule:
    """A noise rate schedule that stays at `begin`, decays linearly, then stays at `end`.

    Epoch `decay_start` is the first with a reduced rate, and `decay_end - 1` the first at `end`.
    """

    begin: float = 0.6
    end: float = 0.1
    decay_start: int = 200
    decay_end: int = 290

    def __post_init__(self) -> None:
        if self.decay_start >= self.decay_end:
            raise ValueError("the noise decay must start before it ends")
        if not (0 <= self.begin <= 1 and 0 <= self.end <= 1):
            raise ValueError("noise rates must lie between 0 and 1")

    def rate(self, epoch: int) -> float:
        """Return the fraction of cells to swap in the given zero-based epoch."""
        decay_epochs = self.decay_end - self.decay_start
        elapsed = min(max(epoch - self.decay_start + 1, 0), decay_epochs)
        return round(self.begin - (self.begin - self.end) * elapsed / decay_epochs, 15)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first `n` rows ordered by a unique key. Deterministic, unlike a plain `limit`."""
    return df.orderBy(*order_by).limit(n)


def with_shuffled_position(
    df: DataFrame, key: Sequence[str], seed: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Randomly permute each group, adding a zero-based `_position` and the group's `_size`.

    `seed` is a SQL expression. Rows are ordered by hash and bucketed by its leading bits, which
    distributes even the largest group evenly. A row's position is its index within the bucket plus
    the total size of the preceding buckets. The result is independent of the number of buckets.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (n_partitions * _BUCKETS_PER_TASK).bit_length()
    key_sql = ", ".join(key)
    bucket_columns = [*group_by, "_bucket"]
    bucketed_df = df.selectExpr(
        "*", f"xxhash64({seed}, {key_sql}) AS _hash"
    ).selectExpr("*", f"shiftright(_hash, {64 - bucket_bits}) AS _bucket")
    row_index = f"row_number() OVER (PARTITION BY {', '.join(bucket_columns)} ORDER BY _hash, {key_sql}) - 1"
    indexed_df = bucketed_df.selectExpr("*", f"{row_index} AS _in_bucket")
    return lookup_join(
        indexed_df, _bucket_offsets(bucketed_df, group_by), bucket_columns
    ).selectExpr(*map(quoted, df.columns), "_start + _in_bucket AS _position", "_size")


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int
) -> DataFrame:
    """Assign a zero-based `fold` such that fold sizes within each class differ by at most 1."""
    return repeated_stratified_folds(df, key, label, n_folds, [seed]).drop("run")


def repeated_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, runs: Sequence[int]
) -> DataFrame:
    """Replicate each row per `run` and assign a stratified `fold`, using the run as the seed.

    Unlabeled rows are kept and get a null fold.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    exploded_df = df.selectExpr(
        f"explode({array_of(map(str, runs))}) AS run",
        "*",
        f"coalesce(bigint({label}), -1) AS _class",
    )
    shuffled_df = with_shuffled_position(
        exploded_df, [key], "'folds', run", ["run", "_class"]
    )
    fold_expr = f"if({label} IS NULL, NULL, int(_position % {n_folds})) AS {FOLD}"
    return shuffled_df.selectExpr("* EXCEPT (_class, _position, _size)", fold_expr)


def shuffle_into_batches(
    df: DataFrame,
    key: Sequence[str],
    batch_size: int,
    epochs: Sequence[int],
    seed: int = 1,
) -> DataFrame:
    """Assign rows a random `batch` and `slot` per `epoch`, dropping the last batch if incomplete."""
    exploded_df = df.selectExpr(f"explode({array_of(map(str, epochs))}) AS epoch", "*")
    shuffled_df = with_shuffled_position(
        exploded_df, key, f"'batches', {seed}, epoch", ["epoch"]
    )
    return shuffled_df.filter(f"_position < _size - _size % {batch_size}").selectExpr(
        "epoch",
        f"_position DIV {batch_size} AS batch",
        f"int(_position % {batch_size}) AS slot",
        *map(quoted, df.columns),
    )


def swap_noise(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    rate: float,
    seed: int = 1,
) -> DataFrame:
    """Unpivot numeric columns, taking each `value` from a random donor row with probability `rate`.

    Each swapped cell samples its donor uniformly from all rows, including its own. `donor_id` is
    the donor's last key column, an integer, and is null where the cell keeps its `original` value.
    """
    return _swap_cells(df, key, columns, {0: rate}, seed).drop("epoch", "noise_rate")


def scheduled_swap_noise(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    schedule: NoiseSchedule,
    epochs: Sequence[int],
    seed: int = 1,
) -> DataFrame:
    """Apply `swap_noise` independently for each `epoch`, at that epoch's scheduled `noise_rate`."""
    return _swap_cells(
        df, key, columns, {epoch: schedule.rate(epoch) for epoch in epochs}, seed
    )


def _bucket_offsets(bucketed_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each bucket's `_start` offset within its group, and the group's `_size`."""
    partition_clause = f"PARTITION BY {', '.join(group_by) or 'true'}"
    return (
        bucketed_df.groupBy(*group_by, "_bucket")
        .count()
        .selectExpr(
            *group_by,
            "_bucket",
            f"sum(count) OVER ({partition_clause} ORDER BY _bucket) - count AS _start",
            f"sum(count) OVER ({partition_clause}) AS _size",
        )
    )


def _swap_cells(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    rates: Mapping[int, float],
    seed: int,
) -> DataFrame:
    values_expr = array_of(f"double({quoted(column)})" for column in columns)
    packed_df = df.selectExpr(*key, f"{values_expr} AS _values")
    n_rows = df.count()
    donors_df = with_shuffled_position(packed_df, key, f"'donors', {seed}").selectExpr(
        "_position AS _donor", f"bigint({key[-1]}) AS donor_id", "_values"
    )
    donor_bytes = n_rows * 8 * (len(columns) + _DONOR_OVERHEAD_WORDS)
    if donor_bytes <= min(BROADCAST_BYTES, get_broadcast_threshold(df.sparkSession)):
        donors_df = broadcast(donors_df)
    else:
        # Spark's size estimates ignore array lengths and explode, so it would pick a broadcast join.
        donors_df = donors_df.hint("merge")
    rate_expr = case_when(
        "epoch", {epoch: literal(float(rate)) for epoch, rate in rates.items()}
    )
    long_df = (
        repartition_small_input(packed_df, key[-1])
        .selectExpr(f"explode({array_of(map(str, rates))}) AS epoch", "*")
        .selectExpr("epoch", *key, "posexplode(_values) AS (_column, original)")
    )
    hash_inputs = f"{seed}, epoch, {', '.join(key)}, _column"
    is_swapped = f"shiftrightunsigned(xxhash64('swap', {hash_inputs}), 11) / {2**53} < {rate_expr}"
    donor_expr = f"pmod(xxhash64('donor', {hash_inputs}), {max(n_rows, 1)}L) AS _donor"

    unchanged_df = long_df.filter(f"NOT ({is_swapped})").selectExpr(
        "*", "original AS value"
    )
    swapped_df = (
        long_df.filter(is_swapped)
        .selectExpr("*", donor_expr)
        .join(donors_df, "_donor")
        .selectExpr(*long_df.columns, "donor_id", "_values[_column] AS value")
    )
    return swapped_df.unionByName(unchanged_df, allowMissingColumns=True).selectExpr(
        "epoch",
        *key,
        f"{feature_name_at(columns, '_column')} AS column_name",
        f"{rate_expr} AS noise_rate",
        "original",
        "donor_id",
        "value",
    )
