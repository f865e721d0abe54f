"""Helpers for running NumPy and Arrow kernels on executors over size-bounded batches of text."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
TEXT = "coalesce(make_valid_utf8(text), '') AS text"
"""Sanitized `text` column used by all operators: null becomes empty, invalid UTF-8 is replaced."""


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame,
    columns: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Sequence[Any]],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to slices of `columns` and `text`. Its output must match the `ddl` schema.

    Texts are never split, so a slice may exceed `slice_bytes` by at most one text.
    """
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(list(kernel(batch[row_slice])), schema=schema)
        _release_memory()

    return df.selectExpr(*columns, TEXT).mapInArrow(process_partition, ddl)


def text_score_column(kernel: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column that scores `text` with `kernel`, selectable alongside any other columns."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, SLICE_BYTES):
                yield pa.array(kernel(texts[row_slice]), pa.float64())
        _release_memory()

    return score(expr(TEXT))


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Sum equal-length `vector` arrays element-wise per `key`, with map-side aggregation."""
    return (
        df.selectExpr(key, "posexplode(vector) AS (position, value)")
        .groupBy(key, "position")
        .agg(F.sum("value").alias("value"))
        .groupBy(key)
        .agg(expr("array_sort(collect_list(struct(position, value))).value AS vector"))
    )


def build_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return consecutive row slices of about `slice_bytes` each, without splitting any text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    start_rows = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*start_rows.tolist(), len(texts)])
    ]


def _release_memory() -> None:
    """Release unused Arrow memory, which idle Python workers would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()
