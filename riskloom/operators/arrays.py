"""Helpers for packing wide rows into a single array column.

Spark generates code for every column of every operator, and with hundreds of columns that code runs
several times slower than a loop over an array. Wide tables are therefore packed as early as
possible, with a separate list of names that maps each feature to its array index.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.names import aliased, array_of, column_name, literal

_CHUNK_BYTES = 64 << 20


def float_array(expressions: Iterable[str]) -> str:
    """Build a SQL expression that packs values into an array of 32-bit floats."""
    return (
        f"CAST({array_of(f'float({value})' for value in expressions)} AS array<float>)"
    )


def constant_array(values: Iterable[str | float | bool | None]) -> str:
    """Build a SQL expression for an array of literals."""
    return array_of(map(literal, values))


def unpack_features(
    df: DataFrame, array_col: str, names: Sequence[str], selected: Iterable[str]
) -> DataFrame:
    """Replace `array_col` with one column per `selected` feature."""
    index_by_name = {name: i for i, name in enumerate(names)}
    columns = {
        column_name(name): f"{array_col}[{index_by_name[name]}]" for name in selected
    }
    return df.selectExpr(f"* EXCEPT ({array_col})", *aliased(columns))


def as_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row. NaNs become null."""
    offsets = np.arange(len(matrix) + 1, dtype="i4") * matrix.shape[1]
    values = matrix.ravel()
    nan_mask = np.isnan(values)
    return pa.ListArray.from_arrays(
        offsets, pa.array(values, mask=nan_mask if nan_mask.any() else None)
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches into larger ones of bounded size."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the values between consecutive offsets into one binary value, which is cheap to shuffle."""
    buffers = map(pa.py_buffer, [(offsets * values.itemsize).astype("i4"), values])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack_binary(packed: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Unpack binary values and concatenate them into one flat array of `dtype`."""
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def delta_encode(values: np.ndarray) -> bytes:
    """Losslessly compress ascending integers with delta encoding, byte shuffling and zstd."""
    deltas = np.diff(values.astype("i8"), prepend=0).astype("<i8")
    byte_planes = deltas.view("u1").reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def delta_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `delta_encode` into 64-bit integers."""
    byte_planes = pa.decompress(
        encoded[4:], int.from_bytes(encoded[:4]), "zstd", asbytes=True
    )
    return (
        np.frombuffer(byte_planes, "u1").reshape(8, -1).T.flatten().view("<i8").cumsum()
    )
