"""Table comparison helpers and brute-force reference implementations."""

import csv
import io
import zipfile
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path
from statistics import NormalDist

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import riskloom
from riskloom.sources.schemas import SCHEMAS

PACKAGE_DIR = Path(riskloom.__file__).parent
NULL_STRINGS = ("", "NA", "NaN", "nan", "NULL")


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with one view per source table."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return conn


def sql_of(job: str) -> str:
    return next(PACKAGE_DIR.rglob(f"{job}.sql")).read_text(encoding="utf-8")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is None, x) for x in row]
    )


def make_feature_rows(spark: SparkSession, n_rows: int) -> DataFrame:
    """Create labelled training rows with two features; the second has only five distinct values."""
    return spark.range(n_rows).selectExpr(
        "'train' AS split",
        "id AS sk_id_curr",
        "int(id % 3 = 0) AS target",
        "array(float(abs(sin(id))), float(id % 5 / 4)) AS features",
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_table(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual_table, expected_table = actual.toArrow(), expected.to_arrow_table()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for field in fields:
        left = actual_table[field.name]
        right = expected_table[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            rtol = 1e-6 if field.type == pa.float32() else 1e-9
            np.testing.assert_allclose(left, right, rtol, atol=1e-7, err_msg=field.name)
        else:
            assert left.equals(right), field.name


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    return float(np.mean((positive > negative) + 0.5 * (positive == negative)))


def reference_rank_gauss(values: Sequence[float], ids: Sequence[int]) -> np.ndarray:
    quantiles = np.array(
        [NormalDist().inv_cdf((r + 0.5) / len(ids)) for r in range(len(ids))]
    )
    return quantiles[np.lexsort((ids, values)).argsort()] / quantiles[-1]


def reference_linear_probe(inputs: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Compute per-fold linear probe results with Newton's method. Rows must be sorted by ID."""
    folds = np.empty(len(labels), int)
    for label in (0, 1):
        folds[labels == label] = (
            3 * np.arange(sum(labels == label)) // sum(labels == label)
        )
    design = np.c_[inputs, np.ones(len(inputs))]
    penalty = np.diag([1.0] * inputs.shape[1] + [0])
    results = []
    for fold in range(3):
        held_out = folds == fold
        weights = np.zeros(len(penalty))
        x, y = design[~held_out], labels[~held_out]
        for _ in range(20):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = penalty + 0.005 * (x.T * p * (1 - p)) @ x
            weights -= np.linalg.solve(
                hessian, penalty @ weights + 0.005 * x.T @ (p - y)
            )
        auc = pairwise_auc(labels[held_out], design[held_out] @ weights)
        results.append((fold, held_out.sum(), labels[held_out].sum(), auc))
    return results


def corrupt_buckets_without_key(directory: Path, column: str, key: int) -> int:
    """Deliberately corrupt every bucket file that lacks the key, so that reading one fails."""
    files_without_key = [
        file
        for file in directory.rglob("bucket=*/part-*")
        if key not in pq.ParquetFile(file).read()[column].to_pylist()
    ]
    for file in files_without_key:
        file.write_bytes(b"not a table")
    return len(files_without_key)


def zip_text(text: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(zipfile.ZipInfo("table.csv"), text)
    return buffer.getvalue()


def unzip_records(content: bytes | None) -> list[list[str]] | None:
    """Return the archive's non-blank CSV records, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    text = archive.read(archive.namelist()[0]).decode()
    return [line for line in csv.reader(io.StringIO(text, newline="")) if line]


def reference_parse_archives(
    archives: list[tuple], table_name: str
) -> tuple[list[tuple], list[tuple]]:
    """Parse a table's archives row by row and return its valid records and quarantine entries."""
    parsers = {"long": int, "integer": int, "double": float, "string": str}
    valid, quarantined = [], []
    for archive_id, file_name, content in archives:
        if file_name != f"{table_name}.csv.zip":
            continue
        if (lines := unzip_records(content)) is None:
            quarantined.append((archive_id, 0, file_name, "damaged_archive"))
            continue
        for row_number, line in enumerate(lines[1:], start=1):
            record = {
                key.lower(): x
                for key, x in zip(lines[0], line)
                if x not in NULL_STRINGS
            }
            if len(line) != len(lines[0]):
                quarantined.append((archive_id, row_number, file_name, "field_count"))
            elif any(
                key.startswith("sk_id") and key not in record
                for key in SCHEMAS[table_name].names
            ):
                quarantined.append((archive_id, row_number, file_name, "missing_id"))
            else:
                try:
                    values = [
                        (
                            parsers[f.dataType.typeName()](record[f.name])
                            if f.name in record
                            else None
                        )
                        for f in SCHEMAS[table_name]
                    ]
                    valid.append((archive_id, row_number, *values))
                except ValueError:
                    quarantined.append(
                        (archive_id, row_number, file_name, "bad_number")
                    )
    return sorted(valid), sorted(quarantined)
