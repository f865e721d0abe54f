"""RankGauss scaling from a quantile sketch. Avoids a sort, and the mapping applies to new data."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from math import inf, nextafter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskloom.functions.names import feature_name
from riskloom.operators.aggregates import summarize_columns
from riskloom.runtime import collect_bounded, create_small_dataframe

# The rank error is at most half a quantile step plus the sketch error: 0.0007 of the row count.
QUANTILE_STEPS = 1000
SKETCH_ACCURACY = 5000

MAPPING_SCHEMA = "column_name string, lower_bounds array<double>, scaled array<double>"


def fit_rank_gauss_mapping(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing step function per column: `scaled[i]` starts at `lower_bounds[i]`.

    Columns with fewer than two non-null values are omitted.
    """
    probabilities = f"CAST(split('{' '.join(map(str, _quantile_probabilities()))}', ' ') AS array<double>)"
    sketches = summarize_columns(
        df,
        columns,
        lambda column: {
            "n": f"count({column})",
            "quantiles": f"approx_percentile(double({column}), {probabilities}, {SKETCH_ACCURACY})",
        },
    )
    rows = [
        (row.column_name, *zip(*dict(_steps(row.quantiles, row.n)).items()))
        for row in collect_bounded(sketches, "columns")
        if row.n > 1
    ]
    return create_small_dataframe(df.sparkSession, rows, MAPPING_SCHEMA)


def apply_rank_gauss_mapping(
    df: DataFrame, mapping: DataFrame, columns: Sequence[str], prefix: str = "scaled_"
) -> DataFrame:
    """Add scaled `<prefix><column>` columns, which are null for null inputs or unmapped columns."""
    steps_by_feature = {
        row.column_name: row for row in collect_bounded(mapping, "mapped columns")
    }
    scaled_columns = {prefix + column: expr("double(NULL)") for column in columns}
    for column in columns:
        if row := steps_by_feature.get(feature_name(column)):
            scaled_columns[prefix + column] = _step_function(
                row.lower_bounds, row.scaled
            )(df[column])
    return df.withColumns(scaled_columns)


def _quantile_probabilities() -> list[float]:
    return [step / QUANTILE_STEPS for step in range(QUANTILE_STEPS + 1)]


def _steps(quantiles: Sequence[float], n_values: int) -> Iterator[tuple[float, float]]:
    """Yield a step for each distinct quantile, at its midrank, and one for the gap above it."""
    inv_cdf = NormalDist().inv_cdf
    max_z_score = -inv_cdf(0.5 / n_values)

    def scale_step(step: float) -> float:
        rank = min(step / QUANTILE_STEPS, 1) * (n_values - 1)
        return max(-1.0, min(1.0, inv_cdf((rank + 0.5) / n_values) / max_z_score))

    yield -inf, -1.0
    for value, ties in groupby(range(len(quantiles)), key=quantiles.__getitem__):
        tied_steps = list(ties)
        yield value, scale_step((tied_steps[0] + tied_steps[-1]) / 2)
        yield nextafter(value, inf), scale_step(tied_steps[-1] + 0.5)


def _step_function(
    lower_bounds: Sequence[float], scaled_values: Sequence[float]
) -> Callable[[Column], Column]:
    """Build a vectorized binary search UDF, since Spark has no built-in equivalent."""
    bounds = np.array(lower_bounds)
    scaled = np.array(scaled_values)

    @arrow_udf("double")
    def scale(values: pa.Array) -> pa.Array:
        np_values = values.to_numpy(zero_copy_only=False)
        step_indices = np.searchsorted(bounds, np_values, side="right") - 1
        return pa.array(scaled[step_indices], mask=np.isnan(np_values))

    return scale
