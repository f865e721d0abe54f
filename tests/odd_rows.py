"""Copy the source tables and inject edge-case values."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import ID_COLUMNS, PRIMARY_KEYS, SCHEMAS

# Synthetic category levels that need special handling as SQL literals, column names or CSV fields.
EDGE_CASE_LEVELS = [
    "",
    "nan",
    "NAN",
    "a.b `c`",
    "it's \\ ${env:HOME}",
    "É",
    "é",
    "x\r\ny",
    "%41^+",
]
EDGE_CASE_LEVEL_COLUMNS = ("occupation_type", "credit_type", "status")
EDGE_CASE_MODEL_NAME = "Trees / ünd co."


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(0)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        columns = table.to_pydict()
        for column, values in columns.items():
            if column not in (
                *ID_COLUMNS,
                *PRIMARY_KEYS.get(name, ()),
                "target",
                "file_name",
            ):
                edge_cases = [None] * (1 + len(values) // 100) + _edge_case_values(
                    column
                )
                for row, value in zip(
                    rng.choice(len(values), len(edge_cases), replace=False), edge_cases
                ):
                    values[row] = value
        if name.startswith("application_"):
            columns["def_30_cnt_social_circle"] = [None] * table.num_rows
            columns["fondkapremont_mode"] = [None] * table.num_rows
        if name == "model_predictions":
            _add_edge_case_predictions(columns)
        pq.write_table(pa.table(columns, table.schema), target_dir / f"{name}.parquet")


def _edge_case_values(column: str) -> list:
    if column == "name_contract_status":
        return [*EDGE_CASE_LEVELS, "sk_dpd", "name_contract_status_sk_dpd"]
    if column in EDGE_CASE_LEVEL_COLUMNS:
        return EDGE_CASE_LEVELS
    if column == "prediction":
        return [0.0, 0.29, 0.5, 1.0]
    return [0.0, -0.0, -1.0] if column.startswith(("amt_", "cnt_")) else []


def _add_edge_case_predictions(columns: dict[str, list]) -> None:
    train_id = columns["sk_id_curr"][columns["split"].index("train")]
    new_rows = [
        (1, "train", "trees", 10, 0.5),
        (train_id, "test", "trees", 10, 0.29),
        (2, "test", EDGE_CASE_MODEL_NAME, 11, 0.25),
        (train_id, "train", EDGE_CASE_MODEL_NAME, 11, None),
    ]
    for values, new_values in zip(columns.values(), zip(*new_rows)):
        values.extend(new_values)
