"""Check that each job with a companion SQL file matches DuckDB's result for that query."""

import importlib
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.support import PACKAGE_DIR, assert_same_table

SQL_FILES = sorted(PACKAGE_DIR.rglob("*.sql"))


def find_job_for_sql_file(sql_file: Path) -> Callable:
    for source_file in sql_file.parent.glob("*.py"):
        if f"\ndef {sql_file.stem}(" in source_file.read_text(encoding="utf-8"):
            module_name = ".".join(
                source_file.relative_to(PACKAGE_DIR.parent).with_suffix("").parts
            )
            return getattr(importlib.import_module(module_name), sql_file.stem)
    raise LookupError(f"no job beside {sql_file}")


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, data_dir, duck, sql_file, capsys):
    result_df = find_job_for_sql_file(sql_file)(spark, data_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert_same_table(result_df, duck.sql(sql_file.read_text(encoding="utf-8")))
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan
