"""Fixtures for small document tables. All text in these tests is synthetic."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import EDGE_CASE_DOCUMENTS

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id node lines positions kept original score words template key doc.id".split()
)


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from (doc_id, text) pairs or plain texts.

    Plain texts use their index as `doc_id`. Extra columns are added to expose name collisions.
    """

    def create_documents(rows) -> DataFrame:
        pairs = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
        return table("doc_id long, text string", pairs).selectExpr("*", *extra_columns)

    return create_documents


@pytest.fixture
def odd_documents(documents) -> DataFrame:
    return documents(EDGE_CASE_DOCUMENTS)
