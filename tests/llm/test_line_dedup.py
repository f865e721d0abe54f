import duckdb
import numpy as np
import pytest

from riskloom.errors import DataError
from riskloom.llm.cuckoo import BUCKET_BYTES, CuckooFilter
from riskloom.llm.jobs import REPEATED_LINE_REMOVAL_SQL, repeated_line_removal
from riskloom.llm.line_dedup import LineIndex, restore_original_text
from tests.llm.support import EDGE_CASE_DOCUMENTS, reference_remove_repeated_lines
from tests.support import assert_same_table


def test_cuckoo_filter_retains_keys_until_deleted():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 3600))
    cuckoo = CuckooFilter(bytes(1024 * BUCKET_BYTES))
    assert cuckoo.insert(keys)
    assert cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).sum() < 5
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.delete(keys[:2000])
    assert cuckoo.contains(keys[2000:]).all() and cuckoo.contains(keys[:2000]).sum() < 5
    cuckoo.delete(keys[2000:])
    assert not any(cuckoo.to_bytes())
    assert not CuckooFilter(bytes(16 * BUCKET_BYTES)).insert(keys[:65])


def test_incremental_updates_match_full_recompute(spark, documents, tmp_path):
    # Enough newly repeated lines to overflow the initial cuckoo filters.
    many_lines = "\n".join(f"line {n}" for n in range(700))
    first_batch = ["Menu\nalpha\nmenu", " MENU\t\n\nbeta", "footer\nÉ\ngamma\ngamma"]
    second_batch = [f"delta\nFooter\r\né\n{many_lines}", many_lines]
    index = LineIndex(spark, str(tmp_path), min_documents=2)

    def assert_matches_reference(corpus):
        result_df = index.deduplicate(documents(first_batch + second_batch)).orderBy(
            "doc_id"
        )
        expected = reference_remove_repeated_lines(
            first_batch + second_batch, corpus, 2
        )
        assert [row.text for row in result_df.collect()] == expected

    index.insert(documents(first_batch))
    assert_matches_reference(first_batch)
    initial_counts = sorted(index.counts().collect())
    index.insert(documents(second_batch))
    assert_matches_reference(first_batch + second_batch)
    index.delete(documents(second_batch))
    assert_matches_reference(first_batch)
    with pytest.raises(DataError, match="never inserted"):
        index.delete(documents(["unknown"]))
    assert sorted(index.counts().collect()) == initial_counts
    with pytest.raises(DataError, match="built for"):
        LineIndex(spark, str(tmp_path), min_documents=3).deduplicate(
            documents(first_batch)
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_edge_case_rows_round_trip_exactly(spark, documents, tmp_path, broadcast_bytes):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (0, "x\n"),
        (None, "\nx\nown\nx"),
        (9, "X"),
        (9, "other\nx"),
    ]
    docs_df = documents(rows)
    index = LineIndex(spark, str(tmp_path), 2, broadcast_bytes).insert(docs_df)
    result_df = index.deduplicate(docs_df)
    modified_rows = [
        (row.n_lines, len(row.dropped), row.text)
        for row in result_df.collect()
        if row.dropped
    ]
    assert sorted(modified_rows) == [
        *[(1, 1, "")] * 3,
        (2, 1, ""),
        (2, 1, "other"),
        (4, 2, "\nown"),
    ]
    assert sorted(
        map(tuple, restore_original_text(result_df).collect()), key=str
    ) == sorted(rows, key=str)
    deduped_df = index.drop_repeated_lines(docs_df)
    assert (deduped_df.columns, deduped_df.count()) == (docs_df.columns, len(rows) - 4)


def test_handles_document_with_many_lines(spark, documents, tmp_path):
    unique_lines = [f"line {n}" for n in range(100_000)]
    docs_df = documents(["\nmenu\n".join(unique_lines), "menu"])
    index = LineIndex(spark, str(tmp_path), min_documents=2).insert(docs_df)
    assert [row.text for row in index.drop_repeated_lines(docs_df).collect()] == [
        "\n".join(unique_lines)
    ]


def test_handles_empty_input(spark, documents, tmp_path):
    index = LineIndex(spark, str(tmp_path)).insert(documents([]))
    assert index.deduplicate(documents([])).isEmpty()


def test_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(REPEATED_LINE_REMOVAL_SQL)
        assert_same_table(repeated_line_removal(spark, corpus_dir), expected)
