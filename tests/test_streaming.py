"""Check that streaming jobs match batch results in any arrival order and replay idempotently."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.plans.ingestion.deliveries import rejected
from riskloom.sources import layered_tables
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming import applicants, payments, scores
from tests.support import (
    assert_same_table,
    reference_parse_archives,
    collect_sorted_rows,
    corrupt_buckets_without_key,
    sql_of,
)


@pytest.fixture(autouse=True)
def early_snapshot(monkeypatch):
    monkeypatch.setattr(layered_tables, "LAYERS_PER_SNAPSHOT", 2)


def run_incrementally_with_replay(spark, job, data_dir, table_name, work_dir: Path):
    """Run a job on three shuffled batches, deleting the second commit to force a replay."""
    input_dir = work_dir / "tables"
    output_dir = work_dir / "output"
    shutil.copytree(
        data_dir, input_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (input_dir / f"{table_name}.parquet").mkdir()
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = np.random.default_rng(4).permutation(len(source_table))
    for batch_id, batch_indices in enumerate(np.array_split(shuffled_indices, 3)):
        pq.write_table(
            source_table.take(batch_indices),
            input_dir / f"{table_name}.parquet" / f"part-{batch_id}.parquet",
        )
        result_df = job(spark, str(input_dir), str(output_dir))
        if batch_id == 1:
            (commits_dir,) = output_dir.glob("*_checkpoint/commits")
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink(missing_ok=True)
    return result_df


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (payments.stream_installment_stats, "installments_payments"),
        (scores.stream_score_histogram, "model_predictions"),
        (applicants.stream_applicant_features, "application_test"),
    ],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, data_dir, duck, tmp_path, job, name
):
    result_df = run_incrementally_with_replay(spark, job, data_dir, name, tmp_path)
    assert_same_table(result_df, duck.sql(sql_of(job.__name__)))


def test_each_archive_is_staged_exactly_once(spark, data_dir, duck, tmp_path):
    expected_valid, expected_rejected = reference_parse_archives(
        duck.sql("FROM csv_archives").fetchall(), "installments_payments"
    )
    job = payments.stream_archive_ingest
    assert (
        collect_sorted_rows(
            run_incrementally_with_replay(
                spark, job, data_dir, "csv_archives", tmp_path
            )
        )
        == expected_valid
    )
    assert (
        collect_sorted_rows(
            rejected(spark.read.parquet(f"{tmp_path}/output/staged_payments"))
        )
        == expected_rejected
    )


def test_enriching_single_applicant_reads_only_matching_bucket(
    spark, data_dir, tmp_path
):
    applicants.save_lookups(spark, data_dir, str(tmp_path), bucket_bytes=50_000)
    applications_df = read_table(spark, data_dir, "application_test")
    expected = (
        applicants.enrich(applications_df, str(tmp_path))
        .filter("instal_count > 0")
        .first()
    )
    assert corrupt_buckets_without_key(tmp_path, "sk_id_curr", expected.sk_id_curr) >= 4
    single_applicant_df = applications_df.filter(f"sk_id_curr = {expected.sk_id_curr}")
    assert applicants.enrich(single_applicant_df, str(tmp_path)).collect() == [expected]


def test_state_partitions_are_set_without_changing_session_conf(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    payments_stream = stream_table(spark, data_dir, "installments_payments")
    payments.start_payment_totals(
        payments_stream, f"{tmp_path}/totals", 3
    ).awaitTermination()
    assert len(list(tmp_path.glob("totals_checkpoint/state/0/[0-9]*"))) == 3
