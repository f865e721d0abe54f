import re
from math import sqrt

import numpy as np
import pytest

from riskloom.operators import sampling
from riskloom.operators.sampling import NoiseSchedule
from riskloom.plans.features.applications import DOUBLE_COLUMNS
from riskloom.plans.preparation import shuffles
from riskloom.sources.tables import read_applications
from tests.support import to_pandas, get_query_plan, collect_sorted_rows


def test_folds_are_balanced_and_reshuffled_per_run(spark, data_dir, many_tasks):
    assignments = to_pandas(shuffles.stratified_folds(spark, data_dir)).sort_values(
        "sk_id_curr"
    )
    sizes = assignments.groupby(["run", "target", "fold"]).size().unstack()
    assert sizes.shape == (20, 10)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    by_run = assignments.pivot(index="sk_id_curr", columns="run", values="fold")
    for run in range(2, 11):
        assert 0.05 < (by_run[run] == by_run[run - 1]).mean() < 0.15
    same_as_previous = assignments.groupby(["run", "target"]).fold.diff() == 0
    assert same_as_previous.groupby(assignments.run).mean().between(0.05, 0.15).all()


def test_sampling_is_independent_of_row_order_and_query_plan(spark, table, monkeypatch):
    rows = [(n * 7, None if n % 9 == 0 else n % 2, float(n)) for n in range(103)]

    def collect_samples(df):
        return [
            collect_sorted_rows(sampling.stratified_folds(df, "id", "y", 4, seed=1)),
            collect_sorted_rows(sampling.swap_noise(df, ["id"], ["x"], 0.5)),
        ]

    baseline = collect_samples(table("id long, y int, x double", rows))
    assert all((fold is None) == (label is None) for _, label, _, fold in baseline[0])
    monkeypatch.setattr(sampling, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert (
            collect_samples(
                table("id long, y int, x double", rows[::-1]).repartition(5)
            )
            == baseline
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_batches_are_full_and_differ_between_epochs(spark, data_dir):
    n_batches = read_applications(spark, data_dir).count() // 128
    assignments = to_pandas(shuffles.shuffle_into_batches(spark, data_dir))
    ids_by_slot = assignments.pivot(
        index=["batch", "slot"], columns="epoch", values="sk_id_curr"
    )
    assert list(ids_by_slot.index) == [
        (b, s) for b in range(n_batches) for s in range(128)
    ]
    assert ids_by_slot.nunique().tolist() == [len(ids_by_slot)] * 3
    assert (ids_by_slot[0] == ids_by_slot[1]).mean() < 0.01
    assert shuffles.shuffle_into_batches(spark, data_dir, batch_size=10**6).isEmpty()


def test_noise_rate_decays_only_within_decay_window():
    schedule = NoiseSchedule(decay_start=200, decay_end=300)
    rates = [schedule.rate(epoch) for epoch in (0, 199, 200, 249, 299, 400)]
    assert rates == pytest.approx([0.6, 0.6, 0.595, 0.35, 0.1, 0.1])
    with pytest.raises(ValueError):
        NoiseSchedule(decay_start=5, decay_end=5)


@pytest.fixture
def stored(spark, data_dir):
    applications = to_pandas(read_applications(spark, data_dir))
    cells = applications.melt("sk_id_curr", DOUBLE_COLUMNS, "column_name")
    return cells.set_index(["sk_id_curr", "column_name"]).value


def assert_values_come_from_donors(cells, source_values):
    source_ids = cells.donor_id.fillna(cells.sk_id_curr).astype("int64")
    np.testing.assert_array_equal(
        cells.value, source_values.loc[list(zip(source_ids, cells.column_name))]
    )


def test_swap_noise_samples_donors_uniformly(spark, data_dir, stored):
    cells = to_pandas(shuffles.swap_noise(spark, data_dir))
    assert_values_come_from_donors(cells, stored)
    originals = cells.set_index(["sk_id_curr", "column_name"]).original
    np.testing.assert_array_equal(originals.sort_index(), stored.sort_index())
    n = cells.sk_id_curr.nunique()
    donors = cells.groupby("column_name").donor_id
    assert (donors.count() / n - 0.6).abs().max() < 2.5 / sqrt(n)
    assert (donors.nunique() - (1 - np.exp(-0.6)) * n).abs().max() < 3 * sqrt(n)


def test_each_epoch_has_independent_noise_at_scheduled_rate(spark, data_dir, stored):
    cells = to_pandas(shuffles.scheduled_swap_noise(spark, data_dir))
    assert_values_come_from_donors(cells, stored)
    assert len(cells) == 4 * len(stored)
    rate_error = (cells.donor_id.notna() - cells.noise_rate).groupby(
        [cells.epoch, cells.column_name]
    )
    assert rate_error.mean().abs().max() < 2.5 / sqrt(cells.sk_id_curr.nunique())
    key_columns = ["sk_id_curr", "column_name"]
    donors = cells.pivot(index=key_columns, columns="epoch", values="donor_id")
    assert abs(donors.notna().corr()[0][200]) < 0.03
    single_epoch = to_pandas(
        shuffles.scheduled_swap_noise(spark, data_dir, epochs=[250])
    )
    np.testing.assert_array_equal(
        single_epoch.sort_values(key_columns).donor_id, donors[250]
    )


@pytest.fixture
def too_many_donors(spark, tmp_path, monkeypatch):
    """Return a DataFrame over `BROADCAST_BYTES` but small enough on disk to be auto-broadcast."""
    monkeypatch.setattr(sampling, "BROADCAST_BYTES", 0)
    spark.range(200).selectExpr("id", "double(id) AS x").write.parquet(
        f"{tmp_path}/rows"
    )
    return spark.read.parquet(f"{tmp_path}/rows")


def get_donor_join_types(df):
    df.collect()
    return set(re.findall(r"(\w+Join) \[_donor", get_query_plan(df)))


def test_scheduled_swap_noise_does_not_broadcast_large_table(too_many_donors):
    cells = sampling.scheduled_swap_noise(
        too_many_donors, ["id"], ["x"], NoiseSchedule(), [0, 299]
    )
    assert get_donor_join_types(cells) == {"SortMergeJoin"}


def test_swap_noise_does_not_broadcast_large_table(too_many_donors):
    cells = sampling.swap_noise(too_many_donors, ["id"], ["x"], 0.6)
    assert get_donor_join_types(cells) == {"SortMergeJoin"}


def test_donor_join_respects_session_broadcast_threshold(spark):
    join_types, results = [], []
    for threshold in ("1m", "4k", "-1"):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        df = session.range(200).selectExpr("id", "nullif(double(id % 50), 7) AS x")
        cells = sampling.swap_noise(df, ["id"], ["x"], 0.6)
        join_types.append(get_donor_join_types(cells))
        results.append(sorted(cells.collect()))
    assert join_types == [{"BroadcastHashJoin"}, {"SortMergeJoin"}, {"SortMergeJoin"}]
    assert results[0] == results[1] == results[2]
