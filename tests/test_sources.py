import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from riskloom.sources import layered_tables
from riskloom.sources.storage import materialize, get_shared_dir
from riskloom.sources.tables import read_table
from tests.support import collect_sorted_rows

JOB_ERRORS = (PySparkException, Py4JJavaError)
PREDICTIONS_SCHEMA = "split string, sk_id_curr long, prediction double"


def test_materialize_writes_to_shared_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file


def test_layered_table_upserts_by_key_across_snapshots(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered_tables, "LAYERS_PER_SNAPSHOT", 3)
    layered_table = layered_tables.LayeredTable(spark, str(tmp_path), ["k"])
    with pytest.raises(FileNotFoundError):
        layered_table.read()
    expected = {}
    for layer, updates in enumerate(
        [{1: "ab", 2: "c"}, {1: "d"}, {1: "ef", 3: "g"}, {}, {2: "h"}]
    ):
        expected |= updates
        rows = [(v, k) for k in updates for v in updates[k]]
        layered_table.write(layer, table("v string, k int", rows))
        assert collect_sorted_rows(layered_table.read()) == sorted(
            (v, k) for k in expected for v in expected[k]
        )
    table("v string, k int", [("half written", 1)]).write.parquet(
        str(tmp_path / "layer=5")
    )
    assert collect_sorted_rows(layered_table.read()) == collect_sorted_rows(
        layered_table.read(4)
    )


def test_cleanup_only_deletes_layers_from_current_run(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered_tables, "LAYERS_PER_SNAPSHOT", 2)
    layered_tables.LayeredTable(spark, str(tmp_path), ["k"]).write(
        0, table("k int", [(0,)])
    )
    layered_table = layered_tables.LayeredTable(
        spark, str(tmp_path), ["k"], retire_own_layers=True
    )
    for layer in range(1, 5):
        layered_table.write(layer, table("k int", [(layer,)]))
    assert sorted(layer_dir.name[-1] for layer_dir in tmp_path.iterdir()) == [
        "0",
        "2",
        "3",
        "4",
    ]
    assert layered_table.outdated_folders() == [f"{tmp_path}/layer=0"]
    assert collect_sorted_rows(layered_table.read()) == [(k,) for k in range(5)]


def test_nan_is_read_as_null(spark, table, tmp_path):
    input_df = table(
        "sk_id_curr long, target double", [(1, float("nan")), (2, float("inf"))]
    )
    input_df.write.parquet(f"{tmp_path}/sample_submission.parquet")
    result_df = read_table(spark, str(tmp_path), "sample_submission")
    assert collect_sorted_rows(result_df) == [(1, None), (2, float("inf"))]
