import numpy as np
import pytest

from riskloom.errors import DataError, SizeError
from riskloom.functions.names import feature_name
from riskloom.operators import encoding
from riskloom.operators.target_encoding import apply_target_maps, fit_target_maps
from riskloom.plans.features.applications import TEXT_COLUMNS
from riskloom.plans.features.categories import oof_target_encode, add_target_encodings
from riskloom.sources.tables import read_applications
from tests.odd_rows import EDGE_CASE_LEVELS
from tests.support import to_pandas, collect_sorted_rows


def test_vocabulary_round_trips_and_encodes_unseen_levels_as_zeros(
    spark, table, tmp_path
):
    train_df = table(
        "b string, a string", [(level, None) for level in EDGE_CASE_LEVELS]
    )
    encoding.save_vocabulary(
        spark, encoding.fit_vocabulary(train_df, ["b", "a"]), str(tmp_path)
    )
    vocabulary = encoding.load_vocabulary(spark, str(tmp_path))
    assert list(vocabulary.items()) == [("b", sorted(EDGE_CASE_LEVELS)), ("a", [])]
    test_df = table("b string, a string", [("é", "x"), ("unseen", None), (None, None)])
    encoded_df, indicator_columns = encoding.one_hot(test_df, vocabulary)
    assert encoded_df.columns == indicator_columns
    active_features = [
        [feature_name(c) for c in indicator_columns if row[c]]
        for row in encoded_df.collect()
    ]
    assert active_features == [["b_é"], [], []]


def test_oversized_or_ambiguous_vocabularies_are_rejected(spark):
    with pytest.raises(SizeError):
        encoding.fit_vocabulary(
            spark.range(9).selectExpr("string(id) AS c"), ["c"], max_levels=8
        )
    with pytest.raises(DataError):
        encoding.indicators({"a": ["b_c"], "a_b": ["c"]})


def test_frequent_level_threshold_is_exclusive(table):
    df = table("n int, c string", enumerate(["a"] * 3 + ["A"] * 2 + [None] * 5))
    assert collect_sorted_rows(encoding.keep_frequent_levels(df, "c", 2)) == [
        (0, "a"),
        (1, "a"),
        (2, "a"),
    ]


@pytest.mark.parametrize("inline_levels", [0, 10])
def test_target_means_are_out_of_fold(table, inline_levels):
    labelled = [
        ("a", f, y) for f, labels in enumerate([(1, 0), (1, 1), (0, 0)]) for y in labels
    ]
    labelled += [("one fold", 0, 1)] * 6 + [("rare", 1, 1)] * 5 + [(None, 2, 1)] * 9
    target_maps = fit_target_maps(
        table("c string, fold int, target int", labelled), ["c"], 3, min_count=5
    )
    expected = [
        ("a", 0, 0.5),
        ("a", 1, 0.25),
        ("a", 2, 0.75),
        ("a", None, 0.5),
        ("one fold", 0, None),
        ("one fold", None, 1),
        ("rare", 0, None),
        (None, 0, None),
    ]
    df = table("c string, fold int", [row[:2] for row in expected])
    assert (
        collect_sorted_rows(apply_target_maps(df, target_maps, ["c"], inline_levels))
        == expected
    )


def test_out_of_fold_encoding_matches_pandas_reference(spark, data_dir):
    applications = to_pandas(read_applications(spark, data_dir))
    encoded = to_pandas(oof_target_encode(spark, data_dir)).merge(applications)
    train = encoded[encoded.split == "train"]
    assert len(encoded) == len(applications)
    assert encoded.fold.isna().equals(encoded.split == "test")
    for column in TEXT_COLUMNS:
        frequent = train[train.groupby(column)[column].transform("size") > 500]
        for fold, fold_rows in encoded.groupby("fold", dropna=False):
            means = frequent[frequent.fold != fold].groupby(column).target.mean()
            np.testing.assert_allclose(
                fold_rows[f"target_mean_{column}"], fold_rows[column].map(means)
            )


def test_test_split_uses_target_means_of_configured_fold(spark, data_dir):
    encoded = to_pandas(
        add_target_encodings(read_applications(spark, data_dir), test_fold=9)
    )
    last_fold = encoded[encoded.fold == 9]
    assert set(last_fold.split) == {"train", "test"}
    assert last_fold.groupby("code_gender").target_mean_code_gender.nunique().max() == 1
