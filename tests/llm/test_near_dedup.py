import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm import near_dedup
from riskloom.llm.components import connected_components
from riskloom.llm.jobs import near_duplicate_documents
from riskloom.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskloom.llm.superminhash import SIGNATURE_SIZE, ShingleSets, compute_signatures
from riskloom.llm.tokens import splitmix64
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    brute_force_duplicate_groups,
    reference_connected_components,
    random_text,
    read_table_rows,
    shingles,
)


def sign(shingle_sets: list[np.ndarray]) -> np.ndarray:
    return compute_signatures(
        ShingleSets(
            np.concatenate(shingle_sets), np.array([len(x) for x in shingle_sets])
        )
    )


def test_early_termination_does_not_change_signatures():
    elements = splitmix64(np.arange(70_000, dtype=np.uint64))
    singleton_sigs = sign(np.split(elements[:300], 300))
    assert all(
        sorted(row >> np.uint64(48)) == list(range(SIGNATURE_SIZE))
        for row in singleton_sigs[:5]
    )
    small_sig, head_sig, tail_sig, full_sig = sign(
        [elements[:3], elements[:300], elements[300:], elements]
    )
    assert (small_sig == singleton_sigs[:3].min(axis=0)).all() and (
        head_sig == singleton_sigs.min(axis=0)
    ).all()
    assert (full_sig == np.minimum(head_sig, tail_sig)).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = splitmix64(np.arange(60_000, dtype=np.uint64)).reshape(-1, 60)
    estimates = (sign(list(elements[:, :45])) == sign(list(elements[:, 15:]))).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(table):
    edges = [(n, n + 1) for n in range(150)] + [(900, n) for n in range(200, 350)]
    edges += [(400, 401)] * 2
    components_df = connected_components(
        table("a long, b long", edges), links_per_task=40
    )
    assert dict(components_df.collect()) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


@pytest.mark.parametrize(
    "block_documents, first_pass", [(512, True), (7, True), (7, False)]
)
def test_large_clusters_near_threshold_match_brute_force(
    documents, monkeypatch, block_documents, first_pass
):
    if not first_pass:
        original_followers = near_dedup._followers
        self_as_hub = {"hub": col("node")}
        monkeypatch.setattr(
            near_dedup,
            "_followers",
            lambda *args: original_followers(*args).withColumns(self_as_hub),
        )
    rng = random.Random(0)
    variants = [random_text(90, 0).split()]
    for n in range(150):
        words = list(rng.choice(variants[: 1 + n // 3]))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(90)] = rng.choice(["x", f"edit{n}"])
        variants.append(words)
    shared_prefix_texts = [
        f"{random_text(80, 1)} {random_text(2 + n % 20, 100 + n)}" for n in range(60)
    ]
    sliding_window_texts = [
        " ".join(random_text(400, 2).split()[i : i + 100]) for i in range(0, 300, 8)
    ]
    texts = (
        [" ".join(words) for words in variants]
        + shared_prefix_texts
        + sliding_window_texts
    )
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(texts), SimilaritySettings(block_documents=block_documents)
    )
    actual = dict(groups_df.select("doc_id", "component_id").collect())
    assert actual == brute_force_duplicate_groups(dict(enumerate(texts)), 5, 80)


def test_duplicate_pairs_with_common_prefix_need_no_second_pass(documents, monkeypatch):
    calls = []
    original_spanning_links = near_dedup.spanning_links
    monkeypatch.setattr(
        near_dedup,
        "spanning_links",
        lambda *args: calls.append(args) or original_spanning_links(*args),
    )
    texts = [
        f"{random_text(120, 0)} {random_text(25, 1 + n // 2)} {n}" for n in range(200)
    ]
    groups_df = find_near_duplicate_groups(
        documents(texts), SimilaritySettings(block_documents=10)
    )
    assert all(row.component_id == row.doc_id // 2 * 2 for row in groups_df.collect())
    assert calls[1][0].isEmpty()


def test_handles_edge_case_rows(documents):
    extra_rows = [
        (10, f"{LONG_TEXT} end"),
        (11, "Two words"),
        (12, "two\n WORDS "),
        (13, ""),
        (11, ""),
    ]
    docs_df = documents(EDGE_CASE_DOCUMENTS + extra_rows)
    rows_by_id = {
        row.doc_id: row for row in find_near_duplicate_groups(docs_df).collect()
    }
    assert {n: row.component_id for n, row in rows_by_id.items() if not row.kept} == {
        10: 4,
        12: 11,
    }
    assert [rows_by_id[n].n_shingles for n in (1, 2, 3, 5, 11)] == [0, 0, 0, 3, 1]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {*EDGE_CASE_DOCUMENTS, (11, "Two words"), (13, "")}
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).isEmpty()


def test_job_matches_brute_force(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus_dir, "documents")
    }
    component_ids = brute_force_duplicate_groups(texts, 3, 85)
    expected = [
        (n, len(shingles(texts[n], 3)), component_ids[n], component_ids[n] == n)
        for n in sorted(texts)
    ]
    assert (
        sorted(map(tuple, near_duplicate_documents(spark, corpus_dir).collect()))
        == expected
    )
