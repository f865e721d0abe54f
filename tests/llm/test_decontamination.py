import pytest

from riskloom.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    flag_contaminated,
)
from riskloom.llm.jobs import benchmark_contamination
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    random_text,
    read_table_rows,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to meet {b}. Then {c} walks {m} {v} more with {d}. "
    "How far has {e} walked when {f} turns back?"
)
ORIGINAL_NAMES = dict(a="Alice", b="Bob", c="Alice", d="Bob", e="Alice", f="Bob")
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    **ORIGINAL_NAMES, n=3, m=5, u="miles", v="miles"
)
CONSISTENT_RENAMES = dict(a="Mei", b="Omar", c="Mei", d="Omar", e="Mei", f="Omar")
INCONSISTENT_RENAMES = dict(a="Mei", b="Omar", c="Ines", d="Raj", e="Tom", f="Zoe")
NEW_VALUES = dict(n="1,200.5", m="seven", u="km", v="km")
NUMBERS = " ".join(map(str, range(100, 120)))
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "Which planet has the largest moon?"),
    (3, NUMBERS),
    (4, "the very"),
    (5, None),
    (None, ""),
]


@pytest.fixture
def benchmark(table):
    return table("item_id long, text string", BENCHMARK)


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(broadcast_bytes=0)])
def test_flags_verbatim_and_reparameterised_copies(documents, benchmark, rules):
    cases = {
        f"{random_text(250, 1)} {BENCHMARK_ITEM} {random_text(9, 2)}": ([1], False),
        QUESTION_TEMPLATE.format(**CONSISTENT_RENAMES, **NEW_VALUES): ([1], True),
        QUESTION_TEMPLATE.format(**CONSISTENT_RENAMES, **NEW_VALUES)
        + BENCHMARK_ITEM: ([1], True),
        QUESTION_TEMPLATE.format(**INCONSISTENT_RENAMES, **NEW_VALUES): ([], False),
        QUESTION_TEMPLATE.format(**dict.fromkeys("abcdef", "Mei"), **NEW_VALUES)[:55]: (
            [],
            False,
        ),
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"): ([1], False),
        f"{LONG_TEXT} {BENCHMARK_ITEM.lower()}": ([1], False),
        " ".join(BENCHMARK_ITEM.split()[:9]): ([], False),
        f"Quiz: which planet has the largest moon? {NUMBERS}": ([2, 3], False),
        " ".join(map(str, range(500, 600))): ([], False),
    }
    rows = (
        flag_contaminated(documents(cases), benchmark, rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.reparameterised) for row in rows] == list(cases.values())
    assert [row.coverage for row in rows] == [float(row.contaminated) for row in rows]


def test_keeps_edge_case_rows_unless_contaminated(documents, benchmark):
    docs_df = documents(
        [*EDGE_CASE_DOCUMENTS, (8, BENCHMARK_ITEM), (8, BENCHMARK_ITEM)]
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert clean_df.count() == len(EDGE_CASE_DOCUMENTS)
    assert drop_contaminated(documents([(None, BENCHMARK_ITEM)]), benchmark).isEmpty()


def test_handles_empty_input(documents, benchmark):
    assert flag_contaminated(documents([]), benchmark).isEmpty()
    assert (
        not flag_contaminated(documents([BENCHMARK_ITEM]), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_job_matches_substring_search_without_python_udfs(spark, corpus_dir, capsys):
    result_df = benchmark_contamination(spark, corpus_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "NestedLoop"))
    items = read_table_rows(corpus_dir, "benchmark")
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc in read_table_rows(corpus_dir, "documents")
        for item in items
        if item["text"] in doc["text"]
    }
    actual = {
        (row.doc_id, item_id) for row in result_df.collect() for item_id in row.item_ids
    }
    assert expected and actual == expected
