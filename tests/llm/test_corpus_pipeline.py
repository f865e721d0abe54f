import corpus_pipeline
from riskloom.llm import pieces
from riskloom.llm.jobs import read_corpus_table
from riskloom.sources.storage import materialize
from tests.llm.support import (
    brute_force_duplicate_groups,
    read_table_rows,
    reference_remove_repeated_lines,
)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    stage_dfs = [read_corpus_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    for docs_df in stage_dfs[1:-1]:
        assert docs_df.dtypes == stage_dfs[0].dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
    stage_dfs[-1] = pieces.decode(stage_dfs[-1], pieces.load_model())
    raw, non_toxic, line_deduped, near_deduped, decontaminated, decoded = (
        dict(docs_df.select("doc_id", "text").collect()) for docs_df in stage_dfs
    )

    labels = read_table_rows(corpus_dir, "labels")
    misclassified = [
        row for row in labels if row["toxic"] == (row["doc_id"] in non_toxic)
    ]
    assert len(misclassified) <= 0.02 * len(labels) and non_toxic.items() < raw.items()
    expected_texts = reference_remove_repeated_lines(
        list(non_toxic.values()), list(non_toxic.values()), 10
    )
    assert line_deduped == {
        n: text for n, text in zip(non_toxic, expected_texts) if text.strip()
    }
    assert near_deduped == {
        n: line_deduped[n]
        for n in brute_force_duplicate_groups(line_deduped, 5, 80).values()
    }
    items = [item["text"] for item in read_table_rows(corpus_dir, "benchmark")]
    assert decontaminated == {
        n: text for n, text in near_deduped.items() if not any(x in text for x in items)
    }
    assert decoded == decontaminated


def test_edge_case_rows_pass_through_all_stages(spark, corpus_dir, odd_documents):
    docs_df = odd_documents.selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert sorted((row.doc_id for row in docs_df.collect()), key=str) == [
        -7,
        1,
        2,
        3,
        4,
        5,
        None,
    ]


def test_empty_input_returns_empty_result(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, corpus_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
