"""Jobs that run the LLM operators on the corpus tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Outputs contain hashes instead of
long texts and ID lists, so that two runs or two implementations are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, length

from riskloom.llm import pieces
from riskloom.llm.chat_format import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from riskloom.llm.decontamination import flag_contaminated
from riskloom.llm.language_id import fit_profiles, identify_languages
from riskloom.llm.line_dedup import LineIndex
from riskloom.llm.near_dedup import SimilaritySettings, find_near_duplicate_groups
from riskloom.llm.neighbours import build_index, nearest_neighbours
from riskloom.llm.pseudo_likelihood import fit_language_model, score_corpus
from riskloom.llm.reply_trees import to_reply_chains
from riskloom.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from riskloom.sources.storage import resolve_output_dir
from riskloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the corpus tables with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose ID is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(f"vec_id % {query_every} = 0"), k
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its IDs and text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pieces.round_trip(docs, pieces.load_model(model_path)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each document."""
    return score_corpus(
        fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    )


REPEATED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def repeated_line_removal(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add the documents to a line index (new by default) and report per-document dedup results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index = LineIndex(spark, resolve_output_dir(spark, index_dir)).insert(docs)
    return index.deduplicate(docs).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` marks the 25% excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return counts and hashes of the parsed turns and loss-masked text.

    `conversations` has the columns `conv_id`, `turn`, `role` and `text`.
    """
    text = col("formatted")
    parsed_df = format_conversations(to_reply_chains(conversations)).select(
        col("tree_id").alias("conv_id"),
        parse_turns(text).alias("turns"),
        array_join(extract_masked_texts(text, col("loss_spans")), "").alias("trained"),
        length(text).cast("long").alias("formatted_chars"),
    )
    turns_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_expr}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding a 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with `toxicity_model`. `held_out` marks those excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets are at least 85% similar."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilaritySettings(shingle_words=3, percent=85)
    ).drop("n_rows")


def _is_in_fold(fold: int, of: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
