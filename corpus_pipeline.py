"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input schema. Stages that run Python on executors limit the session's Arrow batch size
to `ARROW_BATCH_BYTES`, which does not affect results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm import pieces
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jobs import read_corpus_table, toxicity_model
from riskloom.llm.line_dedup import LineIndex
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic
from riskloom.sources.storage import materialize, create_scratch_dir

# The JVM and its Python workers each hold off-heap copies of a batch and retain that memory.
ARROW_BATCH_BYTES = 4 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in `sf_dir`."""
    _set_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that occur in ten or more documents, and any documents left blank as a result."""
    _set_arrow_batch_size(spark)
    index = LineIndex(spark, create_scratch_dir(spark)).insert(docs)
    return index.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates (5-word shingle similarity >= 80%)."""
    _set_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece token `ids` and token count `n_tokens` for each `doc_id`."""
    _set_arrow_batch_size(spark)
    return pieces.encode(docs, pieces.load_model()).selectExpr(
        "*", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _set_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
