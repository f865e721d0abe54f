"""Streaming monitoring of the distribution of model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.aggregates import aggregate
from riskloom.operators.metrics import histogram_bin
from riskloom.sources.layered_tables import LayeredTable
from riskloom.sources.schemas import SPLIT
from riskloom.sources.storage import resolve_output_dir
from riskloom.sources.tables import stream_table
from riskloom.streaming.sinks import start_upsert_stream

_HISTOGRAM_KEY = ("model", SPLIT, "bin")
# The state holds about a hundred rows per model, regardless of input volume.
_STATE_PARTITIONS = 4


def start_score_monitor(
    predictions_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains a prediction histogram for each model and split.

    Each bin stores the row count and mean prediction. 50 bins cover the range 0 to 0.5, and bin 50
    is the overflow bin.
    """
    binned_df = predictions_df.filter("prediction IS NOT NULL").selectExpr(
        "*", f"{histogram_bin('prediction', bins=50, low=0, high=0.5)} AS bin"
    )
    histogram_df = aggregate(
        binned_df,
        _HISTOGRAM_KEY,
        {"n_rows": "count(1)", "mean_prediction": "avg(prediction)"},
    )
    table = score_counts(predictions_df.sparkSession, path)
    return start_upsert_stream(histogram_df, table, interval, _STATE_PARTITIONS)


def score_counts(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table maintained by `start_score_monitor`."""
    return LayeredTable(spark, path, _HISTOGRAM_KEY)


def stream_score_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the histograms with new predictions and return the non-empty bins."""
    path = f"{resolve_output_dir(spark, output_dir)}/score_counts"
    start_score_monitor(
        stream_table(spark, data_dir, "model_predictions"), path
    ).awaitTermination()
    return score_counts(spark, path).read()
