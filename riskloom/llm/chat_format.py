r"""A reversible chat template with a loss mask.

Each turn is serialized as `<turn>role<says>text</turn>` followed by a newline. If a role or text
contains one of these three markers, it is escaped with a backslash after the opening bracket:
`</turn>` becomes `<\/turn>`, which itself becomes `<\\/turn>`. This prevents message text from
injecting a turn and leaves all other backslashes unchanged.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from riskloom.llm.reply_trees import best_paths

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
TRAINED_ROLES = ("assistant",)
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:/?turn|says)>)"


def format_conversations(
    messages: DataFrame, branches: int = 1, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Format each of the reply trees' `best_paths` as one conversation.

    Returns `tree_id`, `branch`, `path_score`, the `formatted` text and `loss_spans`. The spans give
    the 0-based `start` and `length`, in code points, of each message from `trained_roles`, in
    order. Null roles and texts are treated as empty. Each conversation must fit in a single row.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turns = best_paths(messages, branches).select(
        *("tree_id", "branch", "path_score", "position"),
        role.isin(*trained_roles).alias("trained"),
        concat(lit(OPEN), escape_markers(role), lit(SAYS)).alias("head"),
        escape_markers(text).alias("body"),
    )
    window = Window.partitionBy("tree_id", "branch").orderBy("position")
    end = F.sum(length("head") + length("body") + len(CLOSE)).over(window) - len(CLOSE)
    span = struct((end - length("body")).alias("start"), length("body").alias("length"))
    turn = struct(
        "position",
        concat("head", "body", lit(CLOSE)).alias("written"),
        when(col("trained"), span).alias("span"),
    )
    return (
        turns.select("tree_id", "branch", "path_score", turn.alias("turn"))
        .groupBy("tree_id", "branch", "path_score")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .selectExpr(
            *("tree_id", "branch", "path_score"),
            "array_join(turns.written, '') AS formatted",
            "array_compact(turns.span) AS loss_spans",
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, SAYS, 1), OPEN, -1)
        text = substring_index(turn, SAYS, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract the original text for each span in the loss mask."""

    # Spark's substring rescans code points from the start, which is quadratic in the turn count.
    @arrow_udf("array<string>")
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        substrings = [
            [text[span["start"] : span["start"] + span["length"]] for span in mask]
            for text, mask in zip(texts.to_pylist(), masks.to_pylist())
        ]
        return pa.array(substrings, pa.list_(pa.string()))

    return transform(slice_spans(formatted, spans), unescape)


def escape_markers(text: Column) -> Column:
    """Escape any template markers in the text."""
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse `escape_markers`."""
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")
