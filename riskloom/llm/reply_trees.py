"""Select the highest-scoring conversations from reply trees.

The messages table has the columns `tree_id`, `message_id`, `parent_id`, `role`, `text` and
`score`. Paths are traversed by pointer doubling: each self-join doubles the distance to the
ancestor a message points to, so a tree of depth d takes log d joins. Those joins carry only ids and
scores; the text is joined back at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from riskloom.sources.storage import materialize

_MESSAGE_KEY = ["tree_id", "message_id"]


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear reply trees.

    Each message's parent is the previous message in its conversation. No rows are dropped. Rows
    with the same turn are ordered by role and text, and null turns sort last.
    """
    order_by = "turn NULLS LAST, coalesce(role, ''), coalesce(text, '')"
    return conversations.selectExpr(
        "conv_id AS tree_id",
        f"row_number() OVER (PARTITION BY conv_id ORDER BY {order_by}) AS message_id",
        "role",
        "text",
    ).selectExpr("*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score")


def best_paths(messages: DataFrame, max_paths: int = 1) -> DataFrame:
    """Return the messages on the top `max_paths` root-to-leaf paths of each tree.

    The output columns are `tree_id`, `branch` (the path's 1-based rank), `path_score` (the mean
    score of its messages), `position` (0 at the root), `message_id`, `role` and `text`. Ties are
    broken by longer path, then by smaller leaf id.

    Null and NaN scores count as 0. A message whose parent is null or missing is a root. Messages
    with a null tree or message id, and those in or below a cycle, are excluded. Rows with duplicate
    ids are deduplicated by keeping the first in order of parent, score, role and text.
    """
    valid_messages = messages.filter(
        "tree_id IS NOT NULL AND message_id IS NOT NULL"
    ).selectExpr(
        *_MESSAGE_KEY,
        "parent_id",
        "coalesce(nanvl(double(score), 0D), 0D) AS score",
        "role",
        "text",
    )
    edges = _deduplicate_messages(valid_messages, "parent_id", "score")
    jump_tables = _build_jump_tables(
        edges.selectExpr(
            *_MESSAGE_KEY, "parent_id AS above", "score AS total", "1L AS length"
        )
    )

    parents = (
        jump_tables[0]
        .filter("above IS NOT NULL")
        .selectExpr("tree_id", "above AS message_id")
    )
    order_by = "total / length DESC, length DESC, message_id"
    paths = (
        jump_tables[-1]
        .filter("above IS NULL")
        .join(parents.distinct(), _MESSAGE_KEY, "left_anti")
        .selectExpr(
            *_MESSAGE_KEY,
            f"row_number() OVER (PARTITION BY tree_id ORDER BY {order_by}) AS branch",
            "total / length AS path_score",
            "length - 1 AS position",
        )
        .filter(f"branch <= {max_paths}")
    )

    # Expand each path from its leaf, longest jumps first, by adding each message's jump target.
    for jump_table in reversed(jump_tables[:-1]):
        jumps = jump_table.filter("above IS NOT NULL").select(
            *_MESSAGE_KEY, "above", "length"
        )
        paths = paths.join(jumps, _MESSAGE_KEY, "left").selectExpr(
            *("tree_id", "branch", "path_score"),
            """inline(array(
                struct(message_id, position),
                struct(above AS message_id, position - length AS position)
            ))""",
        )
        paths = paths.filter("position >= 0")

    contents = _deduplicate_messages(
        valid_messages, "parent_id", "score", "role", "text"
    )
    return paths.join(contents, _MESSAGE_KEY).select(
        "tree_id", "branch", "path_score", "position", "message_id", "role", "text"
    )


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Build one jump table per round of pointer doubling.

    Table k sums the scores of each message and up to 2^k - 1 ancestors, and stores the next
    ancestor in `above`. In the last table, `above` is null if and only if the message has a root.
    """
    tables = [materialize(edges)]
    prev_unresolved = None
    while (unresolved := tables[-1].filter("above IS NOT NULL").count()) not in (
        0,
        prev_unresolved,
    ):
        current = tables[-1]
        ancestors = current.toDF(
            "tree_id", "above", "further", "more_total", "more_length"
        )
        # Both sides are materialized, so Spark can split partitions skewed by a message with many
        # replies.
        doubled = (
            current.filter("above IS NOT NULL")
            .join(ancestors, ["tree_id", "above"], "left")
            .selectExpr(
                *_MESSAGE_KEY,
                "further AS above",
                "total + coalesce(more_total, 0) AS total",
                "length + coalesce(more_length, 0) AS length",
            )
        )
        tables.append(materialize(doubled.union(current.filter("above IS NULL"))))
        prev_unresolved = unresolved
    return tables


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    min_struct = F.min(struct(*columns)).alias("least")
    return (
        messages.groupBy(*_MESSAGE_KEY).agg(min_struct).select(*_MESSAGE_KEY, "least.*")
    )
