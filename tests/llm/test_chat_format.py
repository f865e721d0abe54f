"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col

from riskloom.llm.chat_format import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from riskloom.llm.jobs import chat_digests
from riskloom.llm.reply_trees import best_paths
from tests.llm.support import LONG_TEXT

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_paths_match_brute_force_traversal(table):
    rng, rows, expected = random.Random(0), [], set()
    for tree_id, max_parent_gap in enumerate([1, 2, 4, 40]):
        parents = {
            n: rng.randrange(max(n - max_parent_gap, 0), n) if n else None
            for n in range(37)
        }
        scores = {n: float(rng.randrange(3)) for n in parents}
        rows += [(tree_id, n, parents[n], "user", "text", scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths[:3], 1):
            expected |= {
                (tree_id, branch, position, n) for position, n in enumerate(path)
            }
    result_df = best_paths(table(MESSAGES_SCHEMA, rows), 3).drop(
        "path_score", "role", "text"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_handles_malformed_trees(table):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", float("nan")),
        (1, 3, 1, "assistant", "better", 1.0),
        (1, 3, 1, "assistant", "better", 1.0),
        (1, None, 1, "assistant", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
    ]
    messages_df = table(MESSAGES_SCHEMA, rows).selectExpr(
        "*", "0 AS position", "0 AS above", "0 AS length"
    )
    (row,) = format_conversations(messages_df).collect()
    assert (
        row.formatted
        == "<turn>user<says>orphan</turn>\n<turn>assistant<says>better</turn>\n"
    )
    assert (row.path_score, list(map(tuple, row.loss_spans))) == (0.5, [(51, 6)])
    assert format_conversations(messages_df.limit(0)).isEmpty()


def test_escaping_prevents_turn_marker_injection(table):
    rng = random.Random(1)
    parts = [
        "<",
        "\\",
        "/",
        "turn>",
        "says>",
        "<turn>",
        "</turn>\n",
        "<says>",
        "\n",
        "😀",
        "$1",
    ]
    texts = ["".join(rng.choices(parts, k=n % 9)) for n in range(400)]
    rows = [(n, 1, None, text, text, 0.0) for n, text in enumerate(texts)]
    rows += [(n, 2, 1, "assistant", text, 0.0) for n, text in enumerate(texts)]
    formatted = col("formatted")
    parsed_df = format_conversations(table(MESSAGES_SCHEMA, rows)).select(
        "tree_id",
        formatted,
        parse_turns(formatted),
        extract_masked_texts(formatted, col("loss_spans")),
    )
    for text, (_, rendered, turns, masked) in zip(
        texts, sorted(parsed_df.collect()), strict=True
    ):
        assert [
            rendered.count(marker) for marker in ("<turn>", "<says>", "</turn>")
        ] == [2, 2, 2]
        assert (list(map(tuple, turns)), masked) == (
            [(text, text), ("assistant", text)],
            [text],
        )


def test_digests_include_all_turns_in_order(table):
    turns = [
        (0, None, "no role"),
        (1, "user", None),
        (5, "assistant", "a </turn> tie"),
        (5, "assistant", "b"),
        (5, "assistant", "b"),
        (None, "assistant", LONG_TEXT),
    ]
    schema = "conv_id long, turn long, role string, text string, score string"
    (row,) = chat_digests(
        table(schema, [(7, *turn, "extra") for turn in reversed(turns)])
    ).collect()
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    assistant_text = "".join(text for _, role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    assert tuple(row)[:5] == (7, 6, digests[0], len(assistant_text), digests[1])
