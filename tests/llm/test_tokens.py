import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.batches import map_texts
from riskloom.llm.tokens import Tokens, split_tokens, split_words


def to_token_lists(tokens: Tokens) -> list[list[str]]:
    flat_tokens = tokens.vocabulary.take(tokens.ids).to_pylist()
    return [
        flat_tokens[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


@given(st.lists(st.text("aZÄ \t\n\x0b\x1c\xa0.😀"), min_size=1, max_size=5))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    lowered = [text.encode().lower().decode() for text in texts]
    sliced = pa.array(["skipped", *texts])[1:]
    assert to_token_lists(split_words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", x) for x in lowered
    ]


def test_punctuation_is_tokenized_separately_unless_masking_a_letter():
    texts = pa.array(["«Él» said: “Sh*t!”", "", "a*", "b x!!y"])
    assert to_token_lists(split_tokens(texts, b"*!")) == [
        ["«", "él", "»", "said", ":", "“", "sh*t", "!", "”"],
        [],
        ["a", "*"],
        ["b", "x", "!", "!", "y"],
    ]


def test_map_texts_slices_on_row_boundaries_and_replaces_invalid_utf8(spark):
    docs = spark.range(50, numPartitions=1).selectExpr(
        "id", "string(X'61FF62') AS text"
    )

    def add_batch_size(batch):
        return [batch["text"], [len(batch)] * len(batch)]

    rows = map_texts(
        docs, [], add_batch_size, "text string, rows int", slice_bytes=25
    ).collect()
    assert [tuple(row) for row in rows] == [("a�b", 5)] * 50
