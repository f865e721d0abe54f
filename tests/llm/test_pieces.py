import hashlib
import os
import weakref
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm import pieces
from riskloom.llm.jobs import piece_round_trip
from riskloom.llm.prefix_table import PrefixTableEncoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_table_rows

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "\n",
    "\r\n",
    *"▁ the ing aaaa == <s> <0x41> �".split(),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{pieces.DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def codec(model):
    return pieces.PieceCodec(model)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("ab"),
)
def test_prefix_table_matches_reference_bpe_for_any_vocabulary(merge_scores, text):
    parts = list(text)
    while pairs := [
        (-merge_scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(parts))
        if a + b in merge_scores
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert PrefixTableEncoder({"a": 0, "b": 0, **merge_scores}).split(text) == parts


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join))
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_encode_matches_sentencepiece_for_adjacent_piece_pairs(codec, library, model):
    texts = [a + b for a, b in pairwise(model.ids)] + [" " * n + "x" for n in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 28705])
        | st.integers(0, 280)
        | st.integers(0, 31999)
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else ""]


def test_encoder_is_freed_when_unreferenced():
    encoder = PrefixTableEncoder({"a": 0, "aa": 1})
    assert encoder.split("aaa") == ["aa", "a"]
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_edge_case_documents_round_trip(odd_documents, table, model):
    decoded = pieces.decode(pieces.encode(odd_documents, model), model).collect()
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert sorted(map(tuple, decoded), key=str) == sorted(expected, key=str)
    null_ids_df = table("doc_id long, ids array<int>", [(1, None), (2, [None, 272])])
    assert dict(pieces.decode(null_ids_df, model).collect()) == {1: "", 2: "the"}
    assert pieces.encode(odd_documents.limit(0), model).isEmpty()


def test_round_trip_job_digests_match_sentencepiece(spark, corpus_dir, library):
    expected = set()
    for doc in read_table_rows(corpus_dir, "documents"):
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.add((doc["doc_id"], len(ids), *digests))
    assert set(map(tuple, piece_round_trip(spark, corpus_dir).collect())) == expected
