import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.jobs import document_languages
from riskloom.llm.language_id import (
    fit_profiles,
    identify_languages,
    char_hypervectors,
    embed_texts,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_table_rows


def test_embedding_is_normalized_sum_of_trigram_hypervectors():
    def encode_trigram(trigram: str) -> np.ndarray:
        signs = 1 - 2.0 * np.unpackbits(
            char_hypervectors(np.array(list(map(ord, trigram))), 128), axis=1
        )
        return np.roll(signs[0], 16) * np.roll(signs[1], 8) * signs[2]

    trigram_sum = sum(
        map(encode_trigram, [" éb", "éb ", "b a", " aa", "aa "])
    ) + 2 * encode_trigram("aaa")
    vector, no_letters_vector = embed_texts(pa.array(["Éb, 12 aaaaaa!", "1 + 2"]), 128)
    assert vector == pytest.approx(trigram_sum / np.linalg.norm(trigram_sum))
    assert not no_letters_vector.any()


def test_held_out_accuracy(spark, corpus_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(corpus_dir, "documents")
    }
    rows = document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_handles_edge_case_rows_and_ties(table, odd_documents):
    tied_text = "the very same row"
    examples = [("zz", tied_text), ("en", tied_text), ("zh", "漢字")]
    examples += [(None, "größe"), ("xx", "12"), ("yy", None)]
    profiles = fit_profiles(table("lang string, text string", examples))
    assert profiles.languages == ["en", "zh", "zz"]
    rows = identify_languages(odd_documents, profiles).collect()
    predicted = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert predicted[1] == predicted[2] == predicted[3] == ("und", 0.0)
    assert (predicted[5][0], predicted[-7][0]) == ("en", "zh")


def test_handles_empty_input(table, documents):
    profiles = fit_profiles(table("lang string, text string", []))
    assert identify_languages(documents(["words"]), profiles).first().lang_pred == "und"
    assert identify_languages(documents([]), profiles).isEmpty()
