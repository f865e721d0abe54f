"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random hypervector of +1 and -1. A trigram vector binds (multiplies) its letter
vectors, each rotated by its position, and a text vector bundles (sums) its trigram vectors. A
language prototype is the sum of its training text vectors, and texts are classified by cosine
similarity to the prototypes. Vectors are derived from code points, so no vocabulary is needed and
any script is supported.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    map_texts,
    sum_vectors,
)
from riskloom.llm.tokens import code_points, splitmix64
from riskloom.runtime import collect_bounded

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
_ROWS_PER_BYTE_SUM = 255


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in alphabetical order, each with a unit-length prototype vector."""

    languages: Sequence[str]
    prototypes: np.ndarray


def fit_profiles(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per `lang` from the `text` column. `dimensions` must be a multiple of 64.

    Rows are weighted equally regardless of text length. Rows with a null language or no letters are
    ignored.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_by_language(batch: pa.RecordBatch) -> list:
        languages = batch["lang"].dictionary_encode()
        sums = np.zeros((len(languages.dictionary), dimensions))
        vectors = embed_texts(batch["text"], dimensions)
        for lang_idx, vector in zip(languages.indices.to_numpy(), vectors):
            sums[lang_idx] += vector
        is_nonzero = sums.any(axis=1)
        sums_array = build_list_array(
            sums[is_nonzero].ravel(), [dimensions] * is_nonzero.sum()
        )
        return [languages.dictionary.filter(is_nonzero), sums_array]

    train_df = labelled_docs.filter("lang IS NOT NULL")
    partial_sums = map_texts(
        train_df, ["lang"], sum_by_language, "lang string, vector array<double>"
    )
    rows = sorted(
        collect_bounded(sum_vectors(partial_sums, "lang"), "languages", MAX_LANGUAGES)
    )
    sums = np.array([row.vector for row in rows]).reshape(-1, dimensions)
    prototypes = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return LanguageProfiles([row.lang for row in rows], prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and cosine similarity `score`.

    Ties are broken alphabetically, and negative similarities are clipped to 0. The result is `und`
    with score 0 if `text` is null or has no letters, or if `profiles` is empty. Rows are processed
    independently, so null and duplicate IDs are preserved.
    """

    def predict_language(vector: np.ndarray) -> tuple[str, float]:
        if not (profiles.languages and vector.any()):
            return UNDETERMINED, 0.0
        cosines = profiles.prototypes @ vector
        return profiles.languages[cosines.argmax()], min(max(cosines.max(), 0.0), 1.0)

    def classify_batch(batch: pa.RecordBatch) -> list:
        vectors = embed_texts(batch["text"], profiles.prototypes.shape[1])
        return [batch["doc_id"], *zip(*map(predict_language, vectors))]

    return map_texts(
        docs, ["doc_id"], classify_batch, "doc_id long, lang_pred string, score double"
    )


def embed_texts(texts: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Yield a unit-length vector for each text, or a zero vector if the text has no letters.

    Text is lowercased, and each run of non-letters collapses to one space. A trigram that occurs
    n times has weight round(sqrt(n)), so that a language's most frequent trigrams don't dominate.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codepoints = code_points("".join(padded))
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    alphabet = np.array(
        [ord(" "), *(cp for cp in unique_codepoints if chr(cp).isalpha())]
    )
    codepoint_to_letter = np.zeros(unique_codepoints[-1] + 1, np.int64)
    codepoint_to_letter[alphabet] = np.arange(len(alphabet))
    first, second, third = (
        np.roll(char_hypervectors(alphabet, dimensions), rotation, axis=1)
        for rotation in (2, 1, 0)
    )

    shape = (len(alphabet),) * 3
    for start, end in pairwise(lengths_to_offsets([len(text) for text in padded])):
        letters = codepoint_to_letter.take(codepoints[start:end])
        letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)]
        trigram_ids = (letters[:-2] * len(alphabet) + letters[1:-1]) * len(
            alphabet
        ) + letters[2:]
        trigrams, counts = np.unique(trigram_ids, return_counts=True)
        trigrams = trigrams.repeat(np.rint(np.sqrt(counts)).astype(int))
        vector = np.full(dimensions, float(len(trigrams)))
        for offset in range(0, len(trigrams), _ROWS_PER_BYTE_SUM):
            a, b, c = np.unravel_index(
                trigrams[offset : offset + _ROWS_PER_BYTE_SUM], shape
            )
            # A set bit encodes -1, so the element-wise product is a bitwise XOR.
            trigram_bits = np.unpackbits(first[a] ^ second[b] ^ third[c], axis=1)
            vector -= 2.0 * trigram_bits.sum(axis=0, dtype=np.uint8)
        yield vector / (np.linalg.norm(vector) or 1.0)


def char_hypervectors(codepoints: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom hypervector per code point, bit-packed at eight dimensions per byte."""
    seeds = splitmix64(codepoints.astype(np.uint64))[:, None] + np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return splitmix64(seeds).view(np.uint8)
