"""Shingle sets and SuperMinHash signatures (Ertl, 2017), computed per batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.tokens import hash_strings, splitmix64, split_words

SIGNATURE_SIZE = 256
_BATCH_ELEMENTS = 1 << 16
_RANK_SHIFT = np.uint64(48)
_EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated into one flat array."""

    elements: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set. Equal sets have equal hashes."""
        bounds = pairwise(lengths_to_offsets(self.sizes))
        return [
            xxhash.xxh3_128_digest(self.elements[start:end]) for start, end in bounds
        ]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return the distinct hashed word n-grams of each text, where n is `shingle_size`.

    A text with fewer words yields a single shingle, and a text with no words yields an empty set.
    """
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary)[words.ids]
    padded = np.insert(hashes, words.bounds[1:].repeat(shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = splitmix64(shingles ^ padded[offset:][: len(shingles)])

    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    sets = [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]
    return ShingleSets(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


def compute_signatures(sets: ShingleSets) -> np.ndarray:
    """Compute the SuperMinHash signatures, one row per set.

    Two signatures match in a given slot with probability equal to the sets' Jaccard similarity.

    Each element generates its own random permutation of the slots. Its hash value for a slot is the
    slot's rank in that permutation plus a random fraction, and each slot keeps the minimum. Since
    an element can fill only one slot per rank, the minima come from more distinct elements than
    with independent hash functions, which lowers the variance.
    """
    signatures = np.full((len(sets.sizes), SIGNATURE_SIZE), _EMPTY_SLOT, np.uint64)
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    for start in range(0, len(set_ids), _BATCH_ELEMENTS):
        batch = slice(start, start + _BATCH_ELEMENTS)
        first, last = set_ids[batch][[0, -1]]
        _fill_signature_slots(
            signatures[first : last + 1], sets.elements[batch], set_ids[batch] - first
        )
    return signatures


def rows_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate is at most `max_miss_rate`.

    A false negative is a pair with the given `similarity` that shares no band. Falls back to 1.
    """
    valid_sizes = (
        rows
        for rows in range(1, SIGNATURE_SIZE + 1)
        if (1 - similarity**rows) ** (SIGNATURE_SIZE // rows) <= max_miss_rate
    )
    return max(valid_sizes, default=1)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of `band_size` slots, together with its index, to an LSH bucket key."""
    num_bands = SIGNATURE_SIZE // band_size
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(band_size):
        keys = splitmix64(keys ^ signatures[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)


def _fill_signature_slots(
    signatures: np.ndarray, rng_states: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update `signatures` in place with a Fisher-Yates shuffle vectorised over all elements.

    An element stops early once it can no longer lower any slot of its set's signature.
    """
    permutations = np.tile(np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(rng_states))
    offsets = np.arange(len(rng_states)) * SIGNATURE_SIZE
    for rank in range(SIGNATURE_SIZE):
        lower_bound = np.uint64(rank) << _RANK_SHIFT
        is_active = (signatures.max(axis=1) >= lower_bound)[set_ids]
        rng_states = rng_states[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
        if not len(rng_states):
            return
        rng_states = splitmix64(rng_states)
        swap_indices = (
            offsets
            + rank
            + (rng_states % np.uint64(SIGNATURE_SIZE - rank)).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        hash_values = lower_bound | rng_states >> (np.uint64(64) - _RANK_SHIFT)
        np.minimum.at(
            signatures.reshape(-1), set_ids * SIGNATURE_SIZE + slots, hash_values
        )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
