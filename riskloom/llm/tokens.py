"""Vectorised tokenisation and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE, _WORD, _MARK = 0, 1, 2
_BYTE_CLASSES = np.array(
    [
        _SPACE if b <= 32 else _WORD if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)
_WHITESPACE_BYTE_CLASSES = np.array(
    [_SPACE if bytes([b]).isspace() else _WORD for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text i are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)


def split_words(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    return _tokenize_bytes(data, offsets, _WHITESPACE_BYTE_CLASSES.take(data))


def split_tokens(texts: pa.Array, infix_chars: bytes = b"") -> Tokens:
    """Lowercase and split into alphanumeric runs and single punctuation marks.

    A character in `infix_chars` is treated as part of a word when it is between two alphanumerics.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    byte_classes = _BYTE_CLASSES.take(data)

    # Classify U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F as punctuation.
    lead_indices = np.flatnonzero(data >= 0xC2)
    two_byte = lead_indices[data[lead_indices] == 0xC2]
    three_byte = lead_indices[
        np.isin(data[lead_indices], (0xE2, 0xE3)) & (data[lead_indices + 1] == 0x80)
    ]
    byte_classes[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = _MARK

    for char in infix_chars:
        indices = np.flatnonzero(data == char)
        indices = indices[~np.isin(indices, offsets) & ~np.isin(indices + 1, offsets)]
        byte_classes[
            indices[
                (byte_classes[indices - 1] == _WORD)
                & (byte_classes[indices + 1] == _WORD)
            ]
        ] = _WORD
    return _tokenize_bytes(data, offsets, byte_classes)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_string())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with one bijective SplitMix64 step (Steele et al., 2014)."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _tokenize_bytes(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> Tokens:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[:-1] |= (byte_classes == _MARK) & (data & 0xC0 != 0x80)
    is_boundary[offsets] = True
    span_offsets = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[span_offsets[:-1]] != _SPACE)
    encoded = (
        strings_from_bytes(data, span_offsets).take(token_indices).dictionary_encode()
    )
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        span_offsets[token_indices].searchsorted(offsets),
    )
