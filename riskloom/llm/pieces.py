"""SentencePiece BPE encoding and decoding that matches the `sentencepiece` library's output.

The library is only used on the driver, to load the model file. The vocabulary is serialized with
the tasks, which encode using a prefix table. No step requires a shuffle. Rows are processed
independently, so null and duplicate document ids pass through unchanged.
"""

import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import lengths_to_offsets, build_list_array, map_texts
from riskloom.llm.prefix_table import BoundedCache, PrefixTableEncoder
from riskloom.llm.tokens import code_points, strings_from_bytes, utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_SLICE_BYTES = 1 << 20
_SPACE_SYMBOL = "▁"
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")
_PROBE_TEXT = (
    " Unaltered  ﬁne text,\twith 1234 uncharacteristically rare \U00013000 signs "
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the whitespace symbol replaced by a plain space."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: Sequence[int]
    surfaces: Sequence[bytes]
    """The decoded bytes for each token id."""


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    The model must be BPE with byte fallback and apply no normalisation other than prepending a
    space. Raises `ValueError` if our encoding of a probe text differs from the library's.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    ids, surfaces = {}, []
    for token_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token_id).replace(_SPACE_SYMBOL, " ")
        if processor.is_byte(token_id):
            surfaces.append(bytes([int(piece.strip("<>"), 16)]))
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        else:
            ids[piece] = token_id
            surfaces.append(piece.encode())
    scores = {piece: processor.get_score(token_id) for piece, token_id in ids.items()}
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    model = PieceModel(ids, scores, byte_ids, surfaces)
    if PieceCodec(model).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{path} isn't a merge-type model with byte fallback and no normalisation"
        )
    return model


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full `text`, without BOS/EOS. Null gives no ids."""
    codec = PieceCodec(model)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], codec.encode(batch["text"])]

    return map_texts(docs, ["doc_id"], encode_batch, _ENCODED_SCHEMA, _SLICE_BYTES)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id` and the `text` decoded from each row's `ids`.

    Nulls and control ids produce no output, and each invalid UTF-8 byte is replaced with U+FFFD.
    An id outside the vocabulary raises an error.
    """
    codec = PieceCodec(model)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    non_null_ids = expr("coalesce(array_compact(ids), array())")
    return encoded.select("doc_id", decode_udf(non_null_ids).alias("text"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return the `encode` output plus `decoded`, the text a model will see, in a single pass."""
    codec = PieceCodec(model)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        ids = codec.encode(batch["text"])
        return [batch["doc_id"], ids, codec.decode(ids)]

    return map_texts(
        docs,
        ["doc_id"],
        round_trip_batch,
        f"{_ENCODED_SCHEMA}, decoded string",
        _SLICE_BYTES,
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily, inside the task."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Texts are split between any two characters that are never adjacent in a piece, and each
        distinct segment is encoded only once.
        """
        normalised = [
            text and " " + text.replace(_SPACE_SYMBOL, " ")
            for text in texts.to_pylist()
        ]
        concatenated = "".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        alphabet_index, can_merge = self._joins
        char_indices = alphabet_index.take(code_points(concatenated), mode="clip")
        is_boundary = np.ones(len(concatenated) + 1, bool)
        is_boundary[1:-1] = ~can_merge.take(
            char_indices[:-1] * len(can_merge) + char_indices[1:]
        )
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        data = np.frombuffer(concatenated.encode() + b" ", np.uint8)
        segments = strings_from_bytes(
            data, np.flatnonzero(data & 0xC0 != 0x80)[boundaries]
        ).dictionary_encode()
        distinct_encodings = map(
            self._packed_ids.__getitem__, segments.dictionary.to_numpy(False)
        )
        packed = pa.array(list(distinct_encodings), pa.large_binary()).take(
            segments.indices
        )
        id_bytes, byte_offsets = utf8_bytes(packed.view(pa.large_string()))
        return build_list_array(
            id_bytes.view(np.int32),
            np.diff(byte_offsets[boundaries.searchsorted(text_offsets)]) // 4,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array([self._text(ids.values) for ids in id_lists], pa.string())

    def _text(self, ids: pa.Array) -> str:
        surfaces = self._surfaces.take(ids)
        lengths = pc.binary_length(surfaces).to_numpy()
        if not lengths.any():
            return ""
        raw = surfaces.buffers()[2].to_pybytes()
        end_offsets = np.cumsum(lengths)
        # Decode each span separately: bytes on either side of a control id don't form a character.
        spans = pairwise([0, *end_offsets[lengths == 0], end_offsets[-1]])
        text = "".join(_decode_bytes(raw[start:end]) for start, end in spans)
        first_id = ids[int(np.flatnonzero(lengths)[0])].as_py()
        return text.removeprefix(" ") if first_id in self._piece_ids else text

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        return BoundedCache(
            partial(
                _encode_to_bytes, self._model, PrefixTableEncoder(self._model.scores)
            )
        )

    @cached_property
    def _joins(self) -> tuple[np.ndarray, np.ndarray]:
        """Each code point's alphabet index, and a matrix of the index pairs adjacent in any piece."""
        bigrams = {a + b for piece in self._model.ids for a, b in pairwise(piece)}
        bigram_code_points = code_points("".join(bigrams))
        alphabet = np.unique(bigram_code_points)
        alphabet_index = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        alphabet_index[alphabet] = np.arange(1, len(alphabet) + 1)
        can_merge = np.zeros((len(alphabet) + 1,) * 2, bool)
        can_merge[
            alphabet_index[bigram_code_points[0::2]],
            alphabet_index[bigram_code_points[1::2]],
        ] = True
        return alphabet_index, can_merge

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.binary())

    @cached_property
    def _piece_ids(self) -> set[int]:
        return set(self._model.ids.values())


def _encode_to_bytes(
    model: PieceModel, encoder: PrefixTableEncoder, part: str
) -> bytes:
    """Encode a segment as packed 32-bit ids, using byte fallback for out-of-vocabulary characters."""
    if part[0] not in model.ids:
        return array("i", [model.byte_ids[byte] for byte in part.encode()]).tobytes()
    return array("i", [model.ids[piece] for piece in encoder.split(part)]).tobytes()


def _decode_bytes(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )
