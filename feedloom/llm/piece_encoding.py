"""SentencePiece encoding with byte offsets into the original text, and decoding.

Texts are normalized here using the model's compiled character map, tracking the source offset of each byte
(see `piece_normalizer`). The sentencepiece library only segments the normalized words, with results cached per
task, and piece boundaries are mapped back to source offsets through that alignment. No shuffle is required.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedloom.llm.corpus import select_texts
from feedloom.llm.piece_normalizer import SPACE_MARK, AligningNormalizer
from feedloom.llm.steps import list_array, slice_text_batches, get_utf8_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 512 * 1024
_MAX_CACHED_WORDS = 600_000
# Safe as a delimiter because this byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"

# Protobuf field numbers and enum values for the model file and its trainer and normalizer specs.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
_VARINT, _FIXED64, _BYTES, _FIXED32 = 0, 1, 2, 5


def resolve_model_path(folder: str | None = None, name: str = DEFAULT_MODEL) -> str:
    """Return the path of a model file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
        if data[pos - 1] < 0x80:
            return value, pos


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a dict keyed by field number, keeping the last value of each field."""
    fields, pos = {}, 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            fields[field_number], pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == _BYTES
                else ({_FIXED64: 8, _FIXED32: 4}[wire_type], pos)
            )
            fields[field_number], pos = message[pos : pos + length], pos + length
    return fields


def _disable_normalization(model: bytes) -> bytes:
    """Append a no-op normalizer spec to the model. In protobuf, later fields override earlier ones."""
    normalizer_spec = bytes(
        [
            _CHARACTER_MAP * 8 + _BYTES,
            0,
            _ADD_DUMMY_PREFIX * 8,
            0,
            _REMOVE_EXTRA_SPACES * 8,
            0,
        ]
    )
    return (
        model
        + bytes([_NORMALIZER * 8 + _BYTES, len(normalizer_spec)])
        + normalizer_spec
    )


class _Encoder:
    """Offset-tracking encoder that is built once and shipped to tasks. Roughly the size of the model file."""

    def __init__(self, model: bytes):
        fields = _fields(model)
        trainer_spec = _fields(fields.get(_TRAINER, b""))
        normalizer_spec = _fields(fields.get(_NORMALIZER, b""))
        character_map = normalizer_spec.get(_CHARACTER_MAP, b"")
        if (
            not trainer_spec.get(_BYTE_FALLBACK)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normalizer_spec.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "Offsets need a model with byte fallback that marks the starts of words."
            )
        if character_map and _USER_SYMBOLS in trainer_spec:
            raise ValueError(
                "Offsets are not supported for a model with both a character map and user symbols."
            )
        self.normalizer = AligningNormalizer(
            character_map,
            bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, 1)),
            bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, 1)),
        )
        self.segmenter = SentencePieceProcessor(
            model_proto=_disable_normalization(model)
        )
        ids = list(range(self.segmenter.vocab_size()))
        pieces = self.segmenter.id_to_piece(ids)
        self.piece_bytes = np.where(
            self.segmenter.is_byte(ids), 1, [len(piece.encode()) for piece in pieces]
        )
        # BPE merges never cross a word boundary unless some piece has a space mark after another character, and
        # never cross an out-of-vocabulary character, so such a character can be used to separate words.
        cross_word_pattern = re.compile(
            f"[^{SPACE_MARK.decode()}]{SPACE_MARK.decode()}"
        )
        self.barrier = bytes(
            sorted(set(range(ord(" "))) - set("".join(pieces).encode()))[:1]
        )
        self.by_word = (
            trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
            and self.barrier
            and not any(map(cross_word_pattern.search, pieces))
        )
        self.known_words: dict[bytes, bytes] = {}

    def _ids(self, normalized: bytes) -> np.ndarray:
        return np.array(self.segmenter.encode(normalized), np.int32)

    def _learn(self, words: list[bytes]) -> None:
        """Cache the token ids of `words`. They are batched into one call because per-call overhead dominates."""
        ids = self._ids(self.barrier.join([*words, b""]))
        separator_indices = np.searchsorted(
            self.piece_bytes.take(ids).cumsum(),
            np.cumsum([len(word) + 1 for word in words]),
        )
        packed_ids, start = ids.tobytes(), 0
        for word, end in zip(words, (separator_indices * ids.itemsize).tolist()):
            self.known_words[word], start = packed_ids[start:end], end + ids.itemsize

    def _segment(self, normalized: bytes) -> np.ndarray:
        if not self.by_word:
            return self._ids(normalized)
        # Keep consecutive space marks attached to the following word.
        words = (
            normalized.replace(SPACE_MARK, _SPLIT_MARKER + SPACE_MARK)
            .replace(SPACE_MARK + _SPLIT_MARKER, SPACE_MARK)
            .split(_SPLIT_MARKER)
        )
        if len(self.known_words) > _MAX_CACHED_WORDS:
            self.known_words.clear()
        if uncached_words := list(set(words).difference(self.known_words)):
            self._learn(uncached_words)
        return np.frombuffer(b"".join(map(self.known_words.get, words)), np.int32)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the byte offsets of the token boundaries in `text`."""
        normalized, source_offsets = self.normalizer.normalize(text)
        ids = self._segment(normalized)
        boundaries = np.zeros(len(ids) + 1, np.intp)
        self.piece_bytes.take(ids).cumsum(out=boundaries[1:])
        return ids, source_offsets.take(boundaries)


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: _Encoder,
    decoder: SentencePieceProcessor | None,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids, offsets = zip(*map(encoder.encode, get_utf8_texts(batch)))
        columns = {
            "doc_id": batch["doc_id"],
            "ids": list_array(ids),
            "offsets": list_array(offsets),
        }
        if decoder is not None:
            columns["decoded"] = pa.array(
                [decoder.decode(row) for row in ids], pa.string()
            )
        yield pa.record_batch(columns)


def encode(docs: DataFrame, model_file: str, with_decoded: bool = False) -> DataFrame:
    """Encode each text, matching the sentencepiece library's output without BOS/EOS ids or sampling.

    Returns `doc_id`, `ids` and `offsets`: piece i covers bytes `offsets[i]` to `offsets[i + 1]` (exclusive) of
    the original UTF-8 text. If one character produces several pieces, the last gets its span and the others get
    empty spans. `with_decoded` adds a `decoded` column containing the text decoded from the ids.

    Produces one output row per input row, including duplicates and rows with a null `doc_id`. Null or empty text
    yields no token ids, and long texts are not truncated. Other columns are ignored, and empty input gives empty
    output. `model_file` is read on the driver and shipped with the tasks.
    """
    model = Path(model_file).read_bytes()
    decoder = SentencePieceProcessor(model_proto=model) if with_decoded else None
    schema = (
        "doc_id bigint, ids array<int>, offsets array<int>"
        + ", decoded string" * with_decoded
    )
    return select_texts(docs).mapInArrow(
        partial(_encode_batches, encoder=_Encoder(model), decoder=decoder), schema
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: SentencePieceProcessor
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            decoder.decode(ids.values.drop_null().to_numpy()) if ids.is_valid else ""
            for ids in batch["ids"]
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
        )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` and return `doc_id` and `text`. Null elements are skipped; a null array gives an empty string."""
    decoder = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, decoder=decoder), "doc_id bigint, text string"
    )
