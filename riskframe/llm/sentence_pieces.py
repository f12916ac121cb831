"""Encode documents to SentencePiece ids with the `tokenizers` library, and decode ids back to text."""

import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskframe.llm.arrays import to_list_array, hash_strings, lengths_to_offsets
from riskframe.llm.documents import sanitized_text
from riskframe.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    IDENTITY_NORMALISER_SPEC,
    Piece,
    PieceModel,
)
from riskframe.llm.tasks import append_arrow_columns

# Edge cases where rebuilt tokenizers often diverge: whitespace, control tokens, rare scripts and full-width forms.
PROBE_TEXTS = (
    "",
    " ",
    "Plain words, and 1234.5 numbers.",
    "  two leading, three   inner and one trailing ",
    "tabs\tand\nline ends\r\n",
    *(f"a{' ' * count}b{' ' * count}" for count in range(2, 36)),
    "<s> </s> <unk> <0x41>",
    "na\u00efve \uff21\u2460 \ufb01 \u65e5\u672c\u8a9e \U0001f9ec\U0001f9ec",
)
_CACHE_BYTES = 16 * 2**20


class PieceCodec:
    """A batch encoder and decoder rebuilt from a model file, with `sentencepiece` as its reference implementation."""

    def __init__(self, model_proto: bytes):
        model = PieceModel.parse(model_proto)
        self._content = model_proto
        self._normalizer = model.normalizer()
        self._segmenter = model.segmenter()
        self._by_word = model.keeps_words_apart
        self._trims = model.trims_spaces
        self._adds_prefix = model.adds_prefix
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model.unknown_surface) for piece in model.pieces]
        )
        self._marked = [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        self._audits_by_word = model.merges_within_words
        self._words, self._audited_words = _WordCache(self._encode_words), _WordCache(
            self._segment_as_original
        )

    @classmethod
    def load(cls, path: str) -> "PieceCodec":
        """Load a model file, raising `ValueError` if the two libraries encode any of `PROBE_TEXTS` differently."""
        codec = cls(Path(path).read_bytes())
        for text, ids in zip(
            PROBE_TEXTS, codec.encode(pa.array(PROBE_TEXTS)).to_pylist()
        ):
            if not codec.has_parity(text, ids):
                raise ValueError(
                    f"the model {path} cannot be rebuilt faithfully: the libraries differ on {text!r}"
                )
        return codec

    def __reduce__(self) -> tuple:
        return PieceCodec, (self._content,)

    def has_parity(self, text: str, ids: list[int]) -> bool:
        """Return whether the `sentencepiece` library encodes `text` to the same ids."""
        return self._original.encode(text) == ids

    def audit(self, texts: pa.Array, ids: pa.ListArray) -> list[bool]:
        """Check `has_parity` for each text in a batch.

        If merges cannot cross word boundaries, `sentencepiece` normalises each full text and segments each distinct
        word once. Every id is still compared, and the expected ids are independent of the rebuilt tokenizer.
        """
        if not self._audits_by_word:
            return [
                self.has_parity(text, row_ids)
                for text, row_ids in zip(texts.to_pylist(), ids.to_pylist())
            ]
        normalised = [
            self._original.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        content = b"".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        data, (lead, middle, last) = (
            np.frombuffer(content, np.uint8),
            SPACE_MARKER.encode(),
        )
        marker_offsets = np.flatnonzero(
            (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[marker_offsets] = True
        is_boundary[marker_offsets + 3] = False
        expected_ids = self._audited_words.encode(content, text_offsets, is_boundary)
        return [
            actual.values.equals(expected.values)
            for actual, expected in zip(ids, expected_ids)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. If the model allows, each distinct word in the batch is encoded only once."""
        normalised = [
            self._normalizer.normalize_str(text).encode() for text in texts.to_pylist()
        ]
        content = b"".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_word:
            data = np.frombuffer(content, np.uint8)
            is_boundary[1:-1] = (
                (data[1:] == ord(" "))
                & (data[:-1] != ord(" "))
                & (data[:-1] != SPACE_MARKER.encode()[-1])
            )
        return self._words.encode(content, text_offsets, is_boundary)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, or to null if the list is null or contains a null or out-of-range id."""
        is_valid = pc.and_(
            pc.greater_equal(ids.flatten(), 0),
            pc.less(ids.flatten(), len(self._surfaces)),
        )
        surfaces = self._surfaces.take(pc.if_else(is_valid, ids.flatten(), None))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.if_else(
            ids.is_valid(),
            pc.binary_join(to_list_array(lengths_to_offsets(lengths), surfaces), b""),
            None,
        )
        return [
            (
                None
                if content is None
                else _decode_utf8(content[self._added_spaces(row_ids.values) :])
            )
            for content, row_ids in zip(joined.to_pylist(), ids)
        ]

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _original_segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._content + IDENTITY_NORMALISER_SPEC
        )

    def _segment_as_original(self, words: pa.Array) -> pa.ListArray:
        ids = (
            self._original_segmenter.encode(
                words.to_numpy(False).tolist(), num_threads=1
            )
            if len(words)
            else []
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array, batch_size: int = 2048) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), batch_size):
            encodings = self._segmenter.encode_batch_fast(
                words.slice(start, batch_size).to_numpy(False).tolist()
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def _added_spaces(self, ids: pa.Array) -> int:
        """Count the leading spaces from markers with no counterpart in the text, such as the dummy prefix."""
        num_spaces = 0
        for piece_id in (
            (value.as_py() for value in ids) if self._adds_prefix or self._trims else ()
        ):
            num_spaces += self._marked[piece_id]
            if len(self._surfaces[piece_id].as_py()) > self._marked[piece_id] or (
                num_spaces and not self._trims
            ):
                break
        return num_spaces


def encode_documents(
    docs: DataFrame, model_path: str, audit_every: int = 1, threads: int = 2
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and two validation columns, replacing any existing columns with those names.

    `round_trips` is true if decoding restores the text, which normalisation or a literal U+2581 can prevent.
    `has_parity` is true if the `sentencepiece` library produces the same ids. If `audit_every` is above 1, only
    about one in `audit_every` texts is checked, and the rest get null. A null text is treated as empty and has no
    tokens. Rows are encoded independently, regardless of their ids. Each task uses `threads` threads.
    """
    if audit_every < 1 or threads < 1:
        raise ValueError("audit_every and threads must be at least 1")
    codec_bc = docs.sparkSession.sparkContext.broadcast(PieceCodec.load(model_path))

    def encode_batch(texts: pa.Array) -> tuple:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        codec = codec_bc.value
        strings = texts.to_pylist()
        parity = [None] * len(texts)
        ids = codec.encode(texts)
        audit_rows = np.flatnonzero(hash_strings(texts) % audit_every == 0)
        for row, has_parity in zip(
            audit_rows, codec.audit(texts.take(audit_rows), ids.take(audit_rows))
        ):
            parity[row] = has_parity
        return (
            ids,
            ids.value_lengths(),
            [decoded == text for decoded, text in zip(codec.decode(ids), strings)],
            parity,
        )

    schema = (
        "token_ids array<int>, n_tokens long, round_trips boolean, has_parity boolean"
    )
    return append_arrow_columns(docs, sanitized_text(), encode_batch, schema)


def decode_documents(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing one; see `PieceCodec.decode`."""
    codec_bc = df.sparkSession.sparkContext.broadcast(PieceCodec.load(model_path))
    return append_arrow_columns(
        df, col("token_ids"), lambda ids: [codec_bc.value.decode(ids)], "text string"
    )


class _WordCache:
    """Encodes texts word by word and caches each word's ids. The cache is cleared when it exceeds `_CACHE_BYTES`."""

    def __init__(self, segment: Callable[[pa.Array], pa.ListArray]):
        self._segment = segment
        self._known = self._nothing = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(
        self, content: bytes, text_offsets: np.ndarray, is_boundary: np.ndarray
    ) -> pa.ListArray:
        """Encode the texts concatenated in `content`. Words start at `text_offsets` and where `is_boundary` is set."""
        is_boundary[text_offsets] = True
        word_offsets, (cached_words, ids) = np.flatnonzero(is_boundary), self._known
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [ids, self._segment(dict_encoded.dictionary[len(cached_words) :])]
        )
        fits_in_cache = dict_encoded.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES
        self._known = (dict_encoded.dictionary, ids) if fits_in_cache else self._nothing
        ids_per_word = ids.take(dict_encoded.indices[len(cached_words) :])
        return to_list_array(
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
            ids_per_word.values,
        )


def _piece_to_bytes(piece: Piece, unknown_surface: str) -> bytes:
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:5])
    return (
        {CONTROL: "", UNKNOWN: unknown_surface}
        .get(piece.kind, piece.text.replace(SPACE_MARKER, " "))
        .encode()
    )


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
        )
