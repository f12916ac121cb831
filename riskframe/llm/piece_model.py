"""Parse a SentencePiece model file and rebuild it from `tokenizers` components."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "\u2581"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Appended to a model file, this normalizer field (3) clears the character map (2), the prefix (3) and trimming (4).
IDENTITY_NORMALISER_SPEC = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model file fields that control encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model. The integer keys are protobuf field numbers."""
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, value in _iter_protobuf_fields(model_proto):
            if field_number == 1:
                piece = dict(_iter_protobuf_fields(value))
                pieces.append(
                    Piece(
                        piece[1].decode(),
                        *struct.unpack("<f", piece.get(2, bytes(4))),
                        piece.get(3, 1),
                    )
                )
            elif field_number in (2, 3):
                (trainer_spec if field_number == 2 else normalizer_spec).update(
                    _iter_protobuf_fields(value)
                )
        whitespace_as_suffix = trainer_spec.get(24, 0)
        escapes_whitespace = normalizer_spec.get(5, 1)
        if (
            not pieces
            or trainer_spec.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_whitespace
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of words are supported"
            )
        return cls(
            pieces,
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, 0)),
            unknown_surface=trainer_spec.get(44, " \u2047 ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, 1)),
            trims_spaces=bool(normalizer_spec.get(4, 1)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether no piece spans a word and the spaces after it, so words can be encoded independently."""
        return not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece.text)
            for piece in self.pieces
        )

    @property
    def merges_within_words(self) -> bool:
        """Whether encoding word by word is guaranteed to give the same ids as encoding the whole text.

        This requires BPE, because a unigram model's cumulative score is subject to rounding. The space marker must
        also be in the vocabulary, because consecutive unknown characters are fused into one token.
        """
        has_marker = any(
            (text, kind) == (SPACE_MARKER, NORMAL) for text, _, kind in self.pieces
        )
        has_unused = any(piece.kind == UNUSED for piece in self.pieces)
        return (
            self.algorithm == BPE
            and self.keeps_words_apart
            and has_marker
            and not has_unused
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build a normalizer that maps characters, trims spaces and adds a leading space, as the model specifies."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(
                        rf"\A +|(?<= ) +|(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]++\z"
                    ),
                    "",
                )
            )
        return normalizers.Sequence(
            steps + [normalizers.Prepend(" ")] * self.adds_prefix
        )

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for normalised text. Literal control or byte pieces are treated as ordinary text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._byte_pairs()
        )
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        user_symbols = sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )
        if user_symbols:
            steps.append(
                pre_tokenizers.Split(
                    Regex("|".join(map(re.escape, user_symbols))), "isolated"
                )
            )
        if self.algorithm == UNIGRAM and self.byte_fallback:
            steps.append(
                pre_tokenizers.Split(
                    Regex("<0(?=x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        return tokenizer

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # Pre-tokenized text has no spaces, so prefixing a piece with a space prevents it from matching.
        vocab = [
            (f" {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text, score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _byte_pairs(self) -> models.BPE:
        """Build a BPE model that merges any two pieces whose concatenation is also a piece, highest score first.

        On tied scores, as with runs of spaces, the leftmost pair must win, so the longer left part takes priority.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            [(left, right) for *_, left, right in merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError("this is not a whole SentencePiece model")
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("this is not a whole SentencePiece model")
