"""Vectorized word tokenization for the text models."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import lengths_to_offsets, lengths_to_segment_ids


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in reading order.

    `codes` maps each token to its entry in `forms`, the lowercased vocabulary. Text i contains tokens
    `offsets[i]:offsets[i + 1]`, and `owners` holds each token's text index. If requested, `spans` holds each
    token's start and end as code point offsets within its text.
    """

    forms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    spans: np.ndarray | None


def split_words(texts: pa.Array, with_spans: bool = True) -> TokenizedTexts:
    """Tokenize texts into runs of Unicode letters, marks and digits. `texts` must not contain nulls."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    text_starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    content = padded.buffers()[2].to_pybytes()[: text_starts[-1]]
    data = np.frombuffer(content, np.uint8)
    is_word_byte = np.frombuffer(
        content.translate(_word_character_mask()[:256].tobytes()), bool
    ).copy()
    # Decode only non-ASCII characters, then apply each character's classification to all of its bytes.
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii_idx] >= 0xC0
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    is_word_byte[non_ascii_idx] = _word_character_mask()[code_points][
        np.cumsum(is_lead_byte) - 1
    ]

    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    offsets_buffer = pa.py_buffer(np.append(boundaries, len(content)))
    words_and_separators = pa.LargeStringArray.from_buffers(
        len(boundaries), offsets_buffer, pa.py_buffer(content)
    )
    words = pc.utf8_lower(
        words_and_separators.take(np.arange(0, len(boundaries), 2))
    ).dictionary_encode()
    offsets = np.searchsorted(boundaries[::2], text_starts)
    doc_ids = lengths_to_segment_ids(np.diff(offsets))
    spans = None
    if with_spans:
        for positions in (boundaries, text_starts):
            positions -= np.searchsorted(non_ascii_idx[~is_lead_byte], positions)
        spans = boundaries.reshape(-1, 2)
        spans -= text_starts[doc_ids, None]
    return TokenizedTexts(
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy(),
        offsets,
        doc_ids,
        spans,
    )


@cache
def _word_character_mask() -> np.ndarray:
    return np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LMN"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )
