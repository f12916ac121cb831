"""A chat template built directly from token ids, so that message content cannot inject turn markers."""

import base64
import re
from collections.abc import Collection, Sequence
from pathlib import Path

import numpy as np
import tiktoken

from riskframe.llm.arrays import lengths_to_offsets, run_slices

# Pre-tokenization pattern for byte-level BPE: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long whitespace or non-whitespace runs are encoded in chunks of this length to avoid overflowing the regex engine.
_MAX_RUN_CHARS = 4096
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_CHARS},}}|(?<!\s)\s{{{_MAX_RUN_CHARS},}}"
)

Turn = tuple[str, str]


class ChatTemplate:
    r"""Formats each turn as `start`, role, newline, text, `end`, newline.

    `ranks_path` is a byte-level BPE rank file. The two markers are special tokens with the next two ids after its
    highest rank. Content is encoded without special tokens, so it cannot produce these ids. It is also escaped to
    keep the decoded text unambiguous: `<|im_end|>` becomes `<\|im_end|>`, and an already escaped marker gets one
    more backslash.

    The loss mask covers the text of turns in `learned_roles`, plus their end marker if `learn_end` is set.
    """

    def __init__(
        self,
        ranks_path: str,
        start: str = "<|im_start|>",
        end: str = "<|im_end|>",
        learned_roles: Collection[str] = ("assistant",),
        learn_end: bool = False,
        split_pattern: str = SPLIT_PATTERN,
    ):
        if start == end or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in (start, end)
        ):
            raise ValueError(
                "the markers must be two different names in angle brackets"
            )
        lines = Path(ranks_path).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self.start_id = max(ranks.values()) + 1
        self.end_id = max(ranks.values()) + 2
        self.learned_roles = frozenset(learned_roles)
        self.learn_end = learn_end
        self._line_feed = ranks[b"\n"]
        special_tokens = {start: self.start_id, end: self.end_id}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        lookahead = rf"(?=\\*(?:{re.escape(start[1:])}|{re.escape(end[1:])}))"
        self._marker = re.compile("<" + lookahead)
        self._escaped_marker = re.compile(r"<\\" + lookahead)

    def escape(self, text: str) -> str:
        return self._marker.sub(r"<\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped_marker.sub("<", text)

    def assemble(
        self, turns: Sequence[Turn]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode one or more turns, returning the token ids, the loss mask and each turn's start offset."""
        segments, is_learned = [], []
        for role, text in turns:
            escaped_role = role.replace("\\", r"\\").replace("\n", r"\n")
            header = [self.start_id, *self._encode(escaped_role), self._line_feed]
            segments += [header, self._encode(text), [self.end_id], [self._line_feed]]
            is_learned.append(role in self.learned_roles)
        ids = np.concatenate([np.asarray(segment, np.int32) for segment in segments])
        turn_starts, text_starts, text_ends, _ = (
            lengths_to_offsets([len(seg) for seg in segments])[:-1].reshape(-1, 4).T
        )
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_starts[is_learned]] += 1
        mask_deltas[text_ends[is_learned] + self.learn_end] -= 1
        return ids, np.cumsum(mask_deltas) > 0, turn_starts

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, keeping markers and escapes."""
        return self._encoding.decode(ids.tolist())

    def parse(self, ids: np.ndarray) -> list[Turn]:
        """Decode token ids back into the turns passed to `assemble`."""
        turns = []
        for start, end in zip(
            np.flatnonzero(ids == self.start_id),
            np.flatnonzero(ids == self.end_id),
            strict=True,
        ):
            role, _, text = map(
                self.unescape, self.render(ids[start + 1 : end]).partition("\n")
            )
            turns.append(
                (
                    re.sub(
                        r"\\(.)",
                        lambda match: "\n" if match[1] == "n" else match[1],
                        role,
                    ),
                    text,
                )
            )
        return turns

    def masked(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode, unescape and concatenate the spans where `mask` is true."""
        return "".join(
            self.unescape(self.render(ids[run]))
            for run in run_slices(mask)
            if mask[run.start]
        )

    def _encode(self, content: str) -> list[int]:
        content, ids, offset = self.escape(content), [], 0
        for run in (
            _LONG_RUN_PATTERN.finditer(content) if len(content) > _MAX_RUN_CHARS else ()
        ):
            for chunk_end in range(
                run.start() + _MAX_RUN_CHARS, run.end(), _MAX_RUN_CHARS
            ):
                ids += self._encoding.encode_ordinary(content[offset:chunk_end])
                offset = chunk_end
        return ids + self._encoding.encode_ordinary(content[offset:])
