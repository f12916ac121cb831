"""Encode DataFrames of conversation turns as token sequences with loss masks, and decode them back."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8

from riskframe.llm.arrays import CHUNK_SIZE, chunk_slices
from riskframe.llm.chat_template import ChatTemplate, Turn
from riskframe.llm.documents import sanitized_text
from riskframe.llm.tasks import map_partitions, text_chunks

PART_KEY = ("conv_id", "section", "part_no")
SECTION_TURNS = 1024
_PART_KEY_SCHEMA = "conv_id long, section long, part_no int"
_LAST_SECTION = 2**63 - 1
# Fixed overhead per turn, on top of its role and text, so that empty turns also count toward the part size.
_TURN_CHARS = 16


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    section_turns: int = SECTION_TURNS,
    part_chars: int = 2**20,
) -> DataFrame:
    """Encode rows of `conv_id`, `turn`, `role` and `text` as `input_ids`, `loss_mask` and `turn_starts` arrays.

    A typical conversation produces one row. Very long ones are split across tasks, with one `section` per
    `section_turns` turn numbers. Within a section, a new `part_no` starts after the turn that brings the current
    part to `part_chars` characters. Concatenating the parts in that order gives the full conversation, with no
    truncation. The parts of a section are consecutive rows in the same partition.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    if section_turns < 1 or part_chars < 1:
        raise ValueError("section_turns and part_chars must be at least 1")
    role = coalesce(make_valid_utf8("role"), lit("")).alias("role")
    sorted_turns = (
        turns.select(
            "conv_id", _section_index(section_turns), "turn", role, sanitized_text()
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .drop("turn")
    )
    encode_partition = partial(
        _encode_parts, turns.sparkSession.sparkContext.broadcast(template), part_chars
    )
    schema = f"{_PART_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>, turn_starts array<long>"
    return map_partitions(sorted_turns, encode_partition, schema)


def decode_conversations(sequences: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each part's token ids and loss mask into its formatted `text`, `turns` and unescaped `loss_text`."""
    decode_partition = partial(
        _read, sequences.sparkSession.sparkContext.broadcast(template)
    )
    schema = f"{_PART_KEY_SCHEMA}, text string, turns array<struct<role: string, text: string>>, loss_text string"
    return map_partitions(
        sequences.select(*PART_KEY, "input_ids", "loss_mask"), decode_partition, schema
    )


def find_multi_section_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Return the `conv_id` of each conversation that spans multiple sections, and so possibly multiple tasks."""
    sections = turns.select("conv_id", _section_index(section_turns)).groupBy("conv_id")
    return (
        sections.agg(expr("min(section) < max(section) AS is_divided"))
        .filter("is_divided")
        .select("conv_id")
    )


def _section_index(section_turns: int) -> Column:
    return coalesce(expr(f"turn div {section_turns}"), lit(_LAST_SECTION)).alias(
        "section"
    )


def _iter_parts(
    part_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, list[Turn], int]]:
    """Group sorted turns into parts, yielding each part's key, turns and size in characters."""
    current_key, part_no, turns, size = None, 0, [], 0
    for chunk in text_chunks(batches):
        for conv_id, section, role, text in zip(*chunk.to_pydict().values()):
            if (conv_id, section) != current_key or size >= part_chars:
                if turns:
                    yield (*current_key, part_no), turns, size
                part_no = part_no + 1 if (conv_id, section) == current_key else 0
                current_key = (conv_id, section)
                turns = []
                size = 0
            turns.append((role, text))
            size += len(role) + len(text) + _TURN_CHARS
    if turns:
        yield (*current_key, part_no), turns, size


def _encode_parts(
    template: Broadcast, part_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    rows, buffered_chars = [], 0
    for key, turns, size in _iter_parts(part_chars, batches):
        rows.append((*key, *template.value.assemble(turns)))
        if (buffered_chars := buffered_chars + size) >= CHUNK_SIZE:
            yield tuple(zip(*rows))
            rows, buffered_chars = [], 0
    if rows:
        yield tuple(zip(*rows))


def _read(shipped: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["input_ids"])
    ):
        template, rows = shipped.value, []
        for input_ids, mask in zip(chunk["input_ids"], chunk["loss_mask"]):
            ids = input_ids.values.to_numpy()
            rows.append(
                (
                    template.render(ids),
                    template.parse(ids),
                    template.masked(ids, mask.values.to_numpy(False)),
                )
            )
        yield *chunk.select(PART_KEY).columns, *zip(*rows)
