"""Detect license notices with an exact set-similarity join of text blocks and templates, using Spark built-ins.

Tokens are word bigrams, so matching ignores line wrapping and punctuation and tolerates a few changed words.
Tokens are ordered by corpus frequency. To reach the containment threshold, a block must contain one of the
template's rarest tokens (prefix filter), have enough tokens (length filter) and have enough tokens remaining from
the first match onward (positional filter). Only these candidate blocks are compared in full.
"""

import math
import re
import string
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from riskframe.llm.documents import ascii_lower, row_key, sanitized_text
from riskframe.llm.license_texts import PHRASES, TEMPLATES
from riskframe.operators.joins import lookup_join
from riskframe.sources.tables import create_small_df
from riskframe.sources.workspace import materialize

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes lowercased text.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class LicenseScanner:
    """Scans full texts for `phrases`, and for blocks that contain at least `containment` of a template's tokens.

    Blocks are twice as long as the longest template and overlap by half, so every notice fits entirely within one
    block. Null text is treated as empty. Null ids and duplicate rows are reported like any other row, and extra
    columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        containment: float = 0.8,
    ):
        tokenized = [
            (label, text, _words(text))
            for label, texts in templates.items()
            for text in texts
        ]
        if (
            not tokenized
            or any(len(words) < 2 for *_, words in tokenized)
            or not 0 < containment <= 1
        ):
            raise ValueError(
                "give templates of at least two words, and a containment above 0 and at most 1"
            )
        self._templates = [
            (label, text, set(map(" ".join, pairwise(words))))
            for label, text, words in tokenized
        ]
        self._tokens = sorted(set().union(*(tokens for *_, tokens in self._templates)))
        self._containment = Fraction(containment).limit_denominator(10**6)
        self.stride = max(len(words) for *_, words in tokenized)
        words = regexp_extract_all(ascii_lower(sanitized_text()), lit(_WORD_PATTERN), 0)
        self._rows = materialize(
            docs.select(row_key(), "doc_id", words.alias("words")).select(
                "row_key",
                "doc_id",
                size("words").cast("long").alias("n_words"),
                _find_phrase_positions(phrases).alias("phrases"),
                _find_token_positions(self._tokens).alias("hits"),
            )
        )

    def matches(self) -> DataFrame:
        """Return block-template matches: `doc_id`, `block_start` (word offset), `label`, `template`, `containment`."""
        return self._matches().drop("row_key")

    def report(self) -> DataFrame:
        """Return one summary row per input row.

        `n_base` counts phrase matches, `first_word` and `last_word` are their minimum and maximum positions, and
        `base_labels` lists their labels. `labels` also includes the labels of matched templates. `score` is the
        highest containment among the matches: 1 if a phrase matched and 0 if nothing matched.
        """
        summary = self._matches().groupBy("row_key")
        summary = summary.agg(
            to_json(collect_set("label")).alias("found"),
            F.max("containment").alias("best"),
        )
        labels = concat(
            "phrases.label", from_json(coalesce("found", lit("[]")), "array<string>")
        )
        return lookup_join(
            self._rows.drop("hits"), materialize(summary), "row_key"
        ).select(
            "doc_id",
            "n_words",
            size("phrases").cast("long").alias("n_base"),
            array_min("phrases.place").cast("long").alias("first_word"),
            array_max("phrases.place").cast("long").alias("last_word"),
            _join_distinct_labels(col("phrases.label")).alias("base_labels"),
            _join_distinct_labels(labels).alias("labels"),
            greatest("best", signum(size("phrases"))).alias("score"),
        )

    def _matches(self) -> DataFrame:
        # The data collected and broadcast here is bounded by one row per template token.
        spark = self._rows.sparkSession
        counts = dict(
            self._rows.select(explode("hits.token").alias("token"))
            .groupBy("token")
            .count()
            .collect()
        )
        tokens_by_rank = sorted(self._tokens, key=lambda token: counts.get(token, 0))
        ranks = {token: rank for rank, token in enumerate(tokens_by_rank)}
        prefixes = []
        for label, text, tokens in self._templates:
            token_ranks, min_overlap = sorted(
                ranks[token] for token in tokens
            ), math.ceil(self._containment * len(tokens))
            prefixes += [
                (rank, label, text, token_ranks, min_overlap)
                for rank in token_ranks[: len(token_ranks) - min_overlap + 1]
            ]
        prefix_tokens = sorted({tokens_by_rank[rank] for rank, *_ in prefixes})

        blocks = (
            self._rows.filter(
                exists("hits.token", lambda token: token.isin(prefix_tokens))
            )
            .select("row_key", "doc_id", inline("hits"))
            .join(
                broadcast(
                    create_small_df(spark, ranks.items(), "token string, rank int")
                ),
                "token",
            )
            .withColumn("last_block", expr(f"place div {self.stride}"))
            .withColumn(
                "block",
                expr("explode(sequence(greatest(last_block - 1, 0), last_block))"),
            )
            .groupBy("row_key", "doc_id", "block")
            .agg(sort_array(collect_set("rank")).alias("held"))
        )
        index = create_small_df(
            spark,
            prefixes,
            "rank int, label string, template string, wanted array<int>, needed int",
        )
        return (
            blocks.select("*", posexplode("held").alias("position", "rank"))
            .join(broadcast(index), "rank")
            .filter("size(held) >= needed AND size(held) - position >= needed")
            .withColumn("shared", array_intersect("held", "wanted"))
            .filter("size(shared) >= needed AND rank = array_min(shared)")
            .selectExpr(
                "row_key",
                "doc_id",
                f"block * {self.stride} AS block_start",
                "label",
                "template",
                "size(shared) / size(wanted) AS containment",
            )
        )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWER_TABLE))


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")


def _find_word_positions(first_words: Collection[str]) -> Column:
    """Return the positions in `words` that match any of `first_words`."""
    return F.filter(
        sequence(lit(0), size("words")),
        lambda pos: get("words", pos).isin(sorted(first_words)),
    )


def _find_token_positions(tokens: Sequence[str]) -> Column:
    """Return each occurrence of a template `token` in `words`, with its start position as `place`."""

    def build_bigram(position: Column) -> Column:
        token = concat(get("words", position), lit(" "), get("words", position + 1))
        return struct(position.alias("place"), token.alias("token"))

    bigrams = transform(
        _find_word_positions({token.partition(" ")[0] for token in tokens}),
        build_bigram,
    )
    return F.filter(bigrams, lambda bigram: bigram["token"].isin(tokens))


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    """Return the start position (`place`) and `label` of each phrase match in `words`."""
    tokenized = [
        (words, label) for phrase, label in phrases.items() if (words := _words(phrase))
    ]

    def match_phrases_at(position: Column) -> Column:
        matches = [
            when(
                F.slice("words", position + 1, len(words)) == lit(words),
                struct(position, lit(label)),
            )
            for words, label in tokenized
        ]
        return array_compact(
            array(*matches).cast("array<struct<place: int, label: string>>")
        )

    return flatten(
        transform(
            _find_word_positions({words[0] for words, _ in tokenized}), match_phrases_at
        )
    )
