"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses adaptive prefix filtering, with shingles sorted by ascending frequency. If two sets must overlap in `n`
shingles and each prefix omits at most `s`, the prefixes share at least `n - s` shingles. Each prefix is extended
beyond the minimum valid length where that lowers the estimated cost, and a pair is verified only if it has
correspondingly more matches (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from riskframe.functions.sql import quoted
from riskframe.llm.arrays import lengths_to_offsets, mix64
from riskframe.llm.components import connected_components
from riskframe.llm.documents import row_key
from riskframe.llm.shingles import SharedTokens, ShingleSets
from riskframe.llm.tasks import map_partitions
from riskframe.operators.joins import fits_broadcast, lookup_join
from riskframe.sources.workspace import materialize

# The cost model evaluates prefixes up to this many tokens longer than the minimum.
_LENGTHS_COSTED = 8
# A set with a prefix token that occurs in at least _CROWD prefixes is first checked against _FIRST_TRIES candidates.
_CROWD, _FIRST_TRIES = 12, 3
# Each token's posting list is self-joined in tiles of about this many sets per side.
_TILE = 128
# Size of a set's parity bitmap in longs. Each shared shingle flips one bit, so the Hamming distance of two bitmaps is
# a lower bound on the sets' symmetric difference. This prunes dissimilar pairs before their matches are counted.
_PARITY_LONGS = 8
# Broadcast the keys of rows to drop up to this size, since the alternative shuffles every document's text.
_DROP_LIST_BYTES = 16 * 2**20

_PROFILE = (
    "set_key binary, size long, suffix long, prefix array<struct<token: long, position: long, weight: long>>, "
    "unshared long, parity array<long>, tokens binary, weights binary"
)


class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `width` words is a single shingle,
    and one that is null or has no words matches nothing. Matching uses only the text, so repeated rows count as
    duplicates. A row with a null id can connect other rows but never supplies a group's id. Other columns are ignored.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold above 0 and at most 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        sets = ShingleSets(docs, width)
        self._members = sets.members
        profiles = sets.map_shared(
            self._threshold, partial(_build_set_profile, self._threshold), _PROFILE
        )
        self._profiles = materialize(
            profiles.withColumn("set_id", monotonically_increasing_id())
        )

    def copies(self) -> DataFrame:
        """Return each row's `doc_id` and `representative_id`, the smallest id with an identical shingle set."""
        joined = lookup_join(
            self._members, materialize(self._representatives()), "set_key"
        )
        return joined.select(
            "doc_id", coalesce("representative_id", "doc_id").alias("representative_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets, as representative ids `left_id` <= `right_id` and `similarity`.

        Groups of near-duplicates produce quadratically many pairs. `components` and `deduplicated` avoid listing them.
        """
        id_lookup = self._profiles.select("set_key", "set_id").join(
            self._representatives(), "set_key"
        )
        edges = self._verified(
            self._candidates(self._profiles.withColumn("root", col("set_id")))
        )
        for side in ("one", "other"):
            edges = edges.join(
                id_lookup.selectExpr(
                    f"set_id AS {side}", f"representative_id AS {side}_id"
                ),
                side,
            )
        return edges.selectExpr(
            "least(one_id, other_id) left_id",
            "greatest(one_id, other_id) right_id",
            "similarity",
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
        return self._with_leaders().select("doc_id", "n_shingles", "component_id")

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the smallest id per component and all original columns."""
        row_counts = (
            self._with_leaders()
            .filter("n_shingles > 0")
            .groupBy("row_key", "leader_key")
            .count()
        )
        duplicates = row_counts.filter("row_key != leader_key OR count > 1")
        duplicates = materialize(
            duplicates.selectExpr(
                "row_key", "row_key = leader_key AS is_repeated_leader"
            )
        )
        keyed = self._docs.select(
            row_key(), struct(*map(quoted, self._docs.columns)).alias("doc")
        )
        drop_keys = duplicates.select("row_key")
        deduped = lookup_join(
            keyed,
            drop_keys,
            "row_key",
            "left_anti",
            fits_broadcast(drop_keys, _DROP_LIST_BYTES),
        )
        if not (
            leader_keys := duplicates.filter("is_repeated_leader").select("row_key")
        ).isEmpty():
            deduped = deduped.union(
                lookup_join(keyed, leader_keys, "row_key", "left_semi").dropDuplicates(
                    ["row_key"]
                )
            )
        return deduped.select("doc.*")

    def _representatives(self) -> DataFrame:
        sets = self._members.filter("n_shingles > 0").groupBy("set_key")
        return sets.agg(F.min("doc_id").alias("representative_id"))

    def _with_leaders(self) -> DataFrame:
        """Return the members with the id and row key of their component's leader, the row with the smallest id.

        Sets with frequent prefix tokens are first connected by a few edges each. The full join then skips pairs
        already in the same component, which cannot change the result, so a large group of near-duplicates takes
        linear work.
        """
        initial_roots = connected_components(
            self._verified(self._likely_pairs()).select("one", "other")
        )
        edges = self._verified(
            self._candidates(self._with_roots(initial_roots))
        ).select("one", "other")
        roots = materialize(
            self._with_roots(connected_components(edges.union(initial_roots))).select(
                "set_key", "root"
            )
        )
        group_key = coalesce(col("root").cast("string"), F.hex("set_key")).alias(
            "group"
        )
        members = materialize(
            lookup_join(self._members, roots, "set_key").select(
                "row_key", "doc_id", "n_shingles", group_key
            )
        )
        first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first")
        groups = (
            members.filter("n_shingles > 0")
            .groupBy("group")
            .agg(first_row, F.count("*").alias("size"))
        )
        leaders = groups.filter("size > 1").selectExpr(
            "group", "first.doc_id AS leader_id", "first.row_key AS leader"
        )
        return lookup_join(members, materialize(leaders), "group").withColumns(
            {
                "component_id": coalesce("leader_id", "doc_id"),
                "leader_key": coalesce("leader", "row_key"),
            }
        )

    def _with_roots(self, node_roots: DataFrame) -> DataFrame:
        joined = self._profiles.join(
            node_roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return joined.withColumn("root", coalesce("root", "set_id"))

    def _likely_pairs(self) -> DataFrame:
        """Pair each set that has a frequent prefix token with the sets it most likely duplicates.

        These are the sets in which its prefix tokens appear earliest.
        """
        postings = self._profiles.select("set_id", inline("prefix"))
        earliest_set = F.min(struct("position", "set_id"))["set_id"].alias("other")
        token_stats = (
            postings.groupBy("token")
            .agg(earliest_set, F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        pairs = (
            lookup_join(postings, materialize(token_stats), "token", "inner")
            .filter("set_id != other")
            .repartition("set_id")
            .groupBy("set_id", "other")
            .agg(
                F.sum("weight").alias("weight"),
                F.min("position").alias("position"),
                F.max("holders").alias("crowd"),
            )
        )
        set_window = Window.partitionBy("set_id")
        rank = row_number().over(
            set_window.orderBy(desc("weight"), "position", "other")
        )
        is_candidate = (rank <= _FIRST_TRIES) & (
            F.max("crowd").over(set_window) >= _CROWD
        )
        return (
            pairs.withColumn("is_tried", is_candidate)
            .filter("is_tried")
            .selectExpr("set_id AS one", "other")
        )

    def _candidates(self, profiles: DataFrame) -> DataFrame:
        """Return the candidate pairs of sets that have different `root`s and pass the prefix filter."""
        postings = materialize(profiles.drop("set_key", "tokens", "weights"))
        postings = postings.select("*", inline("prefix")).drop("prefix")
        cross_component_tokens = (
            postings.groupBy("token", "root")
            .count()
            .groupBy("token")
            .agg(
                max_by("root", "count").alias("main"),
                F.sum("count").alias("holders"),
                F.max("count").alias("most"),
            )
            .filter("holders > most")
        )
        postings = lookup_join(
            postings, materialize(cross_component_tokens), "token", "inner"
        )
        # Only postings outside a token's largest component go on the left side of the join.
        last_row, last_column = (
            f"({count} - 1) div {_TILE}" for count in ("holders - most", "holders")
        )
        left = postings.filter("root != main").selectExpr(
            "token",
            "struct(*) AS one",
            f"pmod(hash(set_id), {last_row} + 1) AS tile_row",
            f"explode(sequence(0, {last_column})) AS tile_column",
        )
        right = postings.selectExpr(
            "token",
            "struct(*) AS other",
            f"explode(sequence(0, {last_row})) AS tile_row",
            f"pmod(hash(set_id), {last_column} + 1) AS tile_column",
        )
        min_overlap = self._needed_overlap(expr("one.size + other.size"))
        left_slack = col("one.size") - min_overlap
        right_slack = col("other.size") - min_overlap
        in_min_prefix = (col("one.position") <= left_slack) & (
            col("other.position") <= right_slack
        )
        hamming_sql = " + ".join(
            f"bit_count(one.parity[{i}] ^ other.parity[{i}])"
            for i in range(_PARITY_LONGS)
        )
        return (
            left.join(right, ["token", "tile_row", "tile_column"])
            .filter(
                "one.root != other.root AND (other.root = other.main OR one.set_id < other.set_id)"
            )
            .filter(least(left_slack, right_slack) >= 0)
            .filter(
                expr("one.position - other.position").between(-right_slack, left_slack)
            )
            .filter(
                expr(f"one.unshared + other.unshared + {hamming_sql}")
                <= left_slack + right_slack
            )
            .select(
                least("one.set_id", "other.set_id").alias("low"),
                greatest("one.set_id", "other.set_id").alias("high"),
                (min_overlap - greatest("one.suffix", "other.suffix")).alias(
                    "required"
                ),
                "one.weight",
                in_min_prefix.alias("is_early"),
            )
            .groupBy("low", "high", "required")
            .agg(
                F.sum("weight").alias("matches"),
                bool_or("is_early").alias("starts_early"),
            )
            .filter("matches >= required AND starts_early")
            .selectExpr("low AS one", "high AS other")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("one", "other"):
            profile = f"struct(size, suffix, size(prefix) AS length, tokens, weights) AS {side}_set"
            pairs = pairs.join(
                self._profiles.selectExpr(f"set_id AS {side}", profile), side
            )
        min_overlap = self._needed_overlap(expr("one_set.size + other_set.size")).alias(
            "needed"
        )
        pairs = pairs.select("one", "other", "one_set", "other_set", min_overlap)
        return map_partitions(
            pairs,
            partial(map, _verify_candidates),
            "one long, other long, similarity double",
        )

    def _needed_overlap(self, sizes: Column) -> Column:
        """Return the minimum overlap for two sets with a combined size of `sizes` to meet the threshold."""
        numerator = self._threshold.numerator
        denominator = self._threshold.numerator + self._threshold.denominator
        return call_function(
            "div", sizes * numerator + (denominator - 1), lit(denominator)
        )


def choose_prefix_length(
    frequencies: np.ndarray, weights: np.ndarray, least_overlap: int
) -> int:
    """Return the lowest-cost prefix length, in shared tokens, given the minimum overlap with any matching set.

    Each prefix token costs a scan of its posting list, and each candidate costs a pass over the set's tokens. If
    `m` matches are required, the candidate count is at most the total matches, capped at `m` per token, over `m`.
    """
    other_counts, weights = frequencies - 1.0, weights.astype(np.int64)
    required_matches = np.cumsum(weights) - weights.sum() + least_overlap
    min_length = int(np.argmax(required_matches > 0)) + 1

    def estimate_cost(length: int) -> float:
        n_candidates = other_counts[:length] @ np.minimum(
            weights[:length] / required_matches[length - 1], 1
        )
        return other_counts[:length].sum() + n_candidates * len(weights)

    return min(
        range(min_length, min(min_length + _LENGTHS_COSTED, len(weights)) + 1),
        key=estimate_cost,
    )


def _build_set_profile(threshold: Fraction, shared: SharedTokens) -> tuple:
    """Build a `_PROFILE` row. A token's position is the number of shingles before it, with unshared ones first."""
    tokens = shared.tokens["token"]
    weights = shared.tokens["weight"]
    prefix_length = choose_prefix_length(
        shared.tokens["holders"], weights, math.ceil(threshold * shared.size)
    )
    positions = shared.size - np.cumsum(weights[::-1])[::-1]
    prefix = list(
        zip(
            *(
                column[:prefix_length].tolist()
                for column in (tokens, positions, weights)
            )
        )
    )
    suffix_size = int(weights[prefix_length:].sum())
    n_unshared = int(positions[0])
    parity = _parity_bitmap(tokens, weights)
    return (
        shared.set_key,
        shared.size,
        suffix_size,
        prefix,
        n_unshared,
        parity,
        tokens.tobytes(),
        weights.tobytes(),
    )


def _parity_bitmap(tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    shingles = np.repeat(
        tokens - lengths_to_offsets(weights)[:-1], weights
    ) + np.arange(int(weights.sum()))
    bits = (mix64(shingles.view(np.uint64)) % (64 * _PARITY_LONGS)).astype(np.intp)
    return np.packbits(np.bincount(bits, minlength=64 * _PARITY_LONGS) % 2).view(
        np.int64
    )


def _verify_candidates(pairs: pa.RecordBatch) -> tuple:
    """Keep the pairs that meet the minimum overlap, checking their prefixes first and then the full sets."""
    similarity = np.zeros(len(pairs))
    for i, row in enumerate(
        pairs.select(["one_set", "other_set", "needed"]).to_struct_array()
    ):
        left, right, min_overlap = row.as_py().values()
        if _weighted_overlap(
            left, right, left["length"], right["length"]
        ) >= min_overlap - max(left["suffix"], right["suffix"]):
            if (overlap := _weighted_overlap(left, right)) >= min_overlap:
                similarity[i] = overlap / (left["size"] + right["size"] - overlap)
    is_match = similarity > 0
    return (
        pairs["one"].filter(is_match),
        pairs["other"].filter(is_match),
        similarity[is_match],
    )


def _weighted_overlap(
    left: dict, right: dict, left_length: int = -1, right_length: int = -1
) -> int:
    left_tokens = np.frombuffer(left["tokens"], "<i8", left_length)
    right_tokens = np.sort(np.frombuffer(right["tokens"], "<i8", right_length))
    is_shared = (
        right_tokens.take(right_tokens.searchsorted(left_tokens), mode="clip")
        == left_tokens
    )
    return int(np.frombuffer(left["weights"], "<u4", left_length) @ is_shared)
