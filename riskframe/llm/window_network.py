"""A small neural network that predicts a word from its surrounding context window."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import pairwise
from types import EllipsisType
from typing import NamedTuple

import numpy as np

from riskframe.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

# Mini-batch size in words, for both training and scoring.
STEP_WORDS = 4096
# Clipping the logits prevents overflow in exp, and is cheaper than computing each row's maximum.
_MAX_LOGIT = 60.0


class Layers(NamedTuple):
    """Per-layer views into a flat vector of weights or gradients."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray
    tails: np.ndarray
    tail_biases: np.ndarray
    forks: np.ndarray


class TreePaths(NamedTuple):
    """Leaf-to-root paths for the hierarchical softmax.

    `deep` holds the indices of ids that share a slot, deepest first. `forks` holds the internal nodes on their paths,
    and `turns` the branch taken at each. Each entry in `levels` pairs a slice of `forks` and `turns` with the slice
    of `deep` whose paths have not yet reached the root.
    """

    deep: np.ndarray
    forks: np.ndarray
    turns: np.ndarray
    levels: list[tuple[slice, slice]]


@dataclass(frozen=True)
class WindowNetwork:
    """Predicts a word by passing the embeddings of `radius` words on each side through a tanh hidden layer.

    Word ids are ordered by descending frequency. The adaptive softmax head selects one of the first `shortlist` ids
    or one of `clusters` clusters, whose tail selects one of `cluster_size` slots. A slot holds one id, or the number
    given in `slot_sizes`, resolved by a binary hierarchical softmax. The cost per word is therefore logarithmic in
    the vocabulary size. Id `id_count` pads text boundaries, and the next `hashed_ids` ids are hash buckets for
    out-of-vocabulary words. Padding and hashed ids occur only as context.
    """

    radius: int = 2
    embedding_size: int = 12
    hidden_size: int = 16
    shortlist: int = 16
    clusters: int = 16
    cluster_size: int = 128
    slot_sizes: tuple[int, ...] = ()
    hashed_ids: int = 1

    @property
    def id_count(self) -> int:
        return int(self._slot_starts[-1])

    def sized_for(self, counts: np.ndarray) -> "WindowNetwork":
        """Return a copy with an id for each entry in `counts`, grouped into slots of roughly equal total frequency."""
        num_slots = self.clusters * self.cluster_size
        sizes = []
        start = 0
        cumsum = lengths_to_offsets(counts[self.shortlist :])
        for remaining in range(num_slots, 0, -1) if len(cumsum) - 1 > num_slots else ():
            end = (
                np.searchsorted(
                    cumsum,
                    cumsum[start] + (cumsum[-1] - cumsum[start]) // remaining,
                    "right",
                )
                - 1
            )
            sizes.append(int(np.clip(end, start + 1, len(cumsum) - remaining)) - start)
            start += sizes[-1]
        return replace(
            self, slot_sizes=tuple(sizes), hashed_ids=max(num_slots, len(counts) // 4)
        )

    def context_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map the hashes of out-of-vocabulary words to embedding ids."""
        return self.id_count + 1 + (hashes % self.hashed_ids).astype(np.int32)

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that predict the unigram distribution of `counts`, regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        counts = np.pad(counts, (0, self.id_count - len(counts))) + 1e-3
        slot_counts = np.add.reduceat(counts, self._slot_starts[:-1])
        tail_counts = slot_counts[self.shortlist :].reshape(
            self.clusters, self.cluster_size
        )
        layers.head_bias[:] = np.log(
            np.append(counts[: self.shortlist], tail_counts.sum(axis=1)) / counts.sum()
        )
        layers.tail_biases[:] = np.log(
            tail_counts / tail_counts.sum(axis=1, keepdims=True)
        )
        paths = _build_tree_paths(*self._routes.T[2:])
        branch_counts = np.zeros((len(layers.forks), 2))
        for level, active in paths.levels:
            np.add.at(
                branch_counts,
                (paths.forks[level], paths.turns[level]),
                counts[paths.deep[active]],
            )
        layers.forks[:, -1] = np.log(branch_counts[:, 1] / branch_counts[:, 0])
        return weights

    def layers(self, weights: np.ndarray) -> Layers:
        return Layers(
            *(
                weights[layer_slice].reshape(shape)
                for layer_slice, shape in self._layout
            )
        )

    def windows(
        self, ids: np.ndarray, doc_ids: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (contexts, targets) mini-batches for the word indices in `order`. Contexts never span two texts."""
        positions = np.arange(len(ids)) + self.radius * (doc_ids + 1)
        padded = np.full(
            positions.max(initial=0) + self.radius + 1, self.id_count, np.int32
        )
        padded[positions] = ids
        context_offsets = np.delete(
            np.arange(-self.radius, self.radius + 1), self.radius
        )
        positions = positions.take(order)
        for start in range(0, len(order), STEP_WORDS):
            batch_positions = positions[start : start + STEP_WORDS]
            yield padded.take(
                context_offsets[:, None] + batch_positions
            ).T, padded.take(batch_positions)

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's log-probability in context. Add the gradient of their sum to `gradient`, if given."""
        log_probs, grads = self._run(
            self.layers(weights), contexts, targets, gradient is not None
        )
        if gradient is not None:
            grad_layers = self.layers(gradient)
            for name, rows, grad in grads:
                getattr(grad_layers, name)[rows] += grad
        return log_probs

    def learn(
        self,
        weights: np.ndarray,
        grad_sq_sums: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        lr: float,
    ) -> None:
        """Apply one sparse AdaGrad step in place, updating only the `weights` and `grad_sq_sums` this batch uses."""
        layers = self.layers(weights)
        accumulators = self.layers(grad_sq_sums)
        for name, rows, grad in self._run(layers, contexts, targets, True)[1]:
            grad /= np.sqrt(
                _add_to_rows(getattr(accumulators, name), rows, grad * grad)
            )
            grad *= lr
            _add_to_rows(getattr(layers, name), rows, grad)

    def _run(
        self,
        layers: Layers,
        contexts: np.ndarray,
        targets: np.ndarray,
        with_grads: bool,
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return log-probabilities and, if `with_grads`, sparse gradients as (layer name, unique rows, gradient)."""
        contexts = contexts.astype(np.intp, order="C").ravel()
        inputs = layers.embedding.take(contexts, axis=0).reshape(len(targets), -1)
        hidden = inputs @ layers.hidden
        hidden += layers.hidden_bias
        # Append a column of ones so that later matrix products include the bias term.
        augmented = np.ones((len(targets), self.hidden_size + 1), hidden.dtype)
        augmented[:, :-1] = np.tanh(hidden, out=hidden)
        head_ids, tail_ids, leaves, offsets = self._routes.take(targets, axis=0).T

        head = layers.head[None], layers.head_bias[None]
        log_probs, d_hidden, d_weight, d_bias = _grouped_log_softmax(
            augmented, [0, len(targets)], *head, head_ids, with_grads
        )
        grads = (
            [("head", ..., d_weight[0]), ("head_bias", ..., d_bias[0])]
            if with_grads
            else []
        )
        grads += self._pass_tails(
            layers, augmented, head_ids, tail_ids, log_probs, d_hidden
        )
        grads += _hierarchical_softmax_pass(
            layers.forks,
            augmented,
            _build_tree_paths(leaves, offsets),
            log_probs,
            d_hidden,
        )
        if with_grads:
            d_hidden *= 1 - hidden**2
            grads += [
                ("hidden", ..., inputs.T @ d_hidden),
                ("hidden_bias", ..., np.ones(len(d_hidden), d_hidden.dtype) @ d_hidden),
            ]
            d_embedding = (d_hidden @ layers.hidden.T).reshape(len(contexts), -1)
            grads.append(
                (
                    "embedding",
                    *_sum_by_row(contexts, d_embedding, len(layers.embedding)),
                )
            )
        return log_probs, grads

    def _pass_tails(
        self,
        layers: Layers,
        inputs: np.ndarray,
        head_ids: np.ndarray,
        tail_ids: np.ndarray,
        log_probs: np.ndarray,
        d_hidden: np.ndarray | None,
    ) -> list[tuple]:
        """Add the tail softmax terms to `log_probs` and `d_hidden` in place, and return the tail gradients."""
        starts = lengths_to_offsets(
            np.bincount(head_ids, minlength=self.shortlist + self.clusters)
        )[self.shortlist :]
        rows = np.argsort(head_ids.astype(np.int16), kind="stable")[starts[0] :]
        tail_inputs = inputs.take(rows, axis=0)
        bounds = (starts - starts[0]).tolist()
        tail_log_probs, d_inputs, d_weights, d_biases = _grouped_log_softmax(
            tail_inputs,
            bounds,
            layers.tails,
            layers.tail_biases,
            tail_ids[rows],
            d_hidden is not None,
        )
        log_probs[rows] += tail_log_probs
        if d_hidden is None:
            return []
        _add_to_rows(d_hidden, rows, d_inputs)
        return [("tails", ..., d_weights), ("tail_biases", ..., d_biases)]

    @cached_property
    def _routes(self) -> np.ndarray:
        """Per-id lookup table of head class, tail class, and the leaf and node offset for `_build_tree_paths`."""
        slots = lengths_to_segment_ids(sizes := np.diff(self._slot_starts))
        ids = np.arange(self.id_count)
        starts = self._slot_starts[slots]
        cluster, tail_ids = np.divmod(slots - self.shortlist, self.cluster_size)
        head_ids = np.where(cluster < 0, ids, self.shortlist + cluster)
        return np.stack(
            [head_ids, tail_ids, sizes[slots] + ids - starts, starts - slots - 1],
            axis=1,
            dtype=np.int32,
        )

    @cached_property
    def _slot_starts(self) -> np.ndarray:
        """The first id of each slot, treating each shortlist id as its own slot."""
        return lengths_to_offsets(
            (1,) * self.shortlist
            + (self.slot_sizes or (1,) * self.clusters * self.cluster_size)
        )

    @cached_property
    def _layout(self) -> list[tuple[slice, tuple[int, ...]]]:
        """The slice and shape of each layer in the flat weight vector."""
        bounds = pairwise(
            lengths_to_offsets([math.prod(shape) for shape in self._shapes()]).tolist()
        )
        return [
            (slice(*layer_bounds), shape)
            for layer_bounds, shape in zip(bounds, self._shapes())
        ]

    def _shapes(self) -> list[tuple[int, ...]]:
        head_size = self.shortlist + self.clusters
        return [
            (self.id_count + 1 + self.hashed_ids, self.embedding_size),
            (2 * self.radius * self.embedding_size, self.hidden_size),
            (self.hidden_size,),
            (self.hidden_size, head_size),
            (head_size,),
            (self.clusters, self.hidden_size, self.cluster_size),
            (self.clusters, self.cluster_size),
            (
                self.id_count - self.shortlist - self.clusters * self.cluster_size,
                self.hidden_size + 1,
            ),
        ]


def _grouped_log_softmax(
    inputs: np.ndarray,
    bounds: list,
    weights: np.ndarray,
    biases: np.ndarray,
    targets: np.ndarray,
    with_grads: bool,
) -> tuple[np.ndarray | None, ...]:
    """Return each row's target log-probability, using a separate softmax for each row group delimited by `bounds`.

    If `with_grads`, also return the gradients with respect to `inputs` (excluding the bias column), `weights` and
    `biases`.
    """
    stacked = np.concatenate([weights, biases[:, None]], axis=1)
    ones = np.ones(biases.shape[1], inputs.dtype)
    # Inputs lie in [-1, 1], so groups with small weights never need clipping.
    may_overflow = (np.ones(inputs.shape[1], inputs.dtype) @ np.abs(stacked)).max(
        axis=1
    ) > _MAX_LOGIT - 1
    row_starts = np.arange(0, len(targets) * len(ones), len(ones))
    (target_logits, exp_sums, row_ones), d_inputs, d_weights, d_biases = (
        np.ones((3, len(targets)), inputs.dtype),
        None,
        None,
        None,
    )
    if with_grads:
        d_inputs = np.empty_like(inputs[:, :-1])
        d_weights = np.zeros_like(weights)
        d_biases = np.zeros_like(biases)
    for group, (start, end) in enumerate(pairwise(bounds)):
        if start == end:
            continue
        group_inputs = inputs[start:end]
        target_idx = row_starts[: end - start] + targets[start:end]
        logits = group_inputs @ stacked[group]
        if may_overflow[group]:
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
        target_logits[start:end] = logits.take(target_idx)
        group_exp_sums = np.matmul(
            np.exp(logits, out=logits), ones, out=exp_sums[start:end]
        )
        if with_grads:
            d_logits = np.multiply(logits, (-1 / group_exp_sums)[:, None], out=logits)
            d_logits.ravel()[target_idx] += 1
            np.matmul(group_inputs[:, :-1].T, d_logits, out=d_weights[group])
            np.matmul(row_ones[start:end], d_logits, out=d_biases[group])
            np.matmul(d_logits, weights[group].T, out=d_inputs[start:end])
    return target_logits - np.log(exp_sums), d_inputs, d_weights, d_biases


def _build_tree_paths(leaves: np.ndarray, before: np.ndarray) -> TreePaths:
    """Build the path from each of `leaves` to the root of its slot's tree.

    A slot's internal nodes start at row `before + 1` of the global node table. A slot of n ids uses a binary heap
    layout, with internal nodes 1 to n - 1 and leaves n to 2n - 1.
    """
    indices = np.flatnonzero(leaves > 1)
    indices = indices[np.argsort(-leaves[indices].astype(np.intp))]
    nodes = leaves[indices]
    before = before[indices]
    parents = [indices[:0]]
    branches = [leaves[:0]]
    levels = []
    start = 0
    while count := np.count_nonzero(nodes > 1):
        branches.append(nodes[:count] & 1)
        nodes = nodes[:count] >> 1
        parents.append(before[:count] + nodes)
        levels.append((slice(start, start := start + count), slice(count)))
    return TreePaths(indices, np.concatenate(parents), np.concatenate(branches), levels)


def _hierarchical_softmax_pass(
    table: np.ndarray,
    inputs: np.ndarray,
    paths: TreePaths,
    log_probs: np.ndarray,
    d_hidden: np.ndarray | None,
) -> list[tuple]:
    """Add the hierarchical softmax terms to `log_probs` and `d_hidden` in place, and return the node gradients."""
    hidden = inputs.take(paths.deep, axis=0)
    vectors = table.take(paths.forks, axis=0)
    signs = (2 * paths.turns - 1).astype(hidden.dtype)
    logits = np.empty(len(vectors), hidden.dtype)
    for level, active in paths.levels:
        np.einsum("ij,ij->i", vectors[level], hidden[active], out=logits[level])
    inv_odds = np.exp(np.minimum(-signs * logits, _MAX_LOGIT))
    path_log_probs = np.zeros(len(hidden), hidden.dtype)
    losses = np.log1p(inv_odds)
    for level, active in paths.levels:
        path_log_probs[active] -= losses[level]
    log_probs[paths.deep] += path_log_probs
    if d_hidden is None or not paths.levels:
        return []
    # Multiplying same-shape arrays is much faster than broadcasting a column over short rows.
    grads = np.repeat(signs * inv_odds / (1 + inv_odds), hidden.shape[1]).reshape(
        vectors.shape
    )
    d_inputs = np.zeros_like(hidden)
    vectors *= grads
    for level, active in paths.levels:
        d_inputs[active] += vectors[level]
        grads[level] *= hidden[active]
    _add_to_rows(d_hidden, paths.deep, d_inputs[:, :-1])
    return [("forks", *_sum_by_row(paths.forks, grads, len(table)))]


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique indices in `rows` and the sum of `values` for each. Indices must be below `row_count`."""
    # Only the entries at `rows` are accessed, so the cost does not depend on `row_count`.
    positions = np.arange(len(rows), dtype=np.int32)
    lookup = np.empty(row_count, np.int32)
    lookup[rows] = len(rows)
    np.minimum.at(lookup, rows, positions)
    is_first = lookup.take(rows) == positions
    first_idx = np.flatnonzero(is_first)
    dup_idx = np.flatnonzero(~is_first)
    unique_rows = rows.take(first_idx)
    sums = values.take(first_idx, axis=0)
    dup_values = values.take(dup_idx, axis=0)
    lookup[unique_rows] = positions[: len(unique_rows)]
    # View column pairs as complex numbers to add two columns at a time.
    dtype = (
        values.dtype
        if values.shape[1] % 2
        else np.result_type(values.dtype, np.complex64)
    )
    packed = sums.view(dtype)
    flat_idx = _flat_indices(1 << len(packed).bit_length(), packed.shape[1]).take(
        lookup.take(rows.take(dup_idx)), axis=0
    )
    np.add.at(packed.ravel(), flat_idx.ravel(), dup_values.view(dtype).ravel())
    return unique_rows, sums


@lru_cache(maxsize=8)
def _flat_indices(height: int, width: int) -> np.ndarray:
    return np.arange(height * width).reshape(height, width)


def _add_to_rows(
    table: np.ndarray, rows: np.ndarray | EllipsisType, values: np.ndarray
) -> np.ndarray:
    """Add `values` to `table[rows]` in place and return the updated rows. `rows` must not contain duplicates."""
    if not isinstance(rows, np.ndarray):
        table[rows] += values
        return table[rows]
    sums = table.take(rows, axis=0)
    sums += values
    # Writing each row as a single void item is much faster than writing it element by element.
    row_dtype = f"V{table.strides[0]}"
    table.view(row_dtype).put(rows, sums.view(row_dtype))
    return sums
