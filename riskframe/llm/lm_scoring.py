"""Score documents by masked pseudo-likelihood: the probability of each word given its left and right context.

The model is trained on every word of the corpus, with a vocabulary derived from the corpus word counts. A word too
rare to have its own id is predicted as the rare-word class and then weighted by its count; as context, it uses a
hashed embedding. Only out-of-vocabulary words incur a spelling penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskframe import SEED
from riskframe.llm.documents import sanitized_text
from riskframe.llm.lexicon import RARE_WORD_ID, Lexicon, build_lexicon
from riskframe.llm.tasks import append_arrow_columns, map_partitions, text_chunks
from riskframe.llm.window_network import WindowNetwork
from riskframe.llm.words import TokenizedTexts, split_words

# Number of slices the weights are split into for averaging, with one task per slice.
_WEIGHT_SLICES = 256


@dataclass(frozen=True, eq=False)
class MaskedLanguageModel:
    """A `network` sized for the `lexicon`, together with its `weights`."""

    network: WindowNetwork
    lexicon: Lexicon
    weights: np.ndarray

    def word_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return the natural log-probability of each word given its context."""
        hashes, ids, in_class_log_probs = self.lexicon.find(words.forms)
        windows = _iter_context_windows(
            self.network, words, hashes, ids, np.arange(len(words.codes))
        )
        scores = [
            self.network.log_probabilities(self.weights, *window) for window in windows
        ]
        return (
            np.concatenate(scores) + in_class_log_probs[words.codes]
            if scores
            else np.zeros(0)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, total `log_likelihood` and `pseudo_perplexity`, overwriting columns of the same names.

        Text that is null or has no words gets 0, 0 and null. Each row's score depends only on its own text.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> tuple:
            words = split_words(texts, with_spans=False)
            counts = np.diff(words.offsets)
            totals = np.bincount(
                words.owners, broadcast_model.value.word_scores(words), len(texts)
            )
            return (
                counts,
                totals,
                pa.array(
                    np.exp(np.minimum(-totals / np.maximum(counts, 1), 700)),
                    mask=counts == 0,
                ),
            )

        return append_arrow_columns(
            docs,
            sanitized_text(),
            score_batch,
            "n_words long, log_likelihood double, pseudo_perplexity double",
        )


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    rounds: int = 4,
    epochs: int = 1,
    learning_rate: float = 0.1,
    seed: int = SEED,
    coverage: float = 0.95,
) -> MaskedLanguageModel:
    """Build a lexicon from all texts, then train on them for `epochs` epochs. Duplicate rows are included.

    The network is sized to the number of ids needed for `coverage`; see `build_lexicon`. Each epoch has `rounds`
    rounds over disjoint shards of the texts. Every task trains a replica of the network on its partition, and each
    weight is averaged over the replicas that updated it, weighted by their word counts. The model therefore depends
    on how the rows are partitioned. A corpus with no words produces an untrained model.
    """
    texts = docs.select(sanitized_text())
    sc = docs.sparkSession.sparkContext
    lexicon = build_lexicon(texts, coverage)
    network = network.sized_for(lexicon.id_uses)
    weights = network.initial_weights(lexicon.id_uses, seed)
    broadcast_model_spec = sc.broadcast((network, lexicon))
    for round_no in range(epochs * rounds):
        shard = texts.filter(pmod(xxhash64("text"), lit(rounds)) == round_no % rounds)
        broadcast_weights = sc.broadcast(weights)
        train = partial(
            _train_replica,
            broadcast_model_spec,
            broadcast_weights,
            learning_rate / (1 + round_no) ** 0.5,
            seed + round_no,
        )
        updates = map_partitions(
            shard, train, "slice_no int, words long, is_changed binary, changes binary"
        )
        mean_updates = (
            updates.groupBy("slice_no")
            .applyInArrow(_average_weight_updates, "slice_no int, changes binary")
            .collect()
        )
        broadcast_weights.destroy()
        weight_slices = np.array_split(weights, _WEIGHT_SLICES)
        for slice_no, deltas in mean_updates:
            weight_slices[slice_no] += np.frombuffer(
                deltas, np.float32, len(weight_slices[slice_no])
            )
    broadcast_model_spec.destroy()
    return MaskedLanguageModel(network, lexicon, weights)


def _iter_context_windows(
    network: WindowNetwork,
    words: TokenizedTexts,
    hashes: np.ndarray,
    ids: np.ndarray,
    order: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of contexts and targets. Rare words use hashed ids as context and `RARE_WORD_ID` as targets."""
    context_ids = np.where(ids == RARE_WORD_ID, network.context_ids(hashes), ids)
    for contexts, targets in network.windows(
        context_ids[words.codes], words.owners, order
    ):
        yield contexts, np.where(targets < network.id_count, targets, RARE_WORD_ID)


def _train_replica(
    fixed: Broadcast,
    shipped: Broadcast,
    rate: float,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Train on one partition with AdaGrad, and yield the update mask and deltas for each weight slice."""
    (network, lexicon), rng, n_words = fixed.value, np.random.default_rng(seed), 0
    weights = shipped.value.copy()
    squared_grad_sums = np.ones_like(shipped.value)
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"], with_spans=False)
        hashes, ids, _ = lexicon.find(words.forms)
        n_words += len(words.codes)
        for contexts, targets in _iter_context_windows(
            network, words, hashes, ids, rng.permutation(len(words.codes))
        ):
            network.learn(weights, squared_grad_sums, contexts, targets, rate)
    if n_words:
        weights -= shipped.value
        masks, deltas = [], []
        for delta_slice in np.array_split(weights, _WEIGHT_SLICES):
            is_changed = delta_slice != 0
            masks.append(np.packbits(is_changed).tobytes())
            # Deltas are small relative to the weights, so half precision is sufficient.
            deltas.append(delta_slice.compress(is_changed).astype(np.float16).tobytes())
        yield range(_WEIGHT_SLICES), [n_words] * _WEIGHT_SLICES, masks, deltas


def _average_weight_updates(
    key: tuple[pa.Scalar, ...], copies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average a slice's weight deltas across replicas, weighted by word count.

    Only replicas that updated a weight contribute, so those that never saw a word do not dilute its update.
    """
    weighted_sum, word_counts = 0.0, 0.0
    for batch in copies:
        for update in batch.to_pylist():
            is_changed = np.unpackbits(
                np.frombuffer(update["is_changed"], np.uint8)
            ).view(bool)
            weighted_deltas = np.zeros(len(is_changed))
            weighted_deltas[is_changed] = (
                np.frombuffer(update["changes"], np.float16).astype(float)
                * update["words"]
            )
            weighted_sum += weighted_deltas
            word_counts += is_changed * float(update["words"])
    mean = (weighted_sum / np.maximum(word_counts, 1)).astype(np.float32)
    yield pa.record_batch({"slice_no": pa.array([key[0]]), "changes": [mean.tobytes()]})
