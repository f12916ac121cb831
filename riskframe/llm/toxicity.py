"""Toxic span detection with a conditional random field (CRF), and document-level toxicity scoring."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct, xxhash64

from riskframe import SEED
from riskframe.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from riskframe.llm.crf import INSIDE, OUTSIDE, SpanTagger
from riskframe.llm.documents import hash_sample, sanitized_text
from riskframe.llm.tasks import append_arrow_columns, release_memory
from riskframe.llm.word_labels import infer_word_tags
from riskframe.llm.words import TokenizedTexts, split_words
from riskframe.sources.tables import create_small_df
from riskframe.sources.workspace import materialize

# Score documents by their top-k marginals, so that length neither dilutes a toxic span nor inflates the score.
_TOP_K_MARGINALS = 3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A span tagger with logistic `calibration` weights that map a document's top-k marginals to its score."""

    tagger: SpanTagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, spans: list[list[dict] | None] = ()
    ) -> "ToxicityModel":
        """Fit on labelled texts. Annotated `spans`, where given, override a text's inferred word tags."""
        tokens = split_words(texts)
        release_memory()
        tags = infer_word_tags(tokens, is_toxic)
        for doc_start, doc_end, doc_spans in zip(
            tokens.offsets, tokens.offsets[1:], spans
        ):
            if doc_spans is not None:
                doc_tags, (starts, ends) = (
                    tags[doc_start:doc_end],
                    tokens.spans[doc_start:doc_end].T,
                )
                doc_tags[:] = OUTSIDE
                for span in doc_spans:
                    doc_tags[(starts < span["end"]) & (ends > span["start"])] = INSIDE
        if not (tags == INSIDE).any():
            return cls(
                SpanTagger(np.zeros(0, np.uint64), np.zeros(0), -np.inf, 0.0),
                np.full(_TOP_K_MARGINALS + 1, -40.0),
            )
        tagger = SpanTagger.fit(tokens, tags)
        return cls(
            tagger,
            _calibrate(
                _top_marginal_features(tokens, tagger.marginals(tokens)), is_toxic
            ),
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the toxicity score and toxic spans for each text."""
        tokens = split_words(texts)
        marginals = self.tagger.marginals(tokens)
        return _sigmoid(
            _top_marginal_features(tokens, marginals) @ self.calibration
        ), _extract_spans(tokens, marginals)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `toxicity` (0 to 1) and `toxic_spans` columns.

        A span is a run of consecutive words, each with a toxic probability above 0.5. It holds zero-based `start` and
        `end` code point offsets and its maximum `probability`. Each row is scored independently on its full text.
        Null texts and texts with no words get the baseline (intercept-only) score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "toxicity double, toxic_spans array<struct<start: long, end: long, probability: double>>"
        return append_arrow_columns(
            docs,
            sanitized_text(),
            lambda texts: broadcast_model.value.judge(texts),
            schema,
        )

    def without_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        scored_df = self.score(docs.select(struct("*").alias("doc"), "text"))
        return scored_df.filter(col("toxicity") < threshold).select("doc.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    class_documents: int = 2000,
    class_chars: int = 5_000_000,
    seed: int = SEED,
) -> ToxicityModel:
    """Fit on a sample of untruncated texts, capped per class at `class_documents` texts and `class_chars` characters.

    `labels` has `doc_id`, `toxic` and optionally `spans`, a list of `start` and `end` offsets marking toxic words.
    Without spans, word tags are inferred from document labels. Null ids and labels other than 0 and 1 are ignored,
    and identical texts with identical labels are deduplicated. If no word is tagged toxic, the model flags nothing.
    """
    spans = (
        col("spans")
        if "spans" in labels.columns
        else lit(None).cast("array<struct<start: long, end: long>>")
    )
    labels = labels.filter(isnotnull("doc_id")).select(
        "doc_id", col("toxic").cast("int"), spans.alias("spans")
    )
    clean, toxic = (
        hash_sample(labels.filter(f"toxic = {value}"), "doc_id", class_documents, seed)
        for value in (0, 1)
    )
    sample = (
        docs.select("doc_id", sanitized_text())
        .join(broadcast(clean.union(toxic)), "doc_id")
        .drop("doc_id")
    )
    sample = materialize(
        sample.distinct().withColumn(
            "draw", xxhash64(lit(seed), "text", "toxic", "spans")
        )
    )

    remaining_chars = [class_chars, class_chars]
    selected_keys = []
    lengths_df = (
        sample.select("draw", "toxic", F.length("text"))
        .orderBy("draw")
        .limit(2 * class_documents)
    )
    for sample_key, label, length in lengths_df.collect():
        if length <= remaining_chars[label]:
            remaining_chars[label] -= length
            selected_keys.append((sample_key,))
    selected_df = broadcast(
        create_small_df(docs.sparkSession, selected_keys, "draw long")
    )
    table = sample.join(selected_df, "draw").toArrow().sort_by("draw")
    is_toxic = table["toxic"].to_numpy() == 1
    model = ToxicityModel.fit(
        table["text"].combine_chunks(), is_toxic, table["spans"].to_pylist()
    )
    release_memory()
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _top_marginal_features(tokens: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Build one feature row per text: its top-k marginals in descending order, followed by 1 for the intercept."""
    features = np.zeros((len(tokens.offsets) - 1, _TOP_K_MARGINALS + 1))
    for row, doc_marginals in zip(features, np.split(marginals, tokens.offsets[1:-1])):
        top_k = np.sort(doc_marginals)[: -_TOP_K_MARGINALS - 1 : -1]
        row[: len(top_k)] = top_k
    features[:, -1] = 1
    return features


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.05
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = l2_penalty * np.eye(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (is_toxic - predicted) - ridge @ weights
        )
    return weights


def _extract_spans(tokens: TokenizedTexts, marginals: np.ndarray) -> pa.ListArray:
    toxic_idx = np.flatnonzero(marginals > 0.5)
    runs = run_offsets(toxic_idx - np.arange(len(toxic_idx)), tokens.owners[toxic_idx])
    first = toxic_idx[runs[:-1]]
    last = toxic_idx[runs[1:] - 1]
    columns = (
        tokens.spans[first, 0],
        tokens.spans[last, 1],
        np.maximum.reduceat(marginals[toxic_idx], runs[:-1]),
    )
    span_counts = np.bincount(tokens.owners[first], minlength=len(tokens.offsets) - 1)
    return to_list_array(
        lengths_to_offsets(span_counts),
        pa.StructArray.from_arrays(columns, ["start", "end", "probability"]),
    )
