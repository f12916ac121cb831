"""Jobs that run the corpus operators on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from riskframe.llm.documents import tokenizer_path, sanitized_text
from riskframe.llm.jaccard_join import JaccardJoin
from riskframe.llm.licenses import LicenseScanner
from riskframe.llm.line_dedup import deduplicate_lines
from riskframe.llm.lm_scoring import train_masked_model
from riskframe.llm.mixing import SourceMixer, assign_cyclic_weights
from riskframe.llm.neighbours import NeighbourIndex
from riskframe.llm.sentence_pieces import encode_documents
from riskframe.llm.toxicity import ToxicityModel, train_toxicity_model
from riskframe.sources.tables import repartition_if_small, table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model to predict `labels.toxic`, excluding the held-out documents."""
    labels = (
        spark.read.parquet(table_path(data_dir, "labels"))
        .filter(~is_held_out())
        .select("doc_id", "toxic")
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir), labels)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group documents into connected components by word-shingle Jaccard similarity, labelled by their smallest id."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), width, threshold
    ).components()


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document, check that it round-trips, and validate the ids against the `sentencepiece` library."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_documents(
        docs, model_path or tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).drop("text")


def source_mix(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Plan a data mix that assigns the repeating weights 5, 2, 1 to the sources in name order."""
    docs = read_corpus_table(spark, data_dir)
    return SourceMixer(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget, max_epochs
    ).plan()


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus, and score each document's pseudo-likelihood."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return train_masked_model(docs).score(docs).drop("text")


def repeated_line_report(
    spark: SparkSession, data_dir: str, min_docs: int = 3, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines across documents, and report each one's line counts and the SHA-256 of its remaining text."""
    deduplicated_df = deduplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), min_docs, min_chars
    )
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, flag scores at or above `threshold`, and locate the toxic spans."""
    scored_df = toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    predicted = (col("toxicity") >= threshold).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, col("toxicity").alias("score"), predicted, "toxic_spans"
    )


def license_report(
    spark: SparkSession, data_dir: str, containment: float = 0.8
) -> DataFrame:
    """Label every document by the license phrases and notices that it contains."""
    return LicenseScanner(
        read_corpus_table(spark, data_dir), containment=containment
    ).report()
