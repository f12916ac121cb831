"""Pipeline that turns raw documents into a tokenized training mix.

    documents -> toxicity -> line dedup -> near duplicates -> source mix -> token ids

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input columns. See each operator's documentation for how it handles null texts and ids, duplicate rows and empty tables.
Stages that send text to Python workers lower the session's Arrow batch size, if unset, to limit executor memory use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from riskframe.llm.documents import WORD_PATTERN, tokenizer_path
from riskframe.llm.jaccard_join import JaccardJoin
from riskframe.llm.line_dedup import deduplicate_lines
from riskframe.llm.mixing import SourceMixer, assign_cyclic_weights
from riskframe.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    toxicity_model,
)
from riskframe.llm.sentence_pieces import encode_documents
from riskframe.llm.tasks import limit_arrow_batch_size
from riskframe.sources.outputs import JobOutput


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    limit_arrow_batch_size(spark)
    return toxicity_model(spark, sf_dir).without_toxic(docs, TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in three or more documents, update `n_chars` and drop documents emptied as a result."""
    deduped_df = deduplicate_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
        )
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(col("doc.n_chars"))
        )
    is_emptied = (col("n_dropped") > 0) & ~col("text").rlike(WORD_PATTERN)
    return deduped_df.filter(~is_emptied).select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (5-word shingles, Jaccard threshold 0.8)."""
    limit_arrow_batch_size(spark)
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving the total corpus size."""
    return SourceMixer(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).mixed()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by round-trip decoding."""
    limit_arrow_batch_size(spark)
    return encode_documents(docs, tokenizer_path(SENTENCEPIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes `NAME.parquet` under `output_dir` for the next stage to read."""
    output = JobOutput(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs
