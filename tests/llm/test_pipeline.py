"""End-to-end pipeline tests on a synthetic corpus with injected toxic words, boilerplate and duplicates."""

from collections import Counter

import pytest

import corpus_pipeline
from riskframe.llm.arrays import CHUNK_SIZE
from riskframe.llm.documents import tokenizer_path
from riskframe.llm.queries import SENTENCEPIECE_MODEL_FILE
from riskframe.llm.sentence_pieces import decode_documents
from riskframe.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

BANNER = "Subscribe to our made-up newsletter today"
EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def restored_batch_size(spark):
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, ["a", "b", None][i % 3], text and len(text) or None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, EXTRA_COLUMNS_DDL), "n_dropped", "toxicity", "copies"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 150) + f"\n{BANNER}" * (doc_id < 10))
        for doc_id in range(120)
    ]
    toxic = [
        (doc_id, f"grobnik {generate_text(doc_id, 150)} murkwit")
        for doc_id in range(200, 240)
    ]
    duplicates = [
        (300, clean[50][1]),
        (301, replace_random_words(clean[51][1], 1, 1)),
        clean[52],
        (None, clean[53][1]),
    ]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 400))
    labels = [(doc_id, 0) for doc_id, _ in clean[:80]] + [
        (doc_id, 1) for doc_id, _ in toxic[:25]
    ]
    docs = write_tables(
        spark,
        tmp_path,
        clean + toxic + duplicates + edge_cases + [(-1, BANNER)],
        labels,
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) == CHUNK_SIZE
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    non_toxic_rows, line_deduped_rows, doc_deduped_rows, mixed_rows = (
        df.collect() for df in stage_dfs
    )
    assert Counter(row.doc_id for row in line_deduped_rows) == Counter(
        doc_id for doc_id, _ in clean + duplicates + edge_cases
    )
    assert Counter(row.doc_id for row in non_toxic_rows) == Counter(
        [-1, *(row.doc_id for row in line_deduped_rows)]
    )
    assert [row.doc_id for row in line_deduped_rows if BANNER in (row.text or "")] == [
        9
    ]
    assert all(
        row.n_chars == len(row.text) and row.n_dropped == "own n_dropped"
        for row in line_deduped_rows
        if row.text
    )
    assert sorted(row.doc_id for row in doc_deduped_rows) == [
        doc_id for doc_id, _ in clean + edge_cases
    ]

    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len((row.text or "").split())
    source_shares = [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert source_shares == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)
    decoded_rows = (
        decode_documents(result_df, tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, decoded_rows)) == Counter(
        (row.doc_id, row.text or "") for row in mixed_rows
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
