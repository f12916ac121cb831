"""Tests for the corpus jobs against the sample tables."""

import zlib

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import queries, queries_sql
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_line_report, queries_sql.REPEATED_LINE_REPORT),
        (queries.license_report, queries_sql.LICENSE_PHRASES),
    ],
    ids=["near duplicates", "repeated lines", "licenses"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    expected = run_corpus_sql(sql, medium_dir)
    assert_same_rows(job(spark, medium_dir).select(expected.column_names), expected)


def test_nearest_neighbours_meets_recall_target(spark, medium_dir):
    embeddings = pd.read_parquet(f"{medium_dir}/embeddings.parquet").set_index("vec_id")
    vectors = np.stack(embeddings.embedding)
    neighbours = queries.nearest_neighbours(spark, medium_dir).toPandas()
    recalls = [
        neighbours.vec_id[neighbours.query_id == query_id]
        .isin(scores.drop(query_id).nlargest(20).index)
        .sum()
        / 20
        for query_id in embeddings.index[embeddings.index % 20 == 0]
        for scores in [
            pd.Series(vectors @ embeddings.embedding[query_id], embeddings.index)
        ]
    ]
    assert np.mean(recalls) >= 0.95


def test_detects_toxicity_in_held_out_documents(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).drop("toxic_spans").toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.02


def test_source_mix_meets_targets_within_tolerance(spark, medium_dir):
    by_source = queries.source_mix(spark, medium_dir).toPandas().groupby("source")
    assert by_source.target.first().sum() == pytest.approx(
        by_source["size"].sum().sum()
    )
    np.testing.assert_allclose(
        by_source.taken.sum(), by_source.target.first(), rtol=0.05
    )


def test_every_document_round_trips_through_token_ids(spark, medium_dir):
    checks_df = queries.sentence_piece_ids(spark, medium_dir).selectExpr(
        "every(round_trips)", "every(has_parity)"
    )
    assert checks_df.collect() == [(True, True)]


def test_every_document_has_finite_pseudo_likelihood(spark, medium_dir):
    scores = queries.pseudo_likelihoods(spark, medium_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(
        pd.read_parquet(f"{medium_dir}/documents.parquet").doc_id
    )
    assert (
        np.isfinite(scores.log_likelihood).all()
        and ((scores.log_likelihood < 0) == (scores.n_words > 0)).all()
    )
