import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from riskframe.llm import line_dedup
from riskframe.llm.line_dedup import deduplicate_batch, deduplicate_lines
from riskframe.llm.line_runs import LineHashIndex
from riskframe.sources import files
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, settings

BANNER = "A made-up banner that many pages repeat"


def brute_force_line_dedup(rows, seen_rows, min_docs=3):
    """Yield `rows` with duplicate lines removed, using document frequencies computed from `seen_rows`."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in seen_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_pages(num_pages, seed=0):
    rng = random.Random(seed)
    line_pool = [generate_text(i, 6) for i in range(2 * num_pages)] + [
        BANNER,
        f" \t{BANNER.upper()}\r",
        "short",
        "",
    ] * 30
    line_pool += ["É" * 19, "É" * 20, "é" * 20, "🧬" * 19, " " + BANNER] * 3
    return [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for doc_id in range(num_pages)
    ]


@pytest.mark.parametrize("batches, min_docs, hot_lines", [(1, 2, 0), (4, 3, 2)])
def test_matches_brute_force_regardless_of_batch_count(
    spark, monkeypatch, batches, min_docs, hot_lines
):
    rows = (
        generate_pages(600)
        + list(enumerate(EDGE_CASE_TEXTS, 700))
        + [(-5, f"{BANNER}\nown words\n" * 30_000)]
    )
    repeated_line = "a line in one document that comes three times"
    rows += [
        (800, repeated_line),
        (800, repeated_line),
        (800, f"{repeated_line}\nmore"),
        (None, f"{repeated_line}\n{BANNER}"),
    ]
    original_hot_key_hashes = line_dedup.hot_key_hashes
    monkeypatch.setattr(
        line_dedup,
        "hot_key_hashes",
        lambda *args: original_hot_key_hashes(*args)[:hot_lines],
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = deduplicate_lines(documents(spark, rows), min_docs, batches=batches)
        assert row_multiset(result_df) == row_multiset(
            brute_force_line_dedup(rows, rows, min_docs)
        )


def test_deduplicates_against_all_seen_batches_across_index_reload_and_compaction(
    spark, tmp_path
):
    rows = generate_pages(200, seed=1)
    random.Random(1).shuffle(rows)
    for end in range(40, 201, 40):
        index = LineHashIndex(
            spark, str(tmp_path / "it's a folder"), fanout=2, buckets=3
        )
        batch = rows[end - 40 : end]
        assert row_multiset(
            deduplicate_batch(documents(spark, batch), index)
        ) == row_multiset(brute_force_line_dedup(batch, rows[:end]))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert "Exchange" not in get_executed_plan(index.repeated())
    for part_file in tmp_path.glob(f"*/{index.levels[2][0]}/*.parquet"):
        hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_interrupted_batch_is_not_committed_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    rows = generate_pages(30)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "mark", raise_interrupted)
        deduplicate_batch(documents(spark, rows), LineHashIndex(spark, tmp_path))
    index = LineHashIndex(spark, tmp_path, buckets=2)
    assert index.repeated().count() == 0
    for _ in range(2):
        assert row_multiset(
            deduplicate_batch(documents(spark, rows), index)
        ) == row_multiset(brute_force_line_dedup(rows, rows))
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in (tmp_path / index.levels[0][1]).glob("*.parquet")
        )
        == 0
    )
    with pytest.raises(ValueError, match="min_docs=3"):
        LineHashIndex(spark, tmp_path, min_docs=2)


def test_preserves_extra_columns_and_overwrites_existing_count_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(n, f"{BANNER}\n{n}") for n in range(3)]),
        "lines",
        "lost",
        "N_LINES",
    )
    result_df = deduplicate_lines(docs_df, batches=1)
    assert result_df.columns == [*docs_df.columns[:-1], "n_lines", "n_dropped"]
    first_row = result_df.orderBy("doc_id").first()
    assert (
        first_row.text,
        first_row.lines,
        first_row.row_key,
        first_row.n_dropped,
    ) == ("0", "own lines", "own row_key", 1)


def test_downstream_filter_does_not_recompute_split(spark):
    result_df = deduplicate_lines(
        documents(spark, generate_pages(9)), batches=1
    ).filter("text != ''")
    assert get_executed_plan(result_df).count("split(") == 1


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
