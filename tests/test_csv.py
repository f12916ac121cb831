import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from riskframe.operators.csv_text import parse_lines
from riskframe.plans.ingest import ingest_transaction_csv
from riskframe.schema import DOUBLE, INT, TEXT, struct_of
from riskframe.sources.csv_files import read_csv, read_lines, write_csv
from riskframe.sources.tables import read_transactions, create_small_df
from tests.made_up import EDGE_CASE_TEXTS, generate_edge_case_tables
from tests.support import assert_same_rows, settings

SCHEMA = struct_of(name=TEXT, size=INT, price=DOUBLE)


def test_round_trip_preserves_strings_and_numeric_precision(spark, tmp_path):
    # Synthetic edge-case strings.
    rng = random.Random(4)
    texts = [None, *EDGE_CASE_TEXTS, "x" * 100_000, "\uffff\ufffe\uffff"]
    texts += [
        "".join(rng.choices("a,\"\\\n\r\t #'\x00﻿ é", k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    records = [
        (text, i, rng.random() * 10 ** rng.randint(-30, 30), text)
        for i, text in enumerate(texts)
    ]
    df = create_small_df(
        spark, records, "first string, number long, figure double, last string"
    )
    path = str(tmp_path / "absent" / "parents" / "table")
    write_csv(df.limit(3), path)
    write_csv(df, path)
    assert (
        read_csv(spark, path, df.schema, missing_tokens=False)
        .orderBy("number")
        .collect()
        == records
    )


def test_schema_inference_uses_all_rows(spark, tmp_path):
    lines = ["whole,fraction,words,unit price", *["1,2,3,NA"] * 2000, "n/a,2.5,three,"]
    (tmp_path / "table.csv").write_text("\r\n".join(lines))
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("fraction", "double"),
        ("words", "string"),
        ("unit price", "double"),
    ]
    assert df.tail(2) == [(1, 2.0, "3", None), (None, 2.5, "three", None)]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("name,price,size\na,1,2\n", "header does not conform"),
        ("name,size,price\na,1\n", "MALFORMED_CSV_RECORD"),
        ("name,size,price\na,b,2\n", "CAST_INVALID_INPUT"),
    ],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content, message):
    (tmp_path / "table.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        read_csv(spark, str(tmp_path / "table.csv"), SCHEMA).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 501))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert [line.line_id for line in sorted(lines, key=lambda line: line[1:])] == list(
        range(1, 1001)
    )
    assert all(
        line.line_text == f"{line.file_name[-5:]} {line.line_no}" for line in lines
    )


def test_parse_lines_validates_quoting_before_numeric_fields(spark):
    # Synthetic lines, including deliberately corrupt records.
    expected = {
        '"a,""b""",2.0,-2.5E+3': ("loaded", 'a,"b"', 2, -2500.0),
        ' a\\,"NA",': ("loaded", " a\\", None, None),
        'a"b,1,1': ("malformed", None, None, None),
        '"a,x,1': ("malformed", None, None, None),
        "a,x,1,1": ("malformed", None, None, None),
        "a,1.5,1": ("bad_number", None, None, None),
        "a,2147483648,1": ("bad_number", None, None, None),
        "a,1,1 ": ("bad_number", None, None, None),
        '"' + '""' * 50_000 + '",1,1': ("loaded", '"' * 50_000, 1, 1.0),
    }
    lines_df = create_small_df(
        spark,
        [(line,) for line in ["", "name,size,price", *expected]],
        "line_text string",
    )
    assert {
        row[0]: row[1:]
        for row in parse_lines(lines_df, SCHEMA, "name,size,price").collect()
    } == expected


def test_ingest_rerun_overwrites_transactions_and_quarantine(spark, odd_dir, tmp_path):
    first_count = ingest_transaction_csv(spark, odd_dir, str(tmp_path)).count()
    rerun_count = ingest_transaction_csv(spark, odd_dir, str(tmp_path)).count()
    loaded_df = read_transactions(spark, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert first_count == rerun_count == loaded_df.count() + quarantine_df.count()
    assert quarantine_df.columns == [
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        "reason",
    ]
    assert {row.reason for row in quarantine_df.collect()} == {
        "malformed",
        "bad_number",
    }


def test_ingest_from_csv_file_matches_ingest_from_lines_table(spark, odd_dir, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\r\n".join(
            line["line_text"]
            for line in generate_edge_case_tables()["transaction_csv_lines"]
        )
    )
    file_df = ingest_transaction_csv(spark, str(tmp_path), csv_path=str(export_path))
    assert_same_rows(
        file_df.withColumn("line_id", file_df.line_id - 1),
        ingest_transaction_csv(spark, odd_dir),
    )
