"""Small input tables. All IDs, amounts and malformed strings are synthetic test data."""

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.schema import (
    EXPORT_HEADER,
    FEATURES,
    FIELD_TYPES,
    JSON_NAMES,
    TABLE_SCHEMAS,
    TEXT,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "N/A",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "café",
    "café",
    "🧺",
    "～",
    "${x}'",
]
EDGE_CASE_TIMESTAMPS = [
    "2025-02-28T23:30:00-03:30",
    "2025-01-01T00:10:00+03:00",
    "2025-01-31 23:50:00-00:30",
    "2025-03-09 02:30:00",
    "2025-02-30T10:15:00Z",
    "2025-01-14T24:00:00Z",
    "2025-01-14T10:00:60Z",
    "2025-01-14T10:00:00Z\n",
    " 2025-01-14T10:00:00Z",
    "2025-01-14T10:00:00.5Z",
    "2025-01-14",
    "0000-00-00 00:00:00",
    "",
]
# Just before the daylight saving time transition in North America.
START = datetime(2025, 3, 9, 1)
THRESHOLDS = [-0.731, -0.213, 0.117, 0.509, 1.013]
SAVED_MODELS = (
    "model_runs",
    "saved_coefficients",
    "saved_tree_nodes",
    "saved_centroids",
)


def as_arrow(table_name: str, records: Sequence[dict]) -> pa.Table:
    """Convert records to an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Sequence[dict] | pa.Table
) -> str:
    """Append a Parquet part file to the named table in `data_dir`."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else as_arrow(table_name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def make_transaction(
    row_order: int,
    customer: str | None,
    amount: float | None,
    time: str | None = None,
    **fields,
) -> dict:
    ids = {
        "row_order": row_order,
        "transaction_id": f"t{row_order}",
        "customer_id": customer,
    }
    return {
        **ids,
        "amount": amount,
        "transaction_start_time": time,
        "arrived_at": START,
        **fields,
    }


def make_request_body(customer="c1", **fields) -> str:
    return json.dumps(
        {"CustomerId": customer, **dict.fromkeys(JSON_NAMES.values(), 0.25), **fields}
    )


def _generate_transactions(
    rng: random.Random, num_rows: int, num_customers: int
) -> list[dict]:
    rows = []
    for i in range(num_rows):
        amount = rng.choice(
            [
                0.1,
                0.0,
                -0.0,
                500.0,
                -40.0,
                math.nan,
                9e6,
                *[round(rng.gauss(200, 300), 2)] * 8,
            ]
        )
        time = datetime(2024, rng.choice([8, 10, 11]), 1) + timedelta(
            minutes=rng.randrange(40_000)
        )
        row = {
            "transaction_id": rng.choice(["", "T1", *[f"t{rng.randrange(250)}"] * 10]),
            "batch_id": f"b{i % 31}",
            "account_id": f"a{i % 30}",
            "subscription_id": None,
            "customer_id": rng.choice(
                ["hot"] * 4
                + ["", "C1", "NA"]
                + [f"c{rng.randrange(num_customers)}"] * 5
            ),
            "currency_code": rng.choice(["XQS", "XQS", "xqs"]),
            "country_code": 999,
            "provider_id": rng.choice("pqr"),
            "product_id": f"p{rng.randrange(40)}",
            "product_category": rng.choice(
                [*EDGE_CASE_TEXTS, "x" * 2500, f"new{num_customers}"]
            ),
            "channel_id": f"once{num_rows}" if i == 1 else rng.choice(["app", "web"]),
            "amount": amount,
            "transaction_value": rng.choice([abs(amount)] * 9 + [7e4]),
            "transaction_start_time": rng.choice(
                [f"{time.isoformat()}Z", str(time), rng.choice(EDGE_CASE_TIMESTAMPS)]
            ),
            "pricing_strategy": rng.choice([0, 1, 2, 2, 2, 2, 2, 2, 2, 2, 4]),
            "fraud_result": rng.choice([0, 0, 0, 0, 0, 1, 7]),
        }
        row = {
            name: None if rng.random() < 0.06 else value for name, value in row.items()
        }
        rows.append(rng.choice(rows) if i % 17 == 16 else row)
    rows += [
        {"customer_id": "nothing known"},
        {"customer_id": "credits only", "amount": -5.0},
        {},
    ]
    row_orders = rng.sample(range(5, 10 * num_rows), len(rows))
    return [
        {
            **row,
            "row_order": row_order,
            "arrived_at": START + timedelta(hours=rng.randrange(3)),
        }
        for row, row_order in zip(rows, row_orders)
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    texts = [
        "a",
        " a ",
        "",
        "NA",
        '"NA"',
        '""',
        '"a,b"',
        '"a""b"',
        '""""',
        "a\\",
        '"a\\"',
        "#N/A N/A",
        "7",
        "🧺",
    ]
    numbers = ["2", "2", "2", "+2", "-2.0", '"4"', "2.", "1e2", "", "NaN", "null"]
    bad_numbers = [
        "2.5",
        ".5",
        " 2",
        "2d",
        "0x2",
        "1e999",
        "inf",
        '"12,500"',
        "2147483648",
        "9" * 19,
        "٢",
        ".",
        "-",
    ]
    lines = ["", EXPORT_HEADER, " ", "," * 15]
    for i in range(150):
        fields = [
            rng.choice(texts if dtype == TEXT else numbers)
            for dtype in FIELD_TYPES.values()
        ]
        fields[1] = "never a number"
        if i % 3 == 0:
            fields[rng.choice([6, 11])] = bad_numbers[i // 3 % len(bad_numbers)]
        if i % 10 == 1:
            fields[rng.choice([0, 9, 15])] = rng.choice(
                ['"open', 'a"b', '"a"b', ' "a"', "a,b"]
            )
        lines.append(",".join(fields[: 15 if i % 25 == 2 else 16]))
    return [
        {"line_id": i, "file_name": "export.csv", "line_no": i + 1, "line_text": line}
        for i, line in enumerate(lines + lines[:10])
    ]


def _generate_feature_values(rng: random.Random) -> list[float]:
    return [
        0.1,
        *(
            rng.choice([*THRESHOLDS, 0.0, round(rng.gauss(0, 2), 6)])
            for _ in FEATURES[1:]
        ),
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        "",
        "null",
        "7",
        "{}",
        "[]",
        f"[{make_request_body()}]",
        make_request_body()[:-9],
        make_request_body() + "x",
    ]
    bodies += [make_request_body(customer) for customer in (7, None, ["c"], "", " c ")]
    bodies += [
        make_request_body(Amount=value)
        for value in ("1.5", "-2E-1", " 1", "NaN", "1e999", "", None, True, [1], {})
    ]
    bodies += [
        make_request_body()[:-1] + f', "Amount": {value}}}'
        for value in ("2", "null", '"high"')
    ]
    bodies += [
        make_request_body().replace("Value", "value"),
        make_request_body(context={"Amount": "unknown"}),
    ]
    for _ in range(60):
        bodies.append(
            make_request_body(
                f"c{rng.randrange(9)}",
                **dict(zip(JSON_NAMES.values(), _generate_feature_values(rng))),
            )
        )
    rows = [
        {
            "request_id": i,
            "received_at": START + timedelta(minutes=30 * rng.randrange(9)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    rows[0]["received_at"] -= timedelta(days=400)
    return rng.sample(
        rows + rows[::7] + rows[-1:] * 40, k=len(rows) + len(rows[::7]) + 40
    )


def _generate_holdout_scores(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(400):
        run_id = rng.choice([1, 2, 2, 3, 4, 99])
        rows.append(
            {
                "score_id": i,
                "run_id": run_id,
                "scored_at": rng.choice(
                    [None, *(datetime(2024, month, 1) for month in (1, 2, 5))]
                ),
                "channel_id": rng.choice([None, "", "app"]),
                "product_category": rng.choice(EDGE_CASE_TEXTS),
                "logged_score": rng.choice(
                    [None, math.nan, 0.0, 0.3, 0.5, 1.0, rng.random(), rng.random()]
                ),
                "is_high_risk": 1 if run_id == 3 else rng.choice([None, 0, 0, 1]),
            }
        )
    return rows


def _generate_loans(rng: random.Random) -> list[dict]:
    """Generate loans for known and unknown borrowers, some issued exactly at an edge-case timestamp."""
    timestamps = [
        None,
        datetime(2020, 1, 1),
        datetime(2025, 3, 1, 3),
        datetime(2025, 3, 9, 2, 30),
    ]
    return [
        {
            "loan_id": i,
            "customer_id": rng.choice(
                [
                    None,
                    "",
                    "hot",
                    "hot",
                    "HOT",
                    "nothing known",
                    *[f"c{rng.randrange(70)}"] * 6,
                ]
            ),
            "issued_at": rng.choice(
                [
                    *timestamps,
                    *[datetime(2024, 8, 1) + timedelta(hours=rng.randrange(4000))] * 5,
                ]
            ),
            "has_defaulted": rng.choice([None, 0, 0, 0, 1]),
        }
        for i in range(200)
    ]


def generate_tree_nodes(
    rng: random.Random,
    num_trees: int = 4,
    max_depth: int = 4,
    features: Sequence[str] = FEATURES,
) -> list[dict]:
    """Generate unbalanced trees for both saved ensembles. The first tree of each is a single leaf."""
    nodes = []

    def build_subtree(
        model_name: str, tree_no: int, remaining_depth: int, is_root: bool
    ) -> dict:
        node = {
            "node_id": 9000 - 7 * len(nodes),
            "model_name": model_name,
            "tree_no": tree_no,
            "is_root": is_root,
        }
        nodes.append(node)
        if remaining_depth == 0 or (not is_root and rng.random() < 0.2):
            value = rng.random() if model_name == "random_forest" else rng.gauss(0, 1)
            node.update(
                is_leaf=True,
                feature="",
                threshold=0.0,
                leaf_value=value,
                train_rows=rng.randint(1, 50),
            )
            node.update(left_id=node["node_id"], right_id=node["node_id"])
        else:
            left = build_subtree(model_name, tree_no, remaining_depth - 1, False)
            right = build_subtree(model_name, tree_no, remaining_depth - 1, False)
            node.update(
                is_leaf=False,
                feature=rng.choice(features),
                threshold=rng.choice(THRESHOLDS),
                leaf_value=0.0,
            )
            node.update(left_id=left["node_id"], right_id=right["node_id"])
            node.update(train_rows=left["train_rows"] + right["train_rows"])
        return node

    for model_name in ("random_forest", "gradient_boosting"):
        for tree_no in range(num_trees):
            build_subtree(model_name, tree_no, max_depth if tree_no else 0, True)
    return nodes


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, a hot key and malformed strings."""
    rng = random.Random(7)
    runs = [
        (1, "random_forest", 1, "Production"),
        (2, "random_forest", 2, "Staging"),
        (3, "gradient_boosting", 1, "Production"),
        (4, "logistic_regression", 4, "None"),
        (5, "logistic_regression", 3, "Production"),
        (6, "never_scored", 1, "None"),
    ]
    centroids = [
        (9, 60.0, 2.0, 300.0),
        (2, 150.0, 2.0, 300.0),
        (5, 5.0, 40.0, 9e6),
        (7, 1e5, 0.0, 1e12),
    ]
    return {
        "raw_transactions": _generate_transactions(rng, 400, 60),
        "transaction_feed": _generate_transactions(rng, 120, 80),
        "transaction_csv_lines": _generate_csv_lines(rng),
        "training_customers": [
            dict(
                zip(
                    TABLE_SCHEMAS["training_customers"].names,
                    [
                        customer,
                        *_generate_feature_values(rng),
                        rng.choice([0, 0, 1, None]),
                    ],
                )
            )
            for customer in [*EDGE_CASE_TEXTS, *(f"c{i}" for i in range(70))]
        ],
        "scoring_requests": _generate_requests(rng),
        "holdout_scores": _generate_holdout_scores(rng),
        "model_runs": [
            {
                "run_id": run_id,
                "model_name": model_name,
                "version_no": version,
                "trained_at": START,
                "model_stage": stage,
            }
            for run_id, model_name, version, stage in runs
        ],
        "saved_coefficients": [
            {"term": term, "weight": rng.choice([-0.5, 0.0, 0.5])}
            for term in ("intercept", *FEATURES)
        ],
        "saved_tree_nodes": generate_tree_nodes(rng),
        "saved_centroids": [
            dict(
                zip(TABLE_SCHEMAS["saved_centroids"].names, (*centroid, 50.0, 9.0, 3e6))
            )
            for centroid in centroids
        ],
        "loan_outcomes": _generate_loans(rng),
    }


def write_edge_case_tables(data_dir: Path) -> str:
    """Write each table from `generate_edge_case_tables` as two Parquet files."""
    for table_name, records in generate_edge_case_tables().items():
        append_parquet_file(data_dir, table_name, records[::2])
        append_parquet_file(data_dir, table_name, records[1::2])
    return str(data_dir)


def write_tables_with_signal(data_dir: Path) -> str:
    """Write the edge-case tables, plus enough rows with a synthetic signal for a model to learn.

    Customers with both few transactions and large amounts are high risk. Large web payments are fraudulent.
    """
    rng = random.Random(9)
    customers = []
    payments = []
    for i in range(1200):
        row = dict(zip(FEATURES, _generate_feature_values(rng)))
        row.update(
            amount=rng.gauss(0, 1),
            transaction_count=rng.gauss(0, 1),
            transaction_value=rng.paretovariate(1),
        )
        row.update(total_transaction_amount=row["amount"] + rng.gauss(0, 0.5))
        is_high_risk = (
            row["amount"] - row["transaction_count"] + rng.gauss(0, 0.3) > 0.6
        )
        customers.append(
            {**row, "customer_id": f"planted{i}", "is_high_risk": int(is_high_risk)}
        )
    for i in range(4000):
        amount = round(rng.uniform(1, 600), 2)
        channel = rng.choice(["app", "web"])
        time = datetime(2025, 2, 1) + timedelta(hours=rng.randrange(100))
        fields = {"transaction_value": amount, "channel_id": channel}
        fields["fraud_result"] = int(amount > 500 and channel == "web")
        payments.append(
            make_transaction(
                10_000 + i,
                f"p{int(500 * rng.random() ** 2)}",
                amount,
                str(time),
                **fields,
            )
        )
    write_edge_case_tables(data_dir)
    append_parquet_file(data_dir, "training_customers", customers)
    return append_parquet_file(data_dir, "raw_transactions", payments)


def write_empty_tables(data_dir: Path) -> str:
    """Write all input tables, leaving all but the saved model tables empty."""
    for table_name, records in generate_edge_case_tables().items():
        append_parquet_file(
            data_dir, table_name, records if table_name in SAVED_MODELS else []
        )
    return str(data_dir)
