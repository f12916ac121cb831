"""Column names, table schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
UTC_TIME = TimestampNTZType()

ORDER = "row_order"
TRANSACTION_ID = "transaction_id"
CUSTOMER_ID = "customer_id"
START_TIME = "transaction_start_time"
FRAUD = "fraud_result"
LABEL = "is_high_risk"
DEFAULTED = "has_defaulted"
PROBABILITY = "risk_probability"

# The 16 transaction fields as (column name, CSV export header, data type).
_TRANSACTION_FIELDS = [
    ("transaction_id", "TransactionId", TEXT),
    ("batch_id", "BatchId", TEXT),
    ("account_id", "AccountId", TEXT),
    ("subscription_id", "SubscriptionId", TEXT),
    ("customer_id", "CustomerId", TEXT),
    ("currency_code", "CurrencyCode", TEXT),
    ("country_code", "CountryCode", INT),
    ("provider_id", "ProviderId", TEXT),
    ("product_id", "ProductId", TEXT),
    ("product_category", "ProductCategory", TEXT),
    ("channel_id", "ChannelId", TEXT),
    ("amount", "Amount", DOUBLE),
    ("transaction_value", "Value", DOUBLE),
    ("transaction_start_time", "TransactionStartTime", TEXT),
    ("pricing_strategy", "PricingStrategy", INT),
    ("fraud_result", "FraudResult", INT),
]
FIELD_TYPES = {name: dtype for name, _, dtype in _TRANSACTION_FIELDS}
FIELDS = tuple(FIELD_TYPES)
EXPORT_HEADER = ",".join(header for _, header, _ in _TRANSACTION_FIELDS)

# The 15 model features in model input order, mapping each column name to its key in a JSON scoring request.
JSON_NAMES = {
    "currency_code": "CurrencyCode",
    "country_code": "CountryCode",
    "product_category": "ProductCategory",
    "channel_id": "ChannelId",
    "amount": "Amount",
    "transaction_value": "Value",
    "pricing_strategy": "PricingStrategy",
    "total_transaction_amount": "Total_Transaction_Amount",
    "average_transaction_amount": "Average_Transaction_Amount",
    "transaction_count": "Transaction_Count",
    "std_dev_transaction_amount": "Std_Dev_Transaction_Amount",
    "transaction_hour": "Transaction_Hour",
    "transaction_day": "Transaction_Day",
    "transaction_month": "Transaction_Month",
    "transaction_year": "Transaction_Year",
}
FEATURES = tuple(JSON_NAMES)

MONEY_COLUMNS = ("amount", "transaction_value")
CATEGORICAL_COLUMNS = (
    "currency_code",
    "country_code",
    "product_category",
    "channel_id",
    "pricing_strategy",
)
# ID columns dropped before modelling.
TECHNICAL_IDS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "provider_id",
    "product_id",
)
# ID columns excluded from most-frequent-value profiling.
HIGH_CARDINALITY_IDS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "customer_id",
    "product_id",
)


def struct_of(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


TRANSACTION_SCHEMA = struct_of(**FIELD_TYPES)

TABLE_SCHEMAS = {
    "raw_transactions": struct_of(row_order=LONG, **FIELD_TYPES),
    "transaction_feed": struct_of(row_order=LONG, arrived_at=UTC_TIME, **FIELD_TYPES),
    "transaction_csv_lines": struct_of(
        line_id=LONG, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
    "training_customers": struct_of(
        customer_id=TEXT, **dict.fromkeys(FEATURES, DOUBLE), is_high_risk=INT
    ),
    "scoring_requests": struct_of(request_id=LONG, received_at=UTC_TIME, body=TEXT),
    "holdout_scores": struct_of(
        score_id=LONG,
        run_id=LONG,
        customer_id=TEXT,
        scored_at=UTC_TIME,
        channel_id=TEXT,
        product_category=TEXT,
        logged_score=DOUBLE,
        is_high_risk=INT,
    ),
    "loan_outcomes": struct_of(
        loan_id=LONG,
        customer_id=TEXT,
        principal=DOUBLE,
        issued_at=UTC_TIME,
        due_at=UTC_TIME,
        paid_at=UTC_TIME,
        has_defaulted=INT,
    ),
    "model_runs": struct_of(
        run_id=LONG,
        model_name=TEXT,
        version_no=INT,
        trained_at=UTC_TIME,
        model_stage=TEXT,
    ),
    "saved_coefficients": struct_of(term=TEXT, weight=DOUBLE),
    "saved_tree_nodes": struct_of(
        node_id=LONG,
        model_name=TEXT,
        tree_no=INT,
        is_root=BOOLEAN,
        is_leaf=BOOLEAN,
        feature=TEXT,
        threshold=DOUBLE,
        left_id=LONG,
        right_id=LONG,
        leaf_value=DOUBLE,
        train_rows=LONG,
    ),
    "saved_centroids": struct_of(
        cluster_id=LONG,
        recency_centre=DOUBLE,
        frequency_centre=DOUBLE,
        monetary_centre=DOUBLE,
        recency_spread=DOUBLE,
        frequency_spread=DOUBLE,
        monetary_spread=DOUBLE,
    ),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def require_schema(
    df: DataFrame, expected: StructType, table_name: str = "the input"
) -> None:
    """Raise `SchemaError` unless `df` has every expected column with its declared type. Extra columns are allowed."""
    require_columns(df, expected.names, table_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"in {table_name}, {'; '.join(mismatches)}")
