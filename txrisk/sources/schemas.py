"""Explicit schemas for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORIGIN = "origin_account"
DESTINATION = "destination_account"
PAIR_KEY = (ORIGIN, DESTINATION)
LABEL = "fraud_flag"
MONEY_COLUMNS = (
    "amount",
    "origin_balance_before",
    "origin_balance_after",
    "destination_balance_before",
    "destination_balance_after",
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("period", IntegerType()),
        StructField("operation", StringType()),
        StructField("amount", DoubleType()),
        StructField(ORIGIN, StringType()),
        StructField("origin_balance_before", DoubleType()),
        StructField("origin_balance_after", DoubleType()),
        StructField(DESTINATION, StringType()),
        StructField("destination_balance_before", DoubleType()),
        StructField("destination_balance_after", DoubleType()),
    ]
)
LABELLED_TRANSACTION_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, StructField(LABEL, IntegerType())]
)

# One row per transaction version. For each id, the row with the highest delivery_id is the current version.
DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        *LABELLED_TRANSACTION_SCHEMA,
        StructField("received_at", TimestampType()),
    ]
)

EXPORT_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("labelled", BooleanType()),
        StructField("line_text", StringType()),
    ]
)

SCORE_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("target", DoubleType())]
)
CANDIDATE_SCORE_SCHEMA = StructType(
    [StructField("file_name", StringType()), *SCORE_SCHEMA]
)

# Both learners' predictions for a transaction in the backtest fold identified by `cut`.
LOGGED_SCORE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("cut", IntegerType()),
        StructField("p_a", DoubleType()),
        StructField("p_b", DoubleType()),
    ]
)

# One learner's staged predictions for a transaction over successive boosting iterations.
STAGED_SCORE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("cut", IntegerType()),
        StructField("learner", StringType()),
        StructField("scores", ArrayType(FloatType())),
    ]
)

INPUT_SCHEMAS = {
    "tx_history": LABELLED_TRANSACTION_SCHEMA,
    "tx_scoring": TRANSACTION_SCHEMA,
    "tx_feed": DELIVERY_SCHEMA,
    "tx_csv_lines": EXPORT_LINE_SCHEMA,
    "score_template": SCORE_SCHEMA,
    "score_files": CANDIDATE_SCORE_SCHEMA,
    "learner_scores": LOGGED_SCORE_SCHEMA,
    "staged_scores": STAGED_SCORE_SCHEMA,
}
