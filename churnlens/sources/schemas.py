"""Declared schemas of the raw sources.

Columns are bound by name, never by position: a source may hold more columns,
in any order, and the readers pick the declared ones out by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Expected columns and types of each raw source, in short type names.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "train": [("msno", "string"), ("is_churn", "int")],
    "members": [("msno", "string"), ("city", "int"), ("bd", "int"), ("gender", "string")],
    "payment_transactions": [
        ("msno", "string"),
        ("payment_method_id", "int"),
        ("payment_plan_days", "int"),
        ("plan_list_price", "int"),
        ("actual_amount_paid", "int"),
        ("is_auto_renew", "int"),
        ("transaction_date", "int"),
        ("membership_expire_date", "int"),
        ("is_cancel", "int"),
    ],
    "user_logs": [
        ("msno", "string"),
        ("date", "int"),
        ("num_25", "int"),
        ("num_50", "int"),
        ("num_75", "int"),
        ("num_985", "int"),
        ("num_100", "int"),
        ("num_unq", "int"),
        ("total_secs", "double"),
    ],
    "score_requests": [
        ("request_id", "bigint"),
        ("sent_at", "timestamp"),
        ("received_at", "timestamp"),
        ("body", "string"),
    ],
    "served_answers": [
        ("answer_id", "bigint"),
        ("run_id", "string"),
        ("msno", "string"),
        ("answered_at", "timestamp"),
        ("churn_prediction", "int"),
    ],
}

# The four sources the feature job reads.
FEATURE_SOURCES = ["train", "members", "payment_transactions", "user_logs"]

_SHORT_TO_TYPE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def short_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a Spark type, as used in RAW_COLUMNS."""
    return dtype.simpleString()


def struct_of(name: str) -> T.StructType:
    """The declared schema of one raw source as a StructType."""
    return T.StructType(
        [T.StructField(col, _SHORT_TO_TYPE[typ], True) for col, typ in RAW_COLUMNS[name]]
    )
