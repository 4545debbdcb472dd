"""Per-subscriber totals over the fact tables.

All totals are sums and counts, which Spark computes as a partial aggregate
inside each input task before the shuffle on the subscriber key.  A single
very active account therefore reaches the shuffle as one partial row per
task, not as its raw rows, so a hot key does not overload one reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "msno"


def transaction_features(payments: DataFrame, key: str = KEY) -> DataFrame:
    """Payment totals per subscriber, duplicates and cancellations included.

    ``transaction_count`` counts rows with a payment date; the two sums skip
    NULLs and are NULL when every value is NULL.
    """
    return payments.groupBy(key).agg(
        F.count("transaction_date").alias("transaction_count"),
        F.sum("payment_plan_days").alias("total_plan_days"),
        F.sum("actual_amount_paid").alias("total_amount_paid"),
    )


def usage_features(logs: DataFrame, key: str = KEY) -> DataFrame:
    """Listening totals per subscriber, duplicates included.

    Nothing is distinct despite the names: ``total_unique_songs`` sums the
    daily distinct counts and ``listening_day_count`` counts rows with a date.
    """
    return logs.groupBy(key).agg(
        F.sum("num_100").alias("total_songs_completed"),
        F.sum("num_985").alias("total_songs_985_completed"),
        F.sum("total_secs").alias("total_secs_played"),
        F.sum("num_unq").alias("total_unique_songs"),
        F.count("date").alias("listening_day_count"),
    )


def extended_payment_features(payments: DataFrame, key: str = KEY) -> DataFrame:
    """List price, auto-renewal, cancellation and free-payment totals per subscriber."""
    return payments.groupBy(key).agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("plan_list_price").alias("total_list_price"),
        F.count_if(F.col("is_auto_renew") == 1).alias("auto_renew_rows"),
        F.count_if(F.col("is_cancel") == 1).alias("cancel_rows"),
        F.count_if(F.col("actual_amount_paid") == 0).alias("zero_paid_rows"),
    )


def row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """(stage, row_count) for each named stage, one aggregate per stage.

    Shuffles shared by several stages are planned once and reused.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        for name, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def key_row_counts(df: DataFrame, key: str = KEY, name: str = "rows") -> DataFrame:
    """Number of rows per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
