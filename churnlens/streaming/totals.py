"""Per-subscriber running totals over payment and listening rows read as streams.

The totals use the same aggregate operators as the batch jobs.  Sums and
counts are order-independent, so arrival order and late rows do not change
the result, and a duplicate row counts as often as it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.aggregates import transaction_features, usage_features
from churnlens.operators.joins import attach, attach_collapsed
from churnlens.plans.features import (
    PAYMENT_COLUMNS,
    TABLE_COLUMNS,
    USAGE_COLUMNS,
    clean_members,
    with_gender_indicators,
)
from churnlens.sources.tables import read_source
from churnlens.streaming.buckets import BucketedTable, schema_text, start_upserts
from churnlens.streaming.common import latest_version, publish_version, read_stream, run_to_end, stream_dirs


def _published_totals(spark: SparkSession, totals: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Bring the published totals up to date with the stream; only buckets with changed subscribers are written."""
    table = BucketedTable(spark, output, schema_text(totals))
    run_to_end(start_upserts(totals, table, checkpoint))
    return table.read()


def payment_totals_stream(
    spark: SparkSession,
    base: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running payment totals per subscriber; returns the latest published totals."""
    ck, out = stream_dirs(spark, "payment_totals", base)
    totals = transaction_features(read_stream(spark, base, "payment_transactions", max_files_per_trigger))
    return _published_totals(spark, totals, output or out, checkpoint or ck)


def usage_totals_stream(
    spark: SparkSession,
    base: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running listening totals per subscriber; returns the latest published totals."""
    ck, out = stream_dirs(spark, "usage_totals", base)
    totals = usage_features(read_stream(spark, base, "user_logs", max_files_per_trigger))
    return _published_totals(spark, totals, output or out, checkpoint or ck)


def combined_totals(payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Payment and listening totals per subscriber from one aggregate over both streams.

    The two streams are unioned with NULLs in the other side's columns, so a
    single state store holds every subscriber's totals.  Row counts per side
    tell whether a subscriber has payment (log) rows at all, which keeps the
    rule that a subscriber without them gets NULL counts, not 0.
    """
    p = payments.select(
        "msno",
        F.lit(1).alias("_pay"),
        F.lit(0).alias("_use"),
        "transaction_date",
        "payment_plan_days",
        "actual_amount_paid",
        *[F.lit(None).cast(t).alias(c) for c, t in [("num_100", "int"), ("num_985", "int"), ("total_secs", "double"), ("num_unq", "int"), ("date", "int")]],
    )
    u = logs.select(
        "msno",
        F.lit(0).alias("_pay"),
        F.lit(1).alias("_use"),
        *[F.lit(None).cast("int").alias(c) for c in ["transaction_date", "payment_plan_days", "actual_amount_paid"]],
        "num_100",
        "num_985",
        "total_secs",
        "num_unq",
        "date",
    )
    both = p.unionByName(u)
    totals = both.groupBy("msno").agg(
        F.sum("_pay").alias("_pay_rows"),
        F.sum("_use").alias("_use_rows"),
        F.count("transaction_date").alias("transaction_count"),
        F.sum("payment_plan_days").alias("total_plan_days"),
        F.sum("actual_amount_paid").alias("total_amount_paid"),
        F.sum("num_100").alias("total_songs_completed"),
        F.sum("num_985").alias("total_songs_985_completed"),
        F.sum("total_secs").alias("total_secs_played"),
        F.sum("num_unq").alias("total_unique_songs"),
        F.count("date").alias("listening_day_count"),
    )
    return totals


def present_totals(totals: DataFrame) -> DataFrame:
    """Combined totals with NULLs for the side that a subscriber has no rows on."""
    has_pay, has_use = F.col("_pay_rows") > 0, F.col("_use_rows") > 0
    return totals.select(
        "msno",
        *[F.when(has_pay, F.col(c)).alias(c) for c in PAYMENT_COLUMNS],
        *[F.when(has_use, F.col(c)).alias(c) for c in USAGE_COLUMNS],
    )


def features_from_totals(train: DataFrame, members: DataFrame, totals: DataFrame) -> DataFrame:
    """The feature table from combined totals, with the feature job's NULL rules."""
    joined = attach_collapsed(attach(train, present_totals(totals)), clean_members(members))
    return with_gender_indicators(joined).select(*TABLE_COLUMNS)


def feature_table_stream(
    spark: SparkSession,
    base: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the feature table current while payment and log rows stream in.

    Labels and members are read as tables.  The stream keeps the totals; each
    run then joins them to the current labels and members and publishes the
    feature table, also when only those have changed.
    """
    ck, out = stream_dirs(spark, "feature_table", base)
    train = read_source(spark, base, "train")
    members = read_source(spark, base, "members")
    totals = combined_totals(
        read_stream(spark, base, "payment_transactions", max_files_per_trigger),
        read_stream(spark, base, "user_logs", max_files_per_trigger),
    )
    kept = _published_totals(spark, totals, f"{output or out}/totals", checkpoint or ck)
    publish_version(features_from_totals(train, members, kept), output or out)
    return latest_version(spark, output or out)
