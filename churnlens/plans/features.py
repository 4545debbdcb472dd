"""The feature job and its intermediate tables.

The feature table has one row per labelled subscriber and member record:
payment totals, listening totals, cleaned age and gender indicators.  The
plan aggregates each fact table before joining (joining the two facts first
would multiply rows and give wrong sums), then attaches the totals and the
cleaned member columns to the labels with left joins on the subscriber id.
Ids match exactly: case and white space count.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.cleaning import age_cleaned, gender_cleaned, gender_indicators
from churnlens.operators.aggregates import (
    extended_payment_features,
    row_counts,
    transaction_features,
    usage_features,
)
from churnlens.operators.joins import attach, attach_collapsed
from churnlens.session import work_dir
from churnlens.sources.tables import read_source, read_sources, read_table, write_table

log = logging.getLogger(__name__)

PAYMENT_COLUMNS = ["transaction_count", "total_plan_days", "total_amount_paid"]
USAGE_COLUMNS = [
    "total_songs_completed",
    "total_songs_985_completed",
    "total_secs_played",
    "total_unique_songs",
    "listening_day_count",
]
MEMBER_COLUMNS = ["age_cleaned", "is_male", "is_female"]
# Column order of the stored feature table.
TABLE_COLUMNS = ["msno", "is_churn", *PAYMENT_COLUMNS, *USAGE_COLUMNS, *MEMBER_COLUMNS]


def clean_members(members: DataFrame) -> DataFrame:
    """Member key with cleaned age and gender; repeated records stay."""
    return members.select("msno", age_cleaned().alias("age_cleaned"), gender_cleaned().alias("gender_cleaned"))


def with_gender_indicators(df: DataFrame) -> DataFrame:
    """Replace ``gender_cleaned`` with the never-NULL ``is_male``/``is_female``.

    It runs after the joins, so a missing member and an unknown gender both
    give (0, 0).
    """
    return df.withColumns(gender_indicators("gender_cleaned")).drop("gender_cleaned")


def feature_table(
    train: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame
) -> DataFrame:
    """One feature row per train row and matching member record."""
    with_payments = attach(train, transaction_features(payments))
    with_usage = attach(with_payments, usage_features(logs))
    with_members = attach_collapsed(with_usage, clean_members(members))
    return with_gender_indicators(with_members).select(*TABLE_COLUMNS)


def subscriber_feature_rows(
    members: DataFrame, payments: DataFrame, logs: DataFrame, carry: list[str] | None = None
) -> DataFrame:
    """Feature columns for every member record, labelled or not, for scoring.

    ``carry`` names member columns (such as ``city``) to keep beside the features.
    """
    carry = list(carry or [])
    base = members.select(
        "msno", *carry, age_cleaned().alias("age_cleaned"), gender_cleaned().alias("gender_cleaned")
    )
    joined = attach(attach(base, transaction_features(payments)), usage_features(logs))
    return with_gender_indicators(joined).select(
        "msno", *carry, *PAYMENT_COLUMNS, *USAGE_COLUMNS, *MEMBER_COLUMNS
    )


def build_features(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """The feature table over the raw sources under ``base``."""
    s = read_sources(spark, base, fmt=fmt)
    return feature_table(s["train"], s["members"], s["payment_transactions"], s["user_logs"])


def default_feature_path(spark: SparkSession, base: str) -> str:
    """A fresh location for one run's feature table of the sources under ``base``.

    Each run gets its own folder in the shared working folder, so a table a
    caller is still reading is never replaced underneath it.
    """
    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/features/{tag}/{uuid.uuid4().hex}"


def run_feature_job(
    spark: SparkSession, base: str, output: str, fmt: str = "parquet", paths: dict[str, str] | None = None
) -> dict[str, int]:
    """Build and store the feature table, and report row counts at each stage.

    The six counts (labels, both aggregates and each join result) are taken
    with observed metrics during the single write, so no stage is computed
    twice.  Returns the counts by stage name.  If a stage is re-run after an
    executor is lost, its rows may be observed twice; the stored table is
    unaffected, and ``feature_stage_counts`` recomputes the counts exactly.
    ``paths`` gives the locations of sources that are named otherwise.
    """
    s = read_sources(spark, base, fmt=fmt, paths=paths)
    names = ["labels", "payment_totals", "usage_totals", "after_payments", "after_usage", "after_members"]
    obs = {n: Observation(n) for n in names}

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.observe(obs[name], F.count(F.lit(1)).alias("rows"))

    train = counted(s["train"], "labels")
    pay = counted(transaction_features(s["payment_transactions"]), "payment_totals")
    use = counted(usage_features(s["user_logs"]), "usage_totals")
    j1 = counted(attach(train, pay), "after_payments")
    j2 = counted(attach(j1, use), "after_usage")
    j3 = counted(attach_collapsed(j2, clean_members(s["members"])), "after_members")
    write_table(with_gender_indicators(j3).select(*TABLE_COLUMNS), output)
    counts = {n: int(obs[n].get.get("rows", 0)) for n in names}
    for n in names:
        log.info("feature job stage %s: %d rows", n, counts[n])
    return counts


def feature_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Build, store and reload the feature table of the sources under ``base``."""
    output = output or default_feature_path(spark, base)
    run_feature_job(spark, base, output)
    return read_table(spark, output)


# --- intermediate tables -------------------------------------------------


def payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Payment totals for every subscriber with payment rows, labelled or not."""
    return transaction_features(read_source(spark, base, "payment_transactions"))


def usage_totals(spark: SparkSession, base: str) -> DataFrame:
    """Listening totals for every subscriber with log rows, labelled or not."""
    return usage_features(read_source(spark, base, "user_logs"))


def extended_payments(spark: SparkSession, base: str) -> DataFrame:
    """List-price, auto-renewal, cancellation and free-payment totals per subscriber."""
    return extended_payment_features(read_source(spark, base, "payment_transactions"))


def member_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Every member record with cleaned age and gender; city copied."""
    m = read_source(spark, base, "members")
    return m.select("msno", "city", age_cleaned().alias("age_cleaned"), gender_cleaned().alias("gender_cleaned"))


def labelled_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned age and gender indicators attached to every train row."""
    train = read_source(spark, base, "train")
    members = read_source(spark, base, "members")
    return with_gender_indicators(attach_collapsed(train, clean_members(members))).select(
        "msno", "is_churn", *MEMBER_COLUMNS
    )


def labels_with_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payment totals attached to every train row; no payments gives NULLs."""
    train = read_source(spark, base, "train")
    return attach(train, transaction_features(read_source(spark, base, "payment_transactions")))


def labels_with_usage(spark: SparkSession, base: str) -> DataFrame:
    """Payment and listening totals attached to every train row."""
    s = read_sources(spark, base, ["train", "payment_transactions", "user_logs"])
    j1 = attach(s["train"], transaction_features(s["payment_transactions"]))
    return attach(j1, usage_features(s["user_logs"]))


def subscriber_features_all(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows for every member record, labelled or not, ready for scoring."""
    s = read_sources(spark, base, ["members", "payment_transactions", "user_logs"])
    return subscriber_feature_rows(s["members"], s["payment_transactions"], s["user_logs"])


def feature_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts at each stage of the feature job, to catch fan-out and lost rows.

    Each stage is counted by its own aggregate; the shuffles the stages share
    (the two totals) are planned once and reused across the branches.
    """
    s = read_sources(spark, base)
    pay = transaction_features(s["payment_transactions"])
    use = usage_features(s["user_logs"])
    j1 = attach(s["train"], pay)
    j2 = attach(j1, use)
    j3 = attach_collapsed(j2, clean_members(s["members"]))
    return row_counts(
        {
            "labels": s["train"],
            "payment_totals": pay,
            "usage_totals": use,
            "after_payments": j1,
            "after_usage": j2,
            "after_members": j3,
        }
    )
