"""Renewal behaviour over calendar months, and labels that follow from payments.

Dates are stored as yyyymmdd numbers; a number that is no calendar date counts
as missing.  Per-subscriber steps keep one row per month or expiry date, so a
very active account is as small as the calendar, whatever its number of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import attach_collapsed
from churnlens.plans.features import MEMBER_COLUMNS, PAYMENT_COLUMNS, USAGE_COLUMNS, clean_members, with_gender_indicators
from churnlens.session import work_dir
from churnlens.sources.tables import read_source, read_sources

#: A membership not renewed within so many days of its expiry has churned.
GRACE_DAYS = 30


def calendar_date(number: str) -> Column:
    """A yyyymmdd number as a date, NULL if there is no such day."""
    n = F.col(number)
    year, month, day = (F.floor(part).cast("int") for part in (n / 10000, n / 100 % 100, n % 100))
    first = F.when(n.between(10000000, 99999999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    date = F.date_add(first, day - 1)  # plain arithmetic is faster than a date pattern
    return F.when(F.month(date) == month, date)


def month_number(day: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def yyyymm(month: Column) -> Column:
    """A month number as yyyymm."""
    return (F.floor(month / 12) * 100 + month % 12 + 1).cast("int")


def not_cancelled() -> Column:
    return F.coalesce(F.col("is_cancel") != 1, F.lit(True))


def retention_of(payments: DataFrame) -> DataFrame:
    """Share of each month's new subscribers with a membership in every later month."""
    paid, expires = F.col("paid"), F.col("expires")
    used = (
        payments.filter(not_cancelled())
        .select("msno", calendar_date("transaction_date").alias("paid"), calendar_date("membership_expire_date").alias("expires"))
        .filter(paid.isNotNull())
        .select("msno", month_number(paid).alias("first"), month_number(F.greatest(paid, expires)).alias("last"))
    )
    newest = used.agg(F.max("first")).scalar()
    known = used.withColumn("last", F.least("last", newest))  # an expiry date may lie thousands of years ahead
    members = known.groupBy("msno").agg(F.min("first").alias("cohort"), F.collect_set(F.struct("first", "last")).alias("spans"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    active = members.select("cohort", F.explode(covered).alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    grid = (
        members.groupBy("cohort").agg(F.count("*").alias("subscribers"))
        .withColumn("month", F.explode(F.sequence("cohort", newest)))
    )
    counted = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        yyyymm(F.col("cohort")).alias("cohort"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "subscribers",
        counted.alias("active"),
        (counted / F.col("subscribers")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each month's new subscribers stay, month by month."""
    return retention_of(read_source(spark, base, "payment_transactions"))


def recomputed_labels(payments: DataFrame) -> DataFrame:
    """Churn per subscriber as payments tell it: 1 without a renewal within 30 days of the last expiry.

    Only expiries at least 30 days before the latest payment count, since
    later ones can still be renewed; ``recomputed`` is NULL without any.
    """
    real = lambda c: F.when(F.col(c) != 19700101, calendar_date(c))  # the stores' way to say "no date"
    dated = payments.select("msno", not_cancelled().alias("renews"), real("transaction_date").alias("paid"), real("membership_expire_date").alias("expires"))
    newest = dated.agg(F.max("paid")).scalar()
    by_expiry = dated.groupBy("msno", "expires").agg(F.min(F.when(F.col("renews"), F.col("paid"))).alias("first_paid"))
    settled = F.when(F.col("expires") <= F.date_sub(newest, GRACE_DAYS), F.col("expires"))
    ends = by_expiry.groupBy("msno").agg(F.max(settled).alias("end"), F.collect_list(F.struct("expires", "first_paid")).alias("terms"))
    renewed = F.exists(
        "terms",
        lambda t: F.coalesce((t["expires"] > F.col("end")) & (t["first_paid"] <= F.date_add("end", GRACE_DAYS)), F.lit(False)),
    )
    return ends.select("msno", F.when(F.col("end").isNotNull(), F.when(renewed, 0).otherwise(1)).alias("recomputed"))


def label_recomputation_check(spark: SparkSession, base: str) -> DataFrame:
    """How often the given labels agree with those that payments give."""
    s = read_sources(spark, base, ["train", "payment_transactions"])
    labels = s["train"].groupBy("msno", "is_churn").agg(F.count("*").alias("copies"))
    return (
        labels.join(recomputed_labels(s["payment_transactions"]), "msno", "left")
        .groupBy("is_churn", "recomputed")
        .agg(F.sum("copies").alias("rows"))
    )


def _dated(payments: DataFrame) -> DataFrame:
    """Payments with a date, and the days ``paid`` and ``expires``."""
    days = calendar_date("transaction_date").alias("paid"), calendar_date("membership_expire_date").alias("expires")
    return payments.select("*", *days).filter("paid is not null")


def _totals_by_month(dated: DataFrame, logs: DataFrame) -> DataFrame:
    """Per subscriber and month: payment and listening totals, the last expiry, and whether a membership ends in it."""
    paid, expires = F.col("paid"), F.col("expires")
    facts = dated.select("msno", month_number(paid).alias("month"), "expires", F.lit(1).alias("payment"), "payment_plan_days", "actual_amount_paid")
    endings = dated.filter(expires.isNotNull()).select("msno", month_number(expires).alias("month"), F.lit(True).alias("ends"))
    listened = logs.select("*", calendar_date("date").alias("day")).filter("day is not null").select(
        "msno", month_number(F.col("day")).alias("month"), "num_100", "num_985", "total_secs", "num_unq", F.lit(1).alias("listened")
    )
    rows = facts.unionByName(endings, allowMissingColumns=True).unionByName(listened, allowMissingColumns=True)
    return rows.groupBy("msno", "month").agg(
        F.max("expires").alias("expires"),
        F.bool_or("ends").alias("ends"),
        F.sum("payment").alias("transaction_count"),
        F.sum("payment_plan_days").alias("total_plan_days"),
        F.sum("actual_amount_paid").alias("total_amount_paid"),
        F.sum("num_100").alias("total_songs_completed"),
        F.sum("num_985").alias("total_songs_985_completed"),
        F.sum("total_secs").alias("total_secs_played"),
        F.sum("num_unq").alias("total_unique_songs"),
        F.sum("listened").alias("listening_day_count"),
    )


def _with_last_renewal(ended: DataFrame, dated: DataFrame) -> DataFrame:
    """Memberships with the latest expiry (``renewed_to``) that was paid for until 30 days after their ``end``.

    Renewals are added up per day and put in line with the memberships, so a
    window of plain numbers finds it and no subscriber's payments are gathered.
    """
    paid = dated.filter(not_cancelled() & F.col("expires").isNotNull()).groupBy("msno", F.col("paid").alias("day")).agg(F.max("expires").alias("renewal"))
    line = ended.withColumn("day", F.date_add("end", GRACE_DAYS)).unionByName(paid, allowMissingColumns=True)
    until = Window.partitionBy("msno").orderBy("day")
    return line.withColumn("renewed_to", F.max("renewal").over(until)).filter("end is not null").drop("day", "renewal")


def monthly_training_rows(members: DataFrame, payments: DataFrame, logs: DataFrame) -> DataFrame:
    """One training row per month and membership that ends in it, from what was known before the month.

    A membership counts once 30 days have passed since its expiry.  Features
    are running totals over earlier months, so nothing later can leak in.
    """
    newest = payments.agg(F.max(calendar_date("transaction_date"))).scalar()
    months = Window.partitionBy("msno").orderBy("month")
    known = months.rangeBetween(Window.unboundedPreceding, -1)
    totals = [*PAYMENT_COLUMNS, *USAGE_COLUMNS]
    dated = _dated(payments)
    seen = _totals_by_month(dated, logs).select(
        "msno", "month", "ends", F.max("expires").over(known).alias("end"), *(F.sum(c).over(known).alias(c) for c in totals)
    )
    end = F.col("end")
    kept = seen.filter(F.col("ends") & (month_number(end) == F.col("month")) & (end <= F.date_sub(newest, GRACE_DAYS)))
    renewed = F.col("renewed_to") > end  # payments of earlier months reach no further than the end
    labelled = _with_last_renewal(kept, dated).select(
        yyyymm(F.col("month")).alias("month"), "msno", F.date_format(end, "yyyyMMdd").cast("int").alias("expires"),
        F.when(renewed, 0).otherwise(1).alias("is_churn"), *totals,
    )
    joined = with_gender_indicators(attach_collapsed(labelled, clean_members(members)))
    return joined.select("month", "msno", "expires", "is_churn", *totals, *MEMBER_COLUMNS)


def monthly_training_set(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Training rows of all past months, stored with one folder per month."""
    s = read_sources(spark, base, ["members", "payment_transactions", "user_logs"])
    rows = monthly_training_rows(s["members"], s["payment_transactions"], s["user_logs"])
    output = output or f"{work_dir(spark)}/monthly-training/{uuid.uuid4().hex}"
    rows.write.partitionBy("month").parquet(output)
    return spark.read.schema(rows.schema).parquet(output).select(*rows.columns)
