"""Jobs that look at subscribers along their calendar: periods, last weeks, and features as they stood on a day.

Dates are yyyymmdd numbers; a number that is no calendar date counts as missing.
Rows are first added up per subscriber and day, so whatever its number of rows
a subscriber is at most as long as the calendar in the windows and joins below.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.aggregates import transaction_features, usage_features
from churnlens.operators.boosting import complete, fit_weighted, scale_pos_weight, training_rows
from churnlens.operators.evaluation import ranks_from_highest
from churnlens.operators.joins import attach, attach_collapsed
from churnlens.operators.scoring import score_features
from churnlens.plans.features import MEMBER_COLUMNS, PAYMENT_COLUMNS, USAGE_COLUMNS, clean_members, with_gender_indicators
from churnlens.plans.renewals import GRACE_DAYS, calendar_date, monthly_training_rows, monthly_training_set, not_cancelled
from churnlens.plans.training import BASELINE_PARAMS
from churnlens.session import lasting_dir, work_dir
from churnlens.sources.models import load_model, log_run, save_model
from churnlens.sources.tables import read_source, read_sources, read_table, write_table

#: Weeks before an expiry that are compared.
WEEKS = 12


def _yyyymmdd(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("int")


# --- membership periods ---------------------------------------------------------


def membership_periods_of(payments: DataFrame) -> DataFrame:
    """Unbroken memberships per subscriber: a new one begins when a payment comes over 30 days after all that was paid for.

    Cancellations and payments without a date are left out.  ``churned`` tells
    whether a period ended over 30 days before the latest payment of all.
    """
    paid = F.col("paid")
    used = payments.filter(not_cancelled()).select(
        "msno", "actual_amount_paid", calendar_date("transaction_date").alias("paid"), calendar_date("membership_expire_date").alias("expires")
    ).filter(paid.isNotNull())
    days = used.groupBy("msno", "paid").agg(
        F.greatest("paid", F.max("expires")).alias("covered"), F.count("*").alias("payments"), F.sum("actual_amount_paid").alias("amount_paid")
    )
    in_time = Window.partitionBy("msno").orderBy("paid")
    earlier = F.max("covered").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(earlier.isNull() | (paid > F.date_add(earlier, GRACE_DAYS)), 1).otherwise(0)
    numbered = days.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_time).cast("int"))
    newest = used.agg(F.max("paid")).scalar()
    return numbered.groupBy("msno", "period").agg(
        _yyyymmdd(F.min("paid")).alias("starts"),
        _yyyymmdd(F.max("covered")).alias("ends"),
        F.sum("payments").alias("payments"),
        F.sum("amount_paid").alias("amount_paid"),
        (F.max("covered") < F.date_sub(newest, GRACE_DAYS)).alias("churned"),
    )


def membership_periods(spark: SparkSession, base: str) -> DataFrame:
    """Every subscriber's unbroken membership periods, and which of them ended in churn."""
    return membership_periods_of(read_source(spark, base, "payment_transactions"))


# --- listening before an expiry ---------------------------------------------------


def listening_before(memberships: DataFrame, logs: DataFrame) -> DataFrame:
    """Listening of churners and renewers in each of the weeks before their membership expired.

    ``memberships`` has distinct (msno, expires, is_churn).  Log days meet only the
    memberships that expire in the same or the next span of twelve weeks, so a long
    history is not paired with every expiry.
    """
    span = 7 * WEEKS
    day, end = F.col("day"), F.col("end")
    of_span = lambda d: F.floor(F.unix_date(d) / span)
    days = (
        logs.select("msno", "num_100", calendar_date("date").alias("day")).filter(day.isNotNull())
        .groupBy("msno", "day").agg(F.sum("num_100").alias("songs")).withColumn("span", of_span(day))
    )
    ends = memberships.withColumn("end", calendar_date("expires")).withColumn("span", F.explode(F.array(of_span(end), of_span(end) - 1)))
    before = F.date_diff(end, day)
    weekly = (
        ends.join(days, ["msno", "span"]).filter(before.between(0, span - 1))
        .groupBy("msno", "expires", "is_churn", F.floor(before / 7).cast("int").alias("weeks_before"))
        .agg(F.count("*").alias("days"), F.sum("songs").alias("songs"))
    )
    heard = weekly.groupBy("is_churn", "weeks_before").agg(
        F.count("*").alias("listeners"), F.sum("days").alias("listening_days"), F.sum("songs").alias("songs_completed")
    )
    grid = memberships.groupBy("is_churn").agg(F.count("*").alias("memberships")).withColumn("weeks_before", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("listeners", "listening_days", "songs_completed")]
    return grid.join(heard, ["is_churn", "weeks_before"], "left").select("is_churn", "weeks_before", "memberships", *counted)


def listening_before_expiry(spark: SparkSession, base: str) -> DataFrame:
    """How much churners and renewers listened in each of the twelve weeks before their membership expired."""
    s = read_sources(spark, base, ["members", "payment_transactions", "user_logs"])
    # Payments alone decide which memberships end, and how.
    rows = monthly_training_rows(s["members"].filter("false"), s["payment_transactions"], s["user_logs"].filter("false"))
    return listening_before(rows.select("msno", "expires", "is_churn").distinct(), s["user_logs"])


# --- features as of a day -----------------------------------------------------------


def totals_before(days: DataFrame, payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Payment and listening totals of each distinct (msno, day) from rows dated before that day.

    Rows without a date are never known.  A side without known rows has NULLs.
    """
    paid = payments.select("*", calendar_date("transaction_date").alias("day")).filter("day is not null").groupBy("msno", "day").agg(
        F.count("*").alias("transaction_count"), F.sum("payment_plan_days").alias("total_plan_days"), F.sum("actual_amount_paid").alias("total_amount_paid")
    )
    heard = logs.select("*", calendar_date("date").alias("day")).filter("day is not null").groupBy("msno", "day").agg(
        F.sum("num_100").alias("total_songs_completed"), F.sum("num_985").alias("total_songs_985_completed"), F.sum("total_secs").alias("total_secs_played"),
        F.sum("num_unq").alias("total_unique_songs"), F.count("*").alias("listening_day_count"),
    )
    asked = days.filter("msno is not null").select("msno", "day").distinct().withColumn("asked", F.lit(True))
    rows = asked.unionByName(paid, allowMissingColumns=True).unionByName(heard, allowMissingColumns=True)
    known = Window.partitionBy("msno").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.select("msno", "day", "asked", *(F.sum(c).over(known).alias(c) for c in [*PAYMENT_COLUMNS, *USAGE_COLUMNS])).filter("asked").drop("asked")


def served_features_of(answers: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Each served answer with the features that were known before its day (in UTC); copies of an answer count once."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("answered_at") / 86400).cast("int"))
    once = answers.dropDuplicates(["answer_id"]).withColumn("day", day)
    joined = once.join(totals_before(once, payments, logs), ["msno", "day"], "left")
    rows = with_gender_indicators(attach_collapsed(joined, clean_members(members)))
    return rows.select("answer_id", "run_id", "msno", "answered_at", "churn_prediction", *PAYMENT_COLUMNS, *USAGE_COLUMNS, *MEMBER_COLUMNS)


def served_answer_features(spark: SparkSession, base: str) -> DataFrame:
    """The features behind every served answer, to audit wrong answers and to train on real requests."""
    s = read_sources(spark, base, ["served_answers", "members", "payment_transactions", "user_logs"])
    return served_features_of(s["served_answers"], s["members"], s["payment_transactions"], s["user_logs"])


# --- renewals at risk -----------------------------------------------------------------


def due_features(members: DataFrame, payments: DataFrame, logs: DataFrame, days: int = 30) -> DataFrame:
    """Feature rows of the subscribers whose last membership ends within so many days after the latest payment."""
    paid = calendar_date("transaction_date")
    newest = payments.agg(F.max(paid)).scalar()
    dated = payments.filter(paid.isNotNull())
    last = dated.groupBy("msno").agg(F.max(calendar_date("membership_expire_date")).alias("end"))
    due = last.filter(F.date_diff("end", newest).between(1, days)).select("msno", _yyyymmdd(F.col("end")).alias("expires"))
    heard = logs.filter(calendar_date("date") <= newest)
    joined = attach_collapsed(attach(attach(due, transaction_features(dated)), usage_features(heard)), clean_members(members))
    return with_gender_indicators(joined)


def renewals_at_risk(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Memberships that expire in the next 30 days, ranked by churn risk.

    The model learns from the memberships that ended in past months.  It is stored
    with a run record under ``out_dir``, beside the ranked list.
    """
    work_dir(spark)  # checkpoints go to the shared folder
    out_dir, run_id = out_dir or f"{lasting_dir(spark)}/renewals", uuid.uuid4().hex
    past = monthly_training_set(spark, base).filter(complete())
    weight = scale_pos_weight(past)
    model_path = f"{out_dir}/models/{run_id}"
    save_model(fit_weighted(training_rows(past, weight), BASELINE_PARAMS), model_path)
    params = {k: float(v) for k, v in BASELINE_PARAMS.as_dict().items()} | {"scale_pos_weight": weight}
    log_run(spark, f"{out_dir}/runs", run_id, "renewals", params, {}, model_path, 0, dt.datetime.now(dt.timezone.utc))

    s = read_sources(spark, base, ["members", "payment_transactions", "user_logs"])
    scored = score_features(load_model(model_path), due_features(s["members"], s["payment_transactions"], s["user_logs"]))
    write_table(scored.select("msno", "expires", "status", "churn_probability"), f"{out_dir}/scores/{run_id}")
    stored = read_table(spark, f"{out_dir}/scores/{run_id}")
    ranks = ranks_from_highest(stored, "churn_probability").withColumnRenamed("rank", "risk_rank")
    write_table(stored.join(ranks, "churn_probability", "left").select(*stored.columns, "risk_rank"), f"{out_dir}/lists/{run_id}")
    return read_table(spark, f"{out_dir}/lists/{run_id}")
