"""Audit and analysis reports over the raw sources and the feature table.

Each report is one aggregate plan.  Counts and sums are computed partially
in each input task before shuffling, distinct counts shuffle on the
(group, id) pair after a map-side de-duplication, and the few row-limited
reports (top listeners, heaviest keys) are top-k reports whose limit is the
feature, planned as a per-task top-k followed by a final merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import FEATURE_COLUMNS
from churnlens.functions.cleaning import AGE_RANGE, GENDER_VALUES, age_cleaned
from churnlens.operators.aggregates import key_row_counts, usage_features
from churnlens.operators.joins import attach
from churnlens.sources.schemas import FEATURE_SOURCES, RAW_COLUMNS
from churnlens.sources.tables import read_raw, read_source, read_sources, source_path


def _rows() -> Column:
    return F.count(F.lit(1))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# --- churn rates ----------------------------------------------------------


def churn_rate(df: DataFrame, group: str | Column, name: str | None = None) -> DataFrame:
    """Rows, churners and churn rate per value of ``group`` (NULL is one group)."""
    g = F.col(group) if isinstance(group, str) else group.alias(name)
    return df.groupBy(g).agg(
        _rows().alias("rows"), F.count_if(F.col("is_churn") == 1).alias("churners")
    ).withColumn("churn_rate", F.col("churners") / F.col("rows"))


def labelled_rows(train: DataFrame) -> DataFrame:
    """Train rows with a label; repeated rows stay."""
    return train.filter(F.col("is_churn").isNotNull())


def churn_rate_by_member_attribute(
    spark: SparkSession, base: str, columns: list[str], group: Column, name: str
) -> DataFrame:
    """Churn rate per value of ``group`` over labelled train rows joined to every member record.

    The join multiplies each train row by its subscriber's member records
    (once when there are none).  Instead of materialising that product, both
    sides are pre-aggregated: labels to (rows, churners) per id, members to
    a copy count per (id, ``columns``).  Group totals are sums of products,
    so a subscriber with many rows or copies is never shuffled row by row.
    ``group`` is evaluated on ``columns`` after the join, where a subscriber
    without a member record has NULLs.
    """
    s = read_sources(spark, base, ["train", "members"])
    labels = labelled_rows(s["train"]).groupBy("msno").agg(
        _rows().alias("_n"), F.count_if(F.col("is_churn") == 1).alias("_pos")
    )
    copies = s["members"].groupBy("msno", *columns).agg(_rows().alias("_k"))
    k = F.coalesce(F.col("_k"), F.lit(1))
    return (
        labels.join(copies, "msno", "left")
        .groupBy(group.alias(name))
        .agg(F.sum(F.col("_n") * k).alias("rows"), F.sum(F.col("_pos") * k).alias("churners"))
        .withColumn("churn_rate", F.col("churners") / F.col("rows"))
    )


def churn_rate_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per member city among labelled subscribers; no member is the NULL city."""
    return churn_rate_by_member_attribute(spark, base, ["city"], F.col("city"), "city")


def churn_rate_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per ten-year band of cleaned age; no age is one NULL band."""
    band = (F.floor(age_cleaned() / 10) * 10).cast("int")
    return churn_rate_by_member_attribute(spark, base, ["bd"], band, "age_band")


def churn_rate_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate for exactly 'male', exactly 'female' and everything else."""
    g = F.when(F.col("gender").isin(*GENDER_VALUES), F.col("gender")).otherwise(F.lit("unknown"))
    return churn_rate_by_member_attribute(spark, base, ["gender"], g, "gender_group")


def _labels_with_payment_summary(spark: SparkSession, base: str) -> DataFrame:
    s = read_sources(spark, base, ["train", "payment_transactions"])
    per_id = s["payment_transactions"].groupBy("msno").agg(
        _rows().alias("payment_rows"),
        F.count_if(F.col("is_auto_renew") == 1).alias("auto_renew_rows"),
        F.count_if(F.col("is_cancel") == 1).alias("cancel_rows"),
    )
    return attach(labelled_rows(s["train"]), per_id)


def churn_rate_by_cancel_history(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate by whether the subscriber ever cancelled a membership."""
    history = (
        F.when(F.col("payment_rows").isNull(), "no_payments")
        .when(F.col("cancel_rows") > 0, "cancelled")
        .otherwise("never_cancelled")
    )
    return churn_rate(_labels_with_payment_summary(spark, base), history, "history")


def churn_rate_by_auto_renew(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate by how consistently the subscriber's payments renew themselves."""
    renewal = (
        F.when(F.col("payment_rows").isNull(), "no_payments")
        .when(F.col("auto_renew_rows") == F.col("payment_rows"), "always")
        .when(F.col("auto_renew_rows") == 0, "never")
        .otherwise("mixed")
    )
    return churn_rate(_labels_with_payment_summary(spark, base), renewal, "renewal")


def churn_rate_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate by the payment method of the subscriber's latest dated payment, the highest on ties."""
    s = read_sources(spark, base, ["train", "payment_transactions"])
    dated = s["payment_transactions"].filter("transaction_date is not null")
    latest = dated.groupBy("msno").agg(F.max(F.struct("transaction_date", "payment_method_id")).alias("latest"))
    labelled = attach(labelled_rows(s["train"]), latest)
    return churn_rate(labelled, F.col("latest.payment_method_id"), "payment_method_id")


def churn_rate_by_listening_days_band(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate by the number of dated listening rows (not distinct days)."""
    s = read_sources(spark, base, ["train", "user_logs"])
    days = s["user_logs"].groupBy("msno").agg(F.count("date").alias("listening_day_count"))
    n = F.col("listening_day_count")
    band = (
        F.when(n.isNull(), "none")
        .when(n < 10, "0-9")
        .when(n < 50, "10-49")
        .when(n < 100, "50-99")
        .otherwise("100+")
    )
    return churn_rate(attach(labelled_rows(s["train"]), days), band, "band")


# --- service-wide totals --------------------------------------------------


def daily_listening_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows, active subscribers, seconds and completed songs per log date."""
    logs = read_source(spark, base, "user_logs").filter(F.col("date").isNotNull())
    return logs.groupBy("date").agg(
        _rows().alias("log_rows"),
        F.count_distinct("msno").alias("subscribers"),
        F.sum("total_secs").alias("total_secs"),
        F.sum("num_100").alias("songs_completed"),
    )


def monthly_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Payments, paying subscribers, revenue and cancellations per yyyymm month."""
    pay = read_source(spark, base, "payment_transactions").filter(F.col("transaction_date").isNotNull())
    month = F.floor(F.col("transaction_date") / 100).cast("int").alias("month")
    return pay.groupBy(month).agg(
        _rows().alias("payments"),
        F.count_distinct("msno").alias("subscribers"),
        F.sum("actual_amount_paid").alias("amount_paid"),
        F.count_if(F.col("is_cancel") == 1).alias("cancels"),
    )


def top_listeners(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` subscribers with the most listening seconds, ties by id."""
    totals = usage_features(read_source(spark, base, "user_logs"))
    ranked = (
        totals.filter(F.col("total_secs_played").isNotNull())
        .select("msno", "total_secs_played")
        .orderBy(F.col("total_secs_played").desc(), F.col("msno").asc())
        .limit(k)
    )
    # The ranking window runs over at most k rows left after the top-k.
    w = Window.orderBy(F.col("total_secs_played").desc(), F.col("msno").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "msno", "total_secs_played")


def heaviest_log_keys(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most log rows and their share of all rows.

    This exposes hot keys before work is distributed by subscriber.
    """
    logs = read_source(spark, base, "user_logs")
    per_key = key_row_counts(logs, name="log_rows")
    top = per_key.orderBy(F.col("log_rows").desc(), F.col("msno").asc()).limit(k)
    # The total is a scalar subquery: computed once and inlined as a constant.
    total = logs.agg(_rows()).scalar()
    w = Window.orderBy(F.col("log_rows").desc(), F.col("msno").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "msno",
        "log_rows",
        (F.col("log_rows") / total).alias("share"),
    )


# --- data quality -----------------------------------------------------------


def raw_source_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct ids read from each raw source, nothing filtered."""
    s = read_sources(spark, base)
    return union_all(
        [
            s[name].agg(_rows().alias("row_count"), F.count_distinct("msno").alias("distinct_ids"))
            .select(F.lit(name).alias("source"), "row_count", "distinct_ids")
            for name in FEATURE_SOURCES
        ]
    )


def raw_schema_report(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Each expected column of each raw source: found, its type, and whether it matches.

    Only file metadata is read.  Columns match by exact name, never by position.
    """
    rows = []
    for name in FEATURE_SOURCES:
        stored = dict(read_raw(spark, source_path(base, name, fmt), fmt).dtypes)
        for col, typ in RAW_COLUMNS[name]:
            found = stored.get(col)
            rows.append((name, col, typ, found is not None, found, found == typ if found else False))
    schema = (
        "source string, column_name string, expected_type string, "
        "found boolean, found_type string, type_ok boolean"
    )
    return spark.createDataFrame(rows, schema)


def label_quality(spark: SparkSession, base: str) -> DataFrame:
    """Missing, repeated and contradictory labels in the train table."""
    train = read_source(spark, base, "train")
    per_id = train.groupBy("msno").agg(
        _rows().alias("n"),
        F.count_if(F.col("is_churn").isNull()).alias("nulls"),
        F.count_if(F.col("is_churn") == 1).alias("pos"),
        F.count_if(F.col("is_churn") == 0).alias("neg"),
    )
    return per_id.agg(
        F.sum("n").alias("label_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("nulls").alias("null_labels"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.count_if((F.col("pos") > 0) & (F.col("neg") > 0)).alias("conflicting_ids"),
        F.sum("pos").alias("positive_rows"),
        F.sum("neg").alias("negative_rows"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
            "label_rows", "distinct_ids", "null_labels", "repeated_ids",
            "conflicting_ids", "positive_rows", "negative_rows"]]
    )


def member_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers with more than one member record, and how many differ."""
    members = read_source(spark, base, "members")
    return (
        members.groupBy("msno")
        .agg(
            _rows().alias("records"),
            # A struct counts NULL fields as equal values, unlike count(DISTINCT a, b, c).
            F.count_distinct(F.struct("city", "bd", "gender")).alias("distinct_records"),
        )
        .filter(F.col("records") > 1)
    )


def join_fanout_users(spark: SparkSession, base: str) -> DataFrame:
    """Labelled subscribers whose feature rows are multiplied by repeated member records."""
    s = read_sources(spark, base, ["train", "members"])
    t = key_row_counts(s["train"], name="train_rows")
    m = key_row_counts(s["members"], name="member_rows")
    return (
        t.join(m, "msno", "inner")
        .filter(F.col("member_rows") > 1)
        .select("msno", "train_rows", (F.col("train_rows") * F.col("member_rows")).alias("feature_rows"))
    )


def unlabelled_activity_counts(spark: SparkSession, base: str) -> DataFrame:
    """How much member, payment and listening data belongs to ids with no label."""
    s = read_sources(spark, base)
    labelled = s["train"].select("msno").distinct()
    parts = []
    for name in ["members", "payment_transactions", "user_logs"]:
        per_id = key_row_counts(s[name], name="n")
        flagged = per_id.join(labelled.withColumn("labelled", F.lit(True)), "msno", "left")
        parts.append(
            flagged.agg(
                F.count_if(F.col("labelled").isNull()).alias("unlabelled_ids"),
                F.coalesce(F.sum(F.when(F.col("labelled").isNull(), F.col("n"))), F.lit(0)).alias("unlabelled_rows"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            ).select(F.lit(name).alias("source"), "unlabelled_ids", "unlabelled_rows", "total_rows")
        )
    return union_all(parts)


def source_coverage_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Labelled subscribers by which of members, payments and logs hold data for them."""
    s = read_sources(spark, base)
    ids = s["train"].groupBy("msno").agg(F.count_if(F.col("is_churn") == 1).alias("pos"))

    def present(name: str, flag: str) -> DataFrame:
        return s[name].select("msno").distinct().withColumn(flag, F.lit(True))

    joined = (
        ids.join(present("members", "m"), "msno", "left")
        .join(present("payment_transactions", "p"), "msno", "left")
        .join(present("user_logs", "u"), "msno", "left")
    )
    return joined.groupBy(
        F.col("m").isNotNull().alias("has_member"),
        F.col("p").isNotNull().alias("has_payments"),
        F.col("u").isNotNull().alias("has_usage"),
    ).agg(_rows().alias("subscribers"), F.count_if(F.col("pos") > 0).alias("churners"))


def _duplicate_rows(df: DataFrame) -> Column:
    """Rows minus distinct rows, as an aggregate over per-row-value counts."""
    return F.sum(F.col("_n") - 1)


def _with_copy_counts(df: DataFrame) -> DataFrame:
    """Each distinct full row once, with its number of copies.

    Grouping on every column treats NULL as equal to NULL.  Copies collapse in
    the partial aggregate of each task before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def user_logs_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Suspect rows in the listening logs; nothing is removed."""
    logs = read_source(spark, base, "user_logs")
    d, secs = F.col("date"), F.col("total_secs")
    counted = _with_copy_counts(logs)

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    return counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        n(d.isNull()).alias("null_date"),
        n(d.isNotNull() & ((d < 20150101) | (d > 20170228))).alias("date_outside_span"),
        n(secs.isNull()).alias("null_secs"),
        n(secs < 0).alias("negative_secs"),
        n(secs > 86400).alias("secs_over_day"),
        F.coalesce(_duplicate_rows(counted), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def transactions_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Suspect payment rows: missing dates, free or overpaid, expiry before payment, copies."""
    pay = read_source(spark, base, "payment_transactions")
    counted = _with_copy_counts(pay)
    c = F.col

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, c("_n"))), F.lit(0)).cast("bigint")

    return counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        n(c("transaction_date").isNull()).alias("null_transaction_date"),
        n(c("actual_amount_paid") == 0).alias("zero_paid"),
        n(c("actual_amount_paid") > c("plan_list_price")).alias("paid_above_list"),
        n(c("membership_expire_date") < c("transaction_date")).alias("expire_before_payment"),
        n(c("is_cancel") == 1).alias("cancel_rows"),
        F.coalesce(_duplicate_rows(counted), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def member_cleaning_report(spark: SparkSession, base: str) -> DataFrame:
    """Which raw gender values the cleaning keeps, and how many ages it clears."""
    members = read_source(spark, base, "members")
    kept = F.col("bd").between(*AGE_RANGE)
    return members.groupBy("gender").agg(
        _rows().alias("rows"),
        F.count_if(kept).alias("age_kept_rows"),
        F.count_if(~F.coalesce(kept, F.lit(False))).alias("age_cleared_rows"),
    ).select(
        "gender",
        "rows",
        F.coalesce(F.col("gender").isin(*GENDER_VALUES), F.lit(False)).alias("gender_kept"),
        "age_kept_rows",
        "age_cleared_rows",
    )


def id_whitespace_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Payment and log rows whose id carries stray white space, so joins miss them.

    Only the padded ids (few) are matched against member ids; the report does
    not repair them.
    """
    s = read_sources(spark, base, ["members", "payment_transactions", "user_logs"])
    member_ids = s["members"].select(F.col("msno").alias("trimmed")).distinct().withColumn("hit", F.lit(True))
    parts = []
    for name in ["payment_transactions", "user_logs"]:
        # Padded rows are rare: filter them before grouping so only they are shuffled.
        trimmed = F.regexp_replace("msno", r"^\s+|\s+$", "")
        padded = key_row_counts(s[name].filter(trimmed != F.col("msno")), name="n").withColumn("trimmed", trimmed)
        matched = padded.join(member_ids, "trimmed", "left")
        parts.append(
            matched.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("padded_rows"),
                F.count(F.lit(1)).alias("padded_ids"),
                F.count_if(F.col("hit")).alias("padded_ids_matching_member"),
            ).select(F.lit(name).alias("source"), "padded_rows", "padded_ids", "padded_ids_matching_member")
        )
    return union_all(parts)


def case_variant_ids(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of distinct member ids equal once lower-cased; they stay separate subscribers.

    Ids are first grouped by their lower-case form and only groups with more
    than one id are kept, so the pairing join sees only the (rare) variants.
    """
    ids = read_source(spark, base, "members").select("msno").distinct().withColumn("folded", F.lower("msno"))
    clashing = ids.groupBy("folded").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    variants = ids.join(clashing.select("folded"), "folded", "left_semi")
    a = variants.select(F.col("folded"), F.col("msno").alias("msno_a"))
    b = variants.select(F.col("folded"), F.col("msno").alias("msno_b"))
    return a.join(b, "folded").filter(F.col("msno_a") < F.col("msno_b")).select("msno_a", "msno_b")


# --- feature table profiles -------------------------------------------------


def _valid(c: str) -> Column:
    """The feature as a double, NULL when it is NULL or NaN."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def feature_profile_of(features: DataFrame) -> DataFrame:
    """Count, min, max and mean of each feature over non-NULL, non-NaN values, in one pass."""
    aggs = []
    for c in FEATURE_COLUMNS:
        v = _valid(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
        ]
    wide = features.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__n`, `{c}__min`, `{c}__max`, `{c}__mean`" for c in FEATURE_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(FEATURE_COLUMNS)}, {stacked}) AS (feature, non_null, min_value, max_value, mean_value)"
    )


def incomplete_report_of(features: DataFrame) -> DataFrame:
    """Rows and positives with each feature missing (NULL or NaN), plus 'any', in one pass."""
    missing = {c: _valid(c).isNull() for c in FEATURE_COLUMNS}
    missing["any"] = reduce(lambda a, b: a | b, missing.values())
    pos = F.col("is_churn") == 1
    aggs = []
    for name, m in missing.items():
        aggs += [F.count_if(m).alias(f"{name}__rows"), F.count_if(m & pos).alias(f"{name}__pos")]
    wide = features.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__rows`, `{n}__pos`" for n in missing)
    return wide.selectExpr(f"stack({len(missing)}, {stacked}) AS (feature, missing_rows, missing_positives)")


# --- listening completion -------------------------------------------------


def completion_band() -> Column:
    """Band of the share of played songs a subscriber finished, from per-id totals."""
    share = F.col("completed") / F.col("played")
    return (
        F.when(F.col("played").isNull(), "no_logs")
        .when(F.col("played") == 0, "no_plays")
        .when(share < 0.25, "0-25%")
        .when(share < 0.5, "25-50%")
        .when(share < 0.75, "50-75%")
        .otherwise("75-100%")
    )


def churn_rate_by_completion_band(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate by the share of played songs each labelled subscriber listened to the end.

    Per subscriber, ``played`` sums all five play counts (under 25% to over
    98.5% of a song) and ``completed`` sums the over-98.5% count, NULL counts
    taken as 0.  Subscribers without log rows form 'no_logs'; those whose
    rows hold no plays form 'no_plays'.
    """
    s = read_sources(spark, base, ["train", "user_logs"])
    counts = ["num_25", "num_50", "num_75", "num_985", "num_100"]
    played = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts])
    per_id = s["user_logs"].groupBy("msno").agg(
        F.sum(played).alias("played"), F.sum(F.coalesce(F.col("num_100"), F.lit(0))).alias("completed")
    )
    return churn_rate(attach(labelled_rows(s["train"]), per_id), completion_band(), "completion_band")
