"""Scoring-request jobs: validation, audits of the request log, and answers.

The request log holds one JSON body per request.  Validation is a column
expression per row (see ``churnlens.functions.requests``); audits aggregate
the validated rows.  A request may be logged more than once; rows with the
same ``request_id`` are identical copies, so audits that count requests
de-duplicate on the id, while answering keeps one output row per log row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.requests import REQUEST_FIELDS, validate_requests
from churnlens.operators.partitioning import spread
from churnlens.operators.scoring import reply_text, score_features, score_with_status
from churnlens.plans.features import feature_job, subscriber_feature_rows
from churnlens.sources.models import load_run_model
from churnlens.sources.tables import read_source, read_sources, write_table

VALIDATION_COLUMNS = ["request_id", *REQUEST_FIELDS, "status", "errors"]


def validated_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Validated request rows with their typed fields, status and errors.

    Validation is CPU work per row, so a small, single-task input is first
    spread over the available task slots.
    """
    return validate_requests(spread(requests), "body", keep or ["request_id"])


def request_validation(spark: SparkSession, base: str) -> DataFrame:
    """Parse and type-check every logged request body, without scoring it."""
    return validated_requests(read_source(spark, base, "score_requests")).select(*VALIDATION_COLUMNS)


def field_error_counts_of(requests: DataFrame) -> DataFrame:
    """Per field: requests that omit it, and requests that send a rejected value.

    The ``body`` row counts empty bodies as missing and other non-object
    bodies as rejected.  Each row is validated where it is read and reduced
    to small flags; copies of a request are identical, so de-duplicating the
    flags on the request id counts each request once without shuffling the
    bodies.  All counts then come from one aggregate.
    """
    v = validated_requests(requests)
    flags = [
        (F.col("_body") == "").alias("body__m"),
        ((F.col("_body") != "") & ~F.col("_is_object")).alias("body__r"),
    ]
    for f in REQUEST_FIELDS:
        flags += [F.col(f"_missing_{f}").alias(f"{f}__m"), F.col(f"_rejected_{f}").alias(f"{f}__r")]
    per_request = v.select("request_id", *flags).dropDuplicates(["request_id"])
    names = [*REQUEST_FIELDS, "body"]
    aggs = [F.count_if(F.col(f"{n}__{k}")).alias(f"{n}__{k}") for n in names for k in ("m", "r")]
    stacked = ", ".join(f"'{n}', `{n}__m`, `{n}__r`" for n in names)
    return per_request.agg(*aggs).selectExpr(f"stack({len(names)}, {stacked}) AS (field, missing, rejected)")


def request_field_error_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many distinct requests omit each field or send a value it rejects."""
    return field_error_counts_of(read_source(spark, base, "score_requests"))


def duplicate_request_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Requests logged more than once, with their number of copies and first arrival."""
    req = read_source(spark, base, "score_requests")
    return (
        req.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at"))
        .filter(F.col("deliveries") > 1)
    )


def hour_start(ts: str = "received_at"):
    """The UTC hour of a timestamp, truncated.

    Computed on epoch seconds, so the result does not depend on the
    session time zone.
    """
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def request_status_by_hour_of(requests: DataFrame) -> DataFrame:
    """Distinct requests per arrival hour and validation status."""
    v = validated_requests(requests, keep=["request_id", "received_at"])
    return v.groupBy(hour_start().alias("hour_start"), "status").agg(
        F.count_distinct("request_id").alias("requests")
    )


# --- answering requests and scoring subscribers -----------------------------


def answer_requests(model: PipelineModel, requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One answer per request row: status, churn class for 'ok' rows, and the JSON reply.

    Each answer depends only on its own row, so the job works the same on a
    batch or a stream and on any partitioning.  ``keep`` names request
    columns to carry (default: ``request_id``).
    """
    keep = list(keep or ["request_id"])
    v = validated_requests(requests, keep=keep).select(*keep, *REQUEST_FIELDS, "status")
    scored = score_with_status(model, v, "status")
    return scored.select(*keep, "status", "churn_prediction", reply_text().alias("reply"))


def request_scoring_batch(
    spark: SparkSession,
    base: str,
    runs_path: str,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Answer every logged request with the model of one chosen run.

    The model is loaded once for the job.  With ``output``, the answers are
    also stored as a Parquet table (replacing earlier output) and read back.
    """
    model = load_run_model(spark, runs_path, run_id)
    answers = answer_requests(model, read_source(spark, base, "score_requests"))
    if output is None:
        return answers
    write_table(answers, output)
    return spark.read.parquet(output)


def feature_table_predictions_of(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(msno, status, churn_prediction) for every feature row."""
    return score_features(model, features).select("msno", "status", "churn_prediction")


def feature_table_predictions(
    spark: SparkSession, base: str, runs_path: str, run_id: str | None = None
) -> DataFrame:
    """Every feature row scored by a stored model; incomplete rows are marked, not dropped."""
    model = load_run_model(spark, runs_path, run_id)
    return feature_table_predictions_of(model, feature_job(spark, base))


def served_accuracy_of(answers: DataFrame, train: DataFrame) -> DataFrame:
    """Per training run, how its served answers compare with the labels known since.

    A label counts if all labels of the subscriber agree.  Answers are counted
    per subscriber before the join, so no account weighs more than one row.
    """
    given = answers.dropDuplicates(["answer_id"]).groupBy("run_id", "msno", "churn_prediction").agg(F.count("*").alias("n"))
    labels = (
        train.groupBy("msno").agg(F.min("is_churn").alias("label"), F.max("is_churn").alias("other"))
        .filter("label = other").drop("other")
    )
    said, label = F.col("churn_prediction"), F.col("label")
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
    right = F.col("true_positives") + F.col("true_negatives")
    judged = F.col("answers") - F.col("unjudged")
    return (
        given.join(labels, "msno", "left")
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("answers"),
            total(said.isNull() | label.isNull()).alias("unjudged"),
            total((said == 1) & (label == 1)).alias("true_positives"),
            total((said == 1) & (label == 0)).alias("false_positives"),
            total((said == 0) & (label == 1)).alias("false_negatives"),
            total((said == 0) & (label == 0)).alias("true_negatives"),
        )
        .withColumn("accuracy", F.when(judged > 0, right / judged))
    )


def served_prediction_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the answers that each deployed model gave."""
    s = read_sources(spark, base, ["served_answers", "train"])
    return served_accuracy_of(s["served_answers"], s["train"])


def subscriber_churn_scores_of(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(msno, status, churn_probability, churn_prediction) for every subscriber feature row."""
    return score_features(model, rows).select("msno", "status", "churn_probability", "churn_prediction")


def subscriber_churn_scores(
    spark: SparkSession, base: str, runs_path: str, run_id: str | None = None
) -> DataFrame:
    """Churn probability and class for every member record, labelled or not."""
    model = load_run_model(spark, runs_path, run_id)
    s = read_sources(spark, base, ["members", "payment_transactions", "user_logs"])
    rows = subscriber_feature_rows(s["members"], s["payment_transactions"], s["user_logs"])
    return subscriber_churn_scores_of(model, rows)


def predicted_churn_by_city(
    spark: SparkSession, base: str, runs_path: str, run_id: str | None = None
) -> DataFrame:
    """Scored and predicted churners per member city, from every member record's score.

    Identical member records get identical features and scores, so each
    distinct record is scored once and counted as often as it is copied.
    """
    model = load_run_model(spark, runs_path, run_id)
    s = read_sources(spark, base, ["members", "payment_transactions", "user_logs"])
    records = s["members"].groupBy(*s["members"].columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = subscriber_feature_rows(records, s["payment_transactions"], s["user_logs"], carry=["city", "_copies"])
    scored = score_features(model, rows)
    ok = F.col("status") == "ok"
    n = F.col("_copies")
    return scored.groupBy("city").agg(
        F.sum(n).alias("subscribers"),
        F.sum(F.when(ok, n).otherwise(0)).alias("scored"),
        F.sum(F.when(ok & (F.col("churn_prediction") == 1), n).otherwise(0)).alias("predicted_churners"),
    ).withColumn(
        "predicted_churn_rate",
        F.when(F.col("scored") > 0, F.col("predicted_churners") / F.col("scored")),
    )
