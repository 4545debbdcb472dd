"""Scoring requests read as a stream: answers, and hourly status and churn counts.

Answering is stateless: every row is validated and scored on its own with a
model loaded once when the job starts, and answers are appended to a Parquet
sink whose commit log, with the checkpoint, makes each row answered exactly
once across stops and restarts.  The hourly counts keep state: request ids
already counted (a request may be logged twice) and the counts per hour, so
a row that arrives after later hours still counts in its own hour.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.serving import answer_requests, hour_start, validated_requests
from churnlens.sources.models import load_run_model
from churnlens.streaming.common import latest_version, read_stream, run_to_end, start_published, stream_dirs


def request_scoring_stream(
    spark: SparkSession,
    base: str,
    runs_path: str,
    run_id: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer requests as they arrive with the model of one chosen run; return all answers so far."""
    ck, out = stream_dirs(spark, "request_scoring", base)
    model = load_run_model(spark, runs_path, run_id)
    answers = answer_requests(model, read_stream(spark, base, "score_requests", max_files_per_trigger))
    query = (
        answers.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint or ck)
        .trigger(availableNow=True)
        .start(output or out)
    )
    run_to_end(query)
    return spark.read.parquet(output or out)


def request_status_by_hour_stream(
    spark: SparkSession,
    base: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct requests per arrival hour and validation status, kept current over the stream."""
    ck, out = stream_dirs(spark, "request_status_by_hour", base)
    # Copies of a request are identical: validate each row where it is read,
    # then keep one small (id, arrival, status) row per request, so the
    # de-duplication state and shuffle never hold request bodies.
    stream = read_stream(spark, base, "score_requests", max_files_per_trigger)
    v = validated_requests(stream, keep=["request_id", "received_at"]).select("request_id", "received_at", "status")
    counts = (
        v.dropDuplicates(["request_id"])
        .groupBy(hour_start().alias("hour_start"), "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    run_to_end(start_published(counts, output or out, checkpoint or ck))
    return latest_version(spark, output or out)


def churn_by_hour(answers: DataFrame) -> DataFrame:
    """Per arrival hour: distinct requests, answered ones and predicted churners.

    Copies of a request get identical answers, so one small answer row is
    kept per request id before counting.
    """
    ok = F.col("status") == "ok"
    return (
        answers.select("request_id", "received_at", "status", "churn_prediction")
        .dropDuplicates(["request_id"])
        .groupBy(hour_start().alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(ok).alias("answered"),
            F.count_if(ok & (F.col("churn_prediction") == 1)).alias("predicted_churn"),
        )
    )


def with_churn_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "churn_share", F.when(F.col("answered") > 0, F.col("predicted_churn") / F.col("answered"))
    )


def predicted_churn_by_hour_stream(
    spark: SparkSession,
    base: str,
    runs_path: str,
    run_id: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Share of answered requests predicted to churn per arrival hour, over the stream."""
    ck, out = stream_dirs(spark, "predicted_churn_by_hour", base)
    model: PipelineModel = load_run_model(spark, runs_path, run_id)
    stream = read_stream(spark, base, "score_requests", max_files_per_trigger)
    answers = answer_requests(model, stream, keep=["request_id", "received_at"])
    run_to_end(start_published(churn_by_hour(answers), output or out, checkpoint or ck, refresh=with_churn_share))
    return latest_version(spark, output or out)
