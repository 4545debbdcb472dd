"""Churn scores of all members, kept current while payments and listening logs arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.joins import attach
from churnlens.plans.features import clean_members, feature_job, with_gender_indicators
from churnlens.plans.serving import subscriber_churn_scores_of
from churnlens.plans.training import store_baseline_run
from churnlens.session import work_dir
from churnlens.sources.models import load_run_model
from churnlens.sources.tables import read_source
from churnlens.streaming.buckets import BucketedTable, schema_text, start_upserts
from churnlens.streaming.common import read_stream, stream_dirs
from churnlens.streaming.totals import combined_totals, present_totals

SCORES = "msno string, status string, churn_probability double, churn_prediction int"


def scores_from_totals(model: PipelineModel, members: DataFrame, totals: DataFrame) -> DataFrame:
    """Status, churn probability and class of every member record from combined totals."""
    rows = with_gender_indicators(attach(clean_members(members), present_totals(totals)))
    return subscriber_churn_scores_of(model, rows)


class LiveScores:
    """A running stream of churn scores, published as a table.

    Payments and logs are read as streams; their totals per subscriber live in
    checkpointed state and in a bucketed table.  After each micro-batch only
    the buckets with changed subscribers are scored and written again.  The
    members are read as a table; all are scored once at the start, so new and
    changed member records count from then on.
    """

    def __init__(
        self, spark: SparkSession, base: str, runs_path: str, run_id: str | None = None,
        checkpoint: str | None = None, output: str | None = None, max_files_per_trigger: int | None = None,
    ):
        ck, out = stream_dirs(spark, "churn_scores", base)
        self.spark, self.base, self.checkpoint = spark, base, checkpoint or ck
        self.model = load_run_model(spark, runs_path, run_id)
        streams = [read_stream(spark, base, name, max_files_per_trigger) for name in ("payment_transactions", "user_logs")]
        self.stream = combined_totals(*streams)
        self.totals = BucketedTable(spark, f"{output or out}/totals", schema_text(self.stream))
        self.scores = BucketedTable(spark, f"{output or out}/scores", SCORES, buckets=self.totals.buckets)

    def refresh(self, buckets: list[int]) -> None:
        """Score the members of some buckets again."""
        members = read_source(self.spark, self.base, "members").filter(self.scores.bucket().isin(buckets))
        self.scores.replace(buckets, scores_from_totals(self.model, members, self.totals.read(buckets)))

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Take in new rows every ``interval`` until the returned query is stopped."""
        self.refresh(list(range(self.scores.buckets)))
        return start_upserts(self.stream, self.totals, self.checkpoint, interval, then=self.refresh)

    def read(self) -> DataFrame:
        """The scores as last published: one row per member record."""
        return self.scores.read()


def live_churn_scores_stream(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all members once a live stream has taken in every payment and log row that is there.

    Fits the fixed-parameter model on the whole tables and records it as a run first.
    """
    run = store_baseline_run(spark, feature_job(spark, base), f"{work_dir(spark)}/baseline")
    live = LiveScores(spark, base, *run)
    query = live.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return live.read()
