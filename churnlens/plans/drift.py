"""How the churn probabilities of stored training runs differ on the same members."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.boosting import complete
from churnlens.operators.evaluation import quantiles_by
from churnlens.plans.features import feature_table, subscriber_features_all
from churnlens.plans.training import store_baseline_run
from churnlens.session import work_dir
from churnlens.sources.models import load_model, read_runs
from churnlens.sources.tables import read_sources, read_table, write_table


def probabilities_by_run(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """(run_id, probability) of every complete row under every model.

    The models pack the features alike, so rows are read and packed once.
    """
    scored = next(iter(models.values())).stages[0].transform(rows.filter(complete()))
    pairs = []
    for i, (run_id, model) in enumerate(models.items()):
        classifier = model.stages[-1].copy().setRawPredictionCol("").setPredictionCol("").setProbabilityCol(f"_by_{i}")
        scored = classifier.transform(scored)
        pairs.append(F.struct(F.lit(run_id).alias("run_id"), vector_to_array(f"_by_{i}")[1].alias("probability")))
    return scored.select(F.inline(F.array(*pairs)))


def score_drift(spark: SparkSession, runs_path: str, rows: DataFrame) -> DataFrame:
    """Mean, quantiles and share of churners that every stored run predicts for the same feature rows."""
    runs = read_runs(spark, runs_path).select("run_id", "model_path").orderBy("run_id").collect()  # one row per run
    scores = probabilities_by_run({r.run_id: load_model(r.model_path) for r in runs}, rows)
    p = F.col("probability")
    totals = scores.groupBy("run_id").agg(
        F.count(p).alias("scored_rows"), F.avg(p).alias("mean_probability"), F.avg((p > 0.5).cast("double")).alias("churn_share")
    )
    return totals.join(quantiles_by(scores, "probability", ["run_id"], [10, 50, 90]), "run_id").select(
        "run_id", "scored_rows", "mean_probability", "p10", "p50", "p90", "churn_share"
    )


def score_drift_by_run(spark: SparkSession, base: str, days: tuple[int, ...] = (20161231, 20170228)) -> DataFrame:
    """Store a run for what was known at the end of each of ``days``, then compare the runs on today's members.

    Rows without a date belong to no day and are left out of the training.
    """
    s = read_sources(spark, base)
    out_dir = f"{work_dir(spark)}/drift/{uuid.uuid4().hex}"
    for day in days:
        known = feature_table(
            s["train"], s["members"], s["payment_transactions"].filter(F.col("transaction_date") <= day), s["user_logs"].filter(F.col("date") <= day)
        )
        write_table(known, f"{out_dir}/features/{day}")
        store_baseline_run(spark, read_table(spark, f"{out_dir}/features/{day}"), out_dir, str(day))
    members = f"{out_dir}/features/members"
    write_table(subscriber_features_all(spark, base), members)
    return score_drift(spark, f"{out_dir}/runs", read_table(spark, members))
