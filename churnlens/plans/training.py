"""Training-side jobs: class balance, splits, folds, per-feature AUC, model fits,
grid search, holdout evaluation, and the end-to-end training job.

All jobs start from the feature table F (the feature job's output), which is
written once to the shared working folder and read back, so its lineage is
cut before the many passes that fitting makes over it.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import FEATURE_COLUMNS
from churnlens.operators.boosting import (
    BoostParams,
    boosted_trees,
    churn_probability,
    class_counts,
    complete,
    fit_weighted,
    make_pipeline,
    margin,
    scale_pos_weight,
    training_rows,
)
from churnlens.operators.evaluation import binned_roc_auc, confusion_counts, roc_auc, roc_auc_by
from churnlens.operators.newton import NewtonParams, fit_newton
from churnlens.operators.sampling import keyed_fold, keyed_part, random_part, split
from churnlens.operators.tuning import (
    CLUSTER_PRESET,
    LOCAL_PRESET,
    QUICK_PRESET,
    TuningPreset,
    best_of,
    best_params,
    fold_scores,
    grid_scores,
)
from churnlens.plans.features import build_features, default_feature_path, feature_job, run_feature_job
from churnlens.plans.reports import feature_profile_of, incomplete_report_of
from churnlens.session import lasting_dir, work_dir
from churnlens.sources.models import load_model, log_run, save_model
from churnlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Fixed parameters of the baseline weighted model.
BASELINE_PARAMS = BoostParams(n_estimators=20, max_depth=5, learning_rate=0.1, subsample=1.0)
DEFAULT_FOLDS = 4


# --- feature-table views ----------------------------------------------------


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, min, max and mean of each feature of the feature table."""
    return feature_profile_of(feature_job(spark, base))


def incomplete_feature_report(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows that training will drop, by missing feature and class."""
    return incomplete_report_of(feature_job(spark, base))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Churners, stayers and the positive class weight over the whole feature table."""
    return class_counts(build_features(spark, base).select("is_churn"))


def complete_feature_rows_of(features: DataFrame) -> DataFrame:
    """Each complete feature row as (msno, label, features array in the model's order)."""
    vec = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return features.filter(complete()).select("msno", F.col("is_churn").alias("label"), vec.alias("features"))


def complete_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """The 11 features of every complete feature row, packed in the model's order."""
    return complete_feature_rows_of(feature_job(spark, base))


def keyed_split_of(features: DataFrame) -> DataFrame:
    return features.select("msno", "is_churn", keyed_part().alias("part"))


def keyed_split(spark: SparkSession, base: str) -> DataFrame:
    """Every feature row with its reproducible 80/20 part, by hash of the id."""
    return keyed_split_of(build_features(spark, base))


def random_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Every feature row with an independent random 80/20 part (seed 42)."""
    f = build_features(spark, base)
    return f.select("msno", "is_churn", random_part(seed).alias("part"))


def keyed_folds(spark: SparkSession, base: str, k: int = DEFAULT_FOLDS) -> DataFrame:
    """Training-part feature rows with their cross-validation fold in 0..k-1."""
    f = build_features(spark, base)
    return f.filter(keyed_part() == "train").select("msno", "is_churn", keyed_fold(k).alias("fold"))


def fold_balance(spark: SparkSession, base: str, k: int = DEFAULT_FOLDS) -> DataFrame:
    """Rows, positives and complete rows per fold, to check every fold can train and score."""
    f = feature_job(spark, base).filter(keyed_part() == "train").withColumn("fold", keyed_fold(k))
    pos = F.col("is_churn") == 1
    return f.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pos).alias("positives"),
        F.count_if(complete()).alias("complete_rows"),
        F.count_if(complete() & pos).alias("complete_positives"),
    )


def class_weight_training_split(spark: SparkSession, base: str) -> DataFrame:
    """The positive class weight over only the complete training-part rows."""
    f = feature_job(spark, base).filter((keyed_part() == "train") & complete())
    return class_counts(f).select("negatives", "positives", "scale_pos_weight")


# --- per-feature separation -------------------------------------------------


def _feature_long(features: DataFrame) -> DataFrame:
    """Complete labelled rows as (feature, value, is_churn), one row per feature."""
    rows = features.filter(complete() & F.col("is_churn").isNotNull())
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in FEATURE_COLUMNS)
    return rows.selectExpr("is_churn", f"stack({len(FEATURE_COLUMNS)}, {stacked}) AS (feature, value)")


def feature_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of each feature alone as a churn score, over complete rows."""
    return roc_auc_by(_feature_long(feature_job(spark, base)), "value", "is_churn", ["feature"])


def feature_auc_binned(spark: SparkSession, base: str, num_bins: int = 1000) -> DataFrame:
    """Per-feature ROC AUC from at most ``num_bins`` score bins, as Spark's evaluator computes it.

    The positive and negative counts are exact.  One evaluation per feature.
    """
    f = feature_job(spark, base)
    rows = f.filter(complete() & F.col("is_churn").isNotNull()).cache()
    counts = rows.agg(
        F.count_if(F.col("is_churn") == 1).alias("p"), F.count_if(F.col("is_churn") == 0).alias("n")
    ).first()
    out = []
    for c in FEATURE_COLUMNS:
        auc = binned_roc_auc(rows, c, "is_churn", num_bins) if counts.p and counts.n else None
        out.append((c, auc, int(counts.p), int(counts.n)))
    rows.unpersist()
    return spark.createDataFrame(out, "feature string, auc double, positives bigint, negatives bigint")


# --- fixed-parameter models ---------------------------------------------------


def _split_rows(features: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Prepared complete rows of the keyed train and test parts, and the class weight."""
    w = scale_pos_weight(features)
    train, test = split(training_rows(features, w), key="msno")
    return train, test, w


def _baseline(features: DataFrame) -> tuple[PipelineModel, DataFrame]:
    train, test, _ = _split_rows(features)
    return fit_weighted(train, BASELINE_PARAMS), test


def store_baseline_run(spark: SparkSession, features: DataFrame, out_dir: str, run_id: str | None = None) -> tuple[str, str]:
    """Fit the weighted model with fixed parameters, store it and record the run; returns the run table and run id."""
    model, test = _baseline(features)
    run_id, _ = record_run(spark, out_dir, "baseline", model, test, BASELINE_PARAMS.as_dict(), run_id=run_id)
    return f"{out_dir}/runs", run_id


def weighted_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Fit the weighted model with fixed parameters on the training part; score the test part."""
    model, test = _baseline(feature_job(spark, base))
    scored = model.transform(test)
    return scored.select(
        "msno",
        F.col("is_churn").alias("label"),
        churn_probability().alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def second_order_boosted_trees(spark: SparkSession, base: str, params: NewtonParams = NewtonParams(), out_dir: str | None = None) -> DataFrame:
    """Fit second-order boosted trees on the same rows, store the model with a run record, and return its nodes."""
    train, test, _ = _split_rows(feature_job(spark, base))
    model, nodes = fit_newton(train, params)
    out_dir = out_dir or f"{lasting_dir(spark)}/second-order"
    record_run(spark, out_dir, "second-order", model, test, asdict(params), score=F.col("margin"))
    return nodes


def boosting_round_auc(spark: SparkSession, base: str) -> DataFrame:
    """Test ROC AUC of the fixed-parameter model cut after each boosting round.

    Each tree's prediction is a column; the margin of the first t trees is
    their weighted running sum, and all t are scored in one grouped AUC plan.
    """
    model, test = _baseline(feature_job(spark, base))
    gbt = model.stages[-1]
    assembled = model.stages[0].transform(test)
    cols = []
    for i, tree in enumerate(gbt.trees):
        assembled = tree.copy().setPredictionCol(f"_tree{i}").transform(assembled)
        cols.append(F.lit(float(gbt.treeWeights[i])) * F.col(f"_tree{i}"))
    running = [reduce(lambda a, b: a + b, cols[: t + 1]) for t in range(len(cols))]
    long = assembled.select("is_churn", F.posexplode(F.array(*running)).alias("_t", "score"))
    per_round = long.withColumn("trees", (F.col("_t") + 1).cast("int"))
    return roc_auc_by(per_round, "score", "is_churn", ["trees"]).select("trees", "auc")


def gender_only_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """A two-round, depth-2 weighted model on the gender indicators, one row per group present.

    Every (is_male, is_female) group gets its own leaf, so the result has a
    closed form that the tests check.
    """
    f = feature_job(spark, base).filter(F.col("is_churn").isNotNull())
    w = scale_pos_weight(f)
    cols = ["is_male", "is_female"]
    rows = training_rows(f, w, cols=cols)
    params = BoostParams(n_estimators=2, max_depth=2, learning_rate=0.1, subsample=1.0)
    model = make_pipeline(boosted_trees(params), cols).fit(rows)
    groups = f.select(*cols).distinct()
    scored = model.transform(groups)
    return scored.select(
        *cols,
        margin().alias("margin"),
        churn_probability().alias("probability"),
        F.when(margin() > 0, 1).otherwise(0).alias("churn_prediction"),
    )


# --- grid search --------------------------------------------------------------


@dataclass(frozen=True)
class Search:
    """A finished grid search and the complete rows that it worked on."""

    scores: DataFrame
    train: DataFrame
    test: DataFrame

    def model(self) -> PipelineModel:
        """The best grid point refitted on all training rows."""
        return fit_weighted(self.train, best_params(self.scores))


def search_of(train: DataFrame, test: DataFrame, preset: TuningPreset, store: str) -> Search:
    """Cross-validate ``preset`` over the keyed folds of prepared training rows."""
    scores = fold_scores(train, preset.grid, preset.folds, store, preset.parallelism)
    return Search(grid_scores(scores, preset.grid, preset.folds), train, test)


def _stored_parts(features: DataFrame, part: Column, folds: int) -> tuple[DataFrame, DataFrame]:
    """Complete rows of the training and test part with their class weight and fold, stored for many passes."""
    work_dir(features.sparkSession)  # checkpoints go to the shared folder
    rows = training_rows(features, scale_pos_weight(features)).withColumn("part", part).withColumn("fold", keyed_fold(folds)).checkpoint()
    return rows.filter("part = 'train'"), rows.filter("part = 'test'")


def grid_search(spark: SparkSession, base: str, preset: TuningPreset = QUICK_PRESET, store: str | None = None) -> Search:
    """Search over the keyed training part of the feature table.

    Scores of finished fits are kept under ``store`` (default: a folder that
    later sessions find again), so the jobs below share one search.
    """
    train, test = _stored_parts(feature_job(spark, base), keyed_part(), preset.folds)
    return search_of(train, test, preset, store or f"{lasting_dir(spark)}/searches")


def grid_search_scores(spark: SparkSession, base: str, preset: TuningPreset = QUICK_PRESET) -> DataFrame:
    """Mean and standard deviation of fold ROC AUC for every grid point."""
    return grid_search(spark, base, preset).scores.drop("grid_index")


def best_grid_point(spark: SparkSession, base: str, preset: TuningPreset = QUICK_PRESET) -> DataFrame:
    """The winning parameters of the cross-validated grid."""
    return best_of(grid_search(spark, base, preset).scores)


def holdout_of(model: PipelineModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select(
        "msno",
        F.col("is_churn").alias("label"),
        margin().alias("raw_score"),
        churn_probability().alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def holdout_predictions(spark: SparkSession, base: str, preset: TuningPreset = QUICK_PRESET) -> DataFrame:
    """The winning model, refitted on all complete training rows, scored on the test rows."""
    search = grid_search(spark, base, preset)
    return holdout_of(search.model(), search.test)


def holdout_confusion_counts(spark: SparkSession, base: str, preset: TuningPreset = QUICK_PRESET) -> DataFrame:
    """Confusion counts of the winning model's classes on the test rows."""
    return confusion_counts(holdout_predictions(spark, base, preset))


# --- the training job -----------------------------------------------------------


def record_run(
    spark: SparkSession, out_dir: str, experiment: str, model: PipelineModel, test: DataFrame, params: dict,
    dropped_rows: int = 0, run_id: str | None = None, score: Column | None = None,
) -> tuple[str, float | None]:
    """Store a model under ``out_dir/models`` and append its run record to ``out_dir/runs``.

    The test score is that of the stored model, loaded again; ``score`` is the column
    it ranks by, if not the margin of Spark's own trees.  Returns the run id and the score.
    """
    run_id = run_id or uuid.uuid4().hex
    model_path = f"{out_dir}/models/{run_id}"
    save_model(model, model_path)
    scored = load_model(model_path).transform(test).select((margin() if score is None else score).alias("_m"), "label").persist()
    auc = roc_auc(scored, "_m", "label")  # reads the scores several times
    scored.unpersist()
    log_run(
        spark,
        f"{out_dir}/runs",
        run_id=run_id,
        experiment=experiment,
        params={k: float(v) for k, v in params.items()},
        metrics={"auc_on_test_set": float(auc) if auc is not None else float("nan")},
        model_path=model_path,
        dropped_rows=dropped_rows,
        created_at=dt.datetime.now(dt.timezone.utc),
    )
    log.info("run %s: %s auc_on_test_set=%s dropped_rows=%d", run_id, params, auc, dropped_rows)
    return run_id, auc


def run_training_job(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    experiment: str,
    preset: TuningPreset = LOCAL_PRESET,
    seed: int | None = 42,
) -> DataFrame:
    """Tune, refit, evaluate and store the weighted churn classifier; record the run.

    The positive weight is negatives / positives over the whole feature table,
    before splitting and before incomplete rows are dropped (the job fails
    without positives).  Rows with a NULL label or an incomplete feature are
    left out and counted as ``dropped_rows``.  The rest is split 80/20 at
    random with ``seed``, or by hash of the id without one; the grid is
    cross-validated on the 80% part over keyed folds, the winner is refitted on
    that part, stored, loaded again and scored on the 20% part.

    The fitted pipeline (assembly and classifier) is saved as one unit under
    ``out_dir/models/<run_id>`` and a run record is appended to ``out_dir/runs``.
    Scores of finished fits are kept under ``out_dir/searches``: a job that was
    stopped goes on there when it is started again.  Returns the run record as
    one row.
    """
    out_dir = out_dir.rstrip("/")
    features = read_table(spark, features_path)
    part = keyed_part() if seed is None else random_part(seed)
    train, test = _stored_parts(features, part, preset.folds)
    search = search_of(train, test, preset, f"{out_dir}/searches")
    counts = {"train_rows": train.count(), "test_rows": test.count()}
    counts["dropped_rows"] = features.count() - sum(counts.values())
    params = best_params(search.scores).as_dict()
    logged = {k: params[k] for k in preset.logged}
    run_id, auc = record_run(spark, out_dir, experiment, search.model(), test, logged, counts["dropped_rows"])
    types = {"n_estimators": "int", "max_depth": "int", "learning_rate": "double", "subsample": "double"}
    cols = [("run_id", "string", run_id), *((k, types[k], params[k]) for k in preset.logged), ("auc_on_test_set", "double", auc)]
    cols += [(k, "bigint", n) for k, n in counts.items()]
    return spark.createDataFrame([tuple(v for _, _, v in cols)], ", ".join(f"{n} {t}" for n, t, _ in cols))


def training_job(
    spark: SparkSession, base: str, preset: TuningPreset = LOCAL_PRESET, experiment: str = "churn", seed: int | None = 42
) -> DataFrame:
    """Build the feature table under ``base``, then run the training job on it."""
    features_path = default_feature_path(spark, base)
    run_feature_job(spark, base, features_path)
    return run_training_job(spark, features_path, f"{lasting_dir(spark)}/training", experiment, preset, seed)


def training_job_local(spark: SparkSession, base: str) -> DataFrame:
    """The training job with the local grid (54 points, 4 folds)."""
    return training_job(spark, base, LOCAL_PRESET).drop("train_rows", "test_rows")


def training_job_cluster(spark: SparkSession, base: str) -> DataFrame:
    """The training job with the cluster grid (72 points, 3 folds)."""
    return training_job(spark, base, CLUSTER_PRESET).drop("train_rows", "test_rows")


def training_job_small(spark: SparkSession, base: str, preset: TuningPreset = QUICK_PRESET) -> DataFrame:
    """The training job on reproducible splits, with a grid small enough to try new features."""
    return training_job(spark, base, preset, "quick", seed=None)
