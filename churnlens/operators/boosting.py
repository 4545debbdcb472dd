"""Class-weighted boosted-tree classification with ``pyspark.ml``.

The classifier is Spark's gradient-boosted trees with log-loss: positives
weigh ``scale_pos_weight`` and negatives 1, through a weight column.  The
tuning parameters map as n_estimators -> maxIter, max_depth -> maxDepth,
learning_rate -> stepSize and subsample -> subsamplingRate.  Spark's first
tree is not shrunk and its probability is ``1 / (1 + exp(-2 * margin))``.

Vector assembly drops any row with a NULL or NaN feature (``skip``), as the
training data is defined over complete rows only.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import FEATURE_COLUMNS

LABEL = "label"
WEIGHT = "weight"
FEATURES = "features"
SEED = 42


@dataclass(frozen=True)
class BoostParams:
    """One point of the hyperparameter grid."""

    n_estimators: int
    max_depth: int
    learning_rate: float
    subsample: float = 1.0

    def as_dict(self) -> dict:
        return asdict(self)


def complete(cols: list[str] = FEATURE_COLUMNS) -> Column:
    """True when none of ``cols`` is NULL or NaN."""
    ok = F.lit(True)
    for c in cols:
        v = F.col(c).cast("double")
        ok = ok & v.isNotNull() & ~F.isnan(v)
    return ok


def class_counts(df: DataFrame, label: str = "is_churn") -> DataFrame:
    """One row: negatives, positives, NULL labels and negatives / positives.

    The weight raises an error when the job runs if there are no positives.
    """
    y = F.col(label)
    counts = df.agg(
        F.count_if(y == 0).alias("negatives"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(y.isNull()).alias("null_labels"),
    )
    weight = F.when(
        F.col("positives") == 0, F.raise_error(F.lit("no positive rows: the class weight is undefined"))
    ).otherwise(F.col("negatives") / F.col("positives"))
    return counts.withColumn("scale_pos_weight", weight.cast("double"))


def scale_pos_weight(df: DataFrame, label: str = "is_churn") -> float:
    """negatives / positives over ``df``, as a number; fails without positives."""
    return float(class_counts(df, label).select("scale_pos_weight").first()[0])


def training_rows(
    df: DataFrame, pos_weight: float, label: str = "is_churn", cols: list[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Labelled rows complete in ``cols``, with a double ``label`` and a class ``weight``."""
    return (
        df.filter(F.col(label).isNotNull() & complete(cols))
        .withColumn(LABEL, F.col(label).cast("double"))
        .withColumn(WEIGHT, F.when(F.col(LABEL) == 1.0, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))
    )


def assembler(cols: list[str] = FEATURE_COLUMNS) -> VectorAssembler:
    """Packs the features into one vector in the model's order; skips incomplete rows."""
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES, handleInvalid="skip")


# Trees at least this deep keep a per-row node-id cache between levels.
NODE_CACHE_DEPTH = 10


def caches_node_ids(max_depth: int) -> bool:
    """Whether a tree of ``max_depth`` levels should cache node ids.

    The cache saves re-walking deep trees from the root at every level but
    costs an extra persisted and checkpointed data set per tree, which only
    pays off for deep trees.  GBT cuts the lineage of its running errors on
    its own every ``checkpointInterval`` trees when a checkpoint folder is set.
    """
    return max_depth >= NODE_CACHE_DEPTH


def boosted_trees(params: BoostParams | None = None, max_bins: int = 32, seed: int = SEED) -> GBTClassifier:
    """A weighted GBT classifier; parameters outside ``params`` keep Spark's defaults."""
    clf = GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, maxBins=max_bins, seed=seed)
    if params is not None:
        clf = clf.setParams(
            maxIter=params.n_estimators,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.subsample,
            cacheNodeIds=caches_node_ids(params.max_depth),
        )
    return clf


def make_pipeline(classifier: GBTClassifier, cols: list[str] = FEATURE_COLUMNS) -> Pipeline:
    """Assembly and classifier as one unit, so the stored model takes plain feature columns."""
    return Pipeline(stages=[assembler(cols), classifier])


def fit_weighted(rows: DataFrame, params: BoostParams, max_bins: int = 32) -> PipelineModel:
    """Fit the pipeline on rows prepared by ``training_rows``."""
    return make_pipeline(boosted_trees(params, max_bins)).fit(rows)


def first_trees(model: PipelineModel, n: int) -> GBTClassificationModel:
    """The classifier as it stood after its first ``n`` trees: the same as a separate fit of ``n`` trees."""
    gbt = model.stages[-1]
    gateway = SparkContext._active_spark_context._gateway
    jvm, own = gateway.jvm.org.apache.spark.ml, gbt._java_obj
    trees, weights = gateway.new_array(jvm.regression.DecisionTreeRegressionModel, n), gateway.new_array(gateway.jvm.double, n)
    all_trees, all_weights = own.trees(), own.treeWeights()
    for i in range(n):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    return GBTClassificationModel(jvm.classification.GBTClassificationModel(own.uid(), trees, weights, own.numFeatures(), own.numClasses()))


def staged_margins(model: PipelineModel, rows: DataFrame, stages: list[int]) -> DataFrame:
    """``rows`` scored after each number of trees in ``stages``, one row per row and stage.

    Adds ``n_estimators`` and ``margin``; the rows are read once for all stages.
    """
    scored = model.stages[0].transform(rows)
    for n in stages:
        stage = first_trees(model, n).setRawPredictionCol(f"_after_{n}").setPredictionCol("").setProbabilityCol("")
        scored = stage.transform(scored)
    pairs = [F.struct(F.lit(n).alias("n_estimators"), vector_to_array(f"_after_{n}")[1].alias("margin")) for n in stages]
    return scored.select(*rows.columns, F.inline(F.array(*pairs)))


def margin() -> Column:
    """The raw score (margin) of a GBT prediction."""
    return vector_to_array(F.col("rawPrediction"))[1]


def churn_probability() -> Column:
    """The probability of churn of a prediction."""
    return vector_to_array(F.col("probability"))[1]
