"""ROC AUC and confusion counts as distributed plans.

``roc_auc_by`` computes the exact area under the ROC curve, ties counting
half, for any number of groups at once (features, folds, grid points,
boosting rounds) in one plan:

1. rows are reduced to one row per (group, distinct score) with its positive
   and negative counts, a map-side combinable aggregate;
2. distinct scores are cut into about ``buckets`` ranges at approximate
   quantiles, so every (group, range) holds a bounded share of the scores;
3. negatives below each range come from a small per-range table (at most
   groups x (buckets + 1) rows, which bounds the broadcast), and negatives
   below each score inside its range from a window over that range only.

No step collects a group into one task, and the result is exact whatever
the quantile estimates are; they only balance the ranges.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def _range_cuts(scores: DataFrame, col: str, buckets: int) -> list[float]:
    """Strictly increasing cut points for Bucketizer, from approximate quantiles."""
    probs = [i / buckets for i in range(1, buckets)]
    qs = scores.approxQuantile(col, probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    inner = sorted({q for q in qs if q == q and q not in (float("inf"), float("-inf"))})
    return [float("-inf"), *inner, float("inf")]


def _in_ranges(values: DataFrame, col: str, buckets: int) -> DataFrame:
    """``values`` with the number ``_b`` of the range that ``col`` falls into."""
    cuts = _range_cuts(values, col, buckets)
    if len(cuts) == 2:
        return values.withColumn("_b", F.lit(0))
    ranged = Bucketizer(splits=cuts, inputCol=col, outputCol="_b", handleInvalid="keep").transform(values)
    return ranged.withColumn("_b", F.col("_b").cast("int"))


def roc_auc_by(
    df: DataFrame,
    score: str,
    label: str,
    groups: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label`` per group.

    Returns ``groups``, ``auc``, ``positives`` and ``negatives``.  Rows with
    a NULL label, or a NULL or NaN score, are left out; ``auc`` is NULL when
    a group has no positives or no negatives.
    """
    groups = list(groups or [])
    s = F.col(score).cast("double")
    usable = df.filter(F.col(label).isNotNull() & s.isNotNull() & ~F.isnan(s))
    per_score = usable.groupBy(*groups, s.alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")
    )
    ranged = _in_ranges(per_score, "_s", buckets)
    per_range = ranged.groupBy(*groups, "_b").agg(F.sum("_n").alias("_bn"))
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *groups, "_b", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off")
    )
    inside = Window.partitionBy(*groups, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    # ``offsets`` has at most groups x (buckets + 1) rows: a proven bound for broadcasting.
    placed = ranged.join(F.broadcast(offsets), [*groups, "_b"]).withColumn(
        "_below", F.col("_off") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    )
    totals = placed.groupBy(*groups).agg(
        F.sum("_p").alias("positives"),
        F.sum("_n").alias("negatives"),
        F.sum(F.col("_p") * (F.col("_below") + F.col("_n") / 2.0)).alias("_num"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return totals.select(*groups, auc.alias("auc"), "positives", "negatives")


def _ranked_values(df: DataFrame, value: str, groups: list[str], buckets: int) -> DataFrame:
    """Distinct values ``_v`` per group, with how many rows hold it (``_n``), do not exceed it (``_upto``) and are in the group (``_all``).

    As for the ROC AUC, rows become counts of distinct values in many ranges, so
    no group has to fit into one task.  NULL and NaN values are left out.
    """
    v = F.col(value).cast("double")
    counts = df.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*groups, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _in_ranges(counts, "_v", buckets)
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*groups, "_b").agg(F.sum("_n").alias("_bn")).select(
        *groups, "_b", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"), F.sum("_bn").over(Window.partitionBy(*groups)).alias("_all")
    )
    inside = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    # ``offsets`` has at most groups x (buckets + 1) rows: a proven bound for broadcasting.
    return ranged.join(F.broadcast(offsets), [*groups, "_b"]).withColumn("_upto", F.col("_off") + F.sum("_n").over(inside))


def quantiles_by(
    df: DataFrame, value: str, groups: list[str], percents: list[int], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact quantiles of ``value`` per group: the smallest value that at least so many percent of the rows do not exceed.

    Returns ``groups`` and a column ``p<percent>`` for each of ``percents``.  NULL and
    NaN values are left out.
    """
    ranked = _ranked_values(df, value, groups, buckets)
    return ranked.groupBy(*groups).agg(*[F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("_v"))).alias(f"p{p}") for p in percents])


def cut_points_by(df: DataFrame, value: str, groups: list[str], parts: int, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The distinct exact quantiles 1/parts, 2/parts, ... of ``value`` per group, as one row (``groups``, ``cut``) each.

    A value is the k-th quantile when k/parts of the rows lie above the share of
    smaller values and not above the share that it reaches, so no quantile is
    looked for on its own.
    """
    reached = lambda rows: F.floor(rows * parts / F.col("_all"))
    first_after = reached(F.col("_upto") - F.col("_n"))
    last = F.least(reached(F.col("_upto")), F.lit(parts - 1))
    return _ranked_values(df, value, groups, buckets).filter(last > first_after).select(*groups, F.col("_v").alias("cut"))


def ranks_from_highest(df: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(``value``, ``rank``) of each distinct value: 1 + the number of rows with a higher one, over any number of tasks."""
    return _ranked_values(df, value, [], buckets).select(F.col("_v").alias(value), (F.col("_all") - F.col("_upto") + 1).alias("rank"))


def roc_auc(df: DataFrame, score: str, label: str, exact: bool = True) -> float | None:
    """One ROC AUC as a number: exact by default, else from 1000 score bins."""
    if exact:
        return roc_auc_by(df, score, label).first()["auc"]
    return binned_roc_auc(df, score, label, 1000)


def binned_roc_auc(df: DataFrame, score: str, label: str, num_bins: int = 1000) -> float:
    """ROC AUC as Spark's evaluator computes it, from at most ``num_bins`` score bins.

    ``num_bins=0`` gives the exact value.  Returns a single number.
    """
    scored = df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC", numBins=num_bins
    )
    return float(ev.evaluate(scored))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) in {0, 1} x {0, 1}, zero counts included, from one aggregate."""
    y, p = F.col(label), F.col(prediction)
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    wide = df.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a, b in cells])
    stacked = ", ".join(f"{a}, {b}, c{a}{b}" for a, b in cells)
    return wide.selectExpr(f"stack(4, {stacked}) AS (label, prediction, rows)")
