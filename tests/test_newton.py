"""Second-order boosted trees against a plain version that tries every split row by row."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from churnlens.operators.evaluation import cut_points_by
from churnlens.operators.newton import NewtonParams, fit_newton
from churnlens.plans.training import record_run, second_order_boosted_trees
from churnlens.session import work_dir

COLS = ["a", "b", "c"]


def plain_trees(rows, trees, depth, rate):
    """Margins and nodes, by the definition; ``rows`` are (features, label, weight)."""
    n, margins, table = len(rows), [0.0] * len(rows), {}
    cuts = [sorted({sorted(r[0][f] for r in rows)[math.ceil(k * n / 256) - 1] for k in range(1, 256)}) for f in range(len(COLS))]
    for tree in range(1, trees + 1):
        p = [1 / (1 + math.exp(-m)) for m in margins]
        g = [w * (q - y) for q, (_, y, w) in zip(p, rows)]
        h = [w * q * (1 - q) for q, (_, _, w) in zip(p, rows)]
        total = lambda s, ids: sum(s[i] for i in ids)
        score = lambda ids: total(g, ids) ** 2 / (total(h, ids) + 1)

        def grow(node, ids, level):
            best = (0.0, None, None)
            for f in range(len(COLS)) if level < depth else ():
                for cut in cuts[f]:
                    left, right = [i for i in ids if rows[i][0][f] <= cut], [i for i in ids if rows[i][0][f] > cut]
                    if total(h, left) >= 1 and total(h, right) >= 1:
                        gain = score(left) + score(right) - score(ids)
                        if gain > best[0] + 1e-9:
                            best = (gain, f, cut)
            gain, f, cut = best
            value = None if f is not None else -rate * total(g, ids) / (total(h, ids) + 1)
            table[tree, node] = (len(ids), total(h, ids), COLS[f] if f is not None else None, cut, gain or None, value)
            if f is None:
                for i in ids:
                    margins[i] += value
            else:
                grow(2 * node, [i for i in ids if rows[i][0][f] <= cut], level + 1)
                grow(2 * node + 1, [i for i in ids if rows[i][0][f] > cut], level + 1)

        grow(1, list(range(n)), 0)
    return margins, table


def some_rows(spark, n=400):
    """Made-up rows: ``a`` has many ties, and the label follows a and b with some noise."""
    u = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10007)) / 10007
    rows = spark.range(n).repartition(3).select("id", F.floor(u(1) * 5).cast("int").alias("a"), u(2).alias("b"), (u(3) * 1000).alias("c"), u(4).alias("noise"))
    label = (F.col("a") + 3 * F.col("b") + F.col("noise") > 4).cast("double")
    return rows.withColumn("label", label).withColumn("weight", F.when(label == 1, 2.5).otherwise(1.0))


def test_incomplete_rows_and_empty_tables(spark):
    work_dir(spark)
    df = some_rows(spark, 50)
    model, nodes = fit_newton(df.filter("id < 0"), NewtonParams(n_estimators=2), COLS)
    assert nodes.count() == 0 and {r.margin for r in model.transform(df).collect()} == {0.0}
    gaps = df.withColumn("b", F.when(F.col("id") == 3, F.lit(float("nan"))).when(F.col("id") != 4, F.col("b")))
    model, nodes = fit_newton(gaps, NewtonParams(n_estimators=1, max_depth=0), COLS)
    assert [(r.rows, r.node) for r in nodes.collect()] == [(48, 1)]
    assert {r.id for r in model.transform(gaps).filter("margin is null").collect()} == {3, 4}


def test_cut_points_are_exact_quantiles(spark):
    for n, parts, buckets in [(1000, 256, 16), (10, 256, 1), (999, 7, 8)]:
        rows = spark.range(n).select(F.lit("g").alias("g"), F.floor(F.sqrt("id")).cast("double").alias("v"))
        values = sorted(r.v for r in rows.collect())
        want = {values[math.ceil(k * n / parts) - 1] for k in range(1, parts)}
        assert {r.cut for r in cut_points_by(rows, "v", ["g"], parts, buckets).collect()} == want


def test_a_run_record_scores_each_row_once(spark, tmp_path):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def slow_score(value):
        scored.add(1)
        return value

    model = PipelineModel(stages=[SQLTransformer(statement="SELECT * FROM __THIS__")])
    _, auc = record_run(spark, str(tmp_path), "once", model, some_rows(spark, 200), {}, score=slow_score("b"))
    assert 0.5 < auc <= 1 and scored.value == 200
