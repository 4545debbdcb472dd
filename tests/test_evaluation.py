"""Exact ROC AUC against a brute-force pairwise count, with ties and several groups."""

import random

import pytest

from churnlens.operators.evaluation import binned_roc_auc, confusion_counts, roc_auc_by


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 4, 1024])
def test_grouped_auc_matches_brute_force(spark, buckets):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(150):
            y = rng.random() < 0.3
            score = round(rng.gauss(0.8 if y else 0.0, 1.0), 1)  # rounding makes ties
            rows.append((g, score, int(y)))
    rows.append((3, 1.0, 1))  # a group with one class only
    rows += [(0, None, 1), (1, float("nan"), 0), (2, 0.5, None)]  # unusable rows
    df = spark.createDataFrame(rows, "g int, score double, y int")
    got = {r.g: r for r in roc_auc_by(df, "score", "y", ["g"], buckets=buckets).collect()}
    for g in range(3):
        usable = [(s, y) for gg, s, y in rows if gg == g and s is not None and s == s and y is not None]
        assert got[g].auc == pytest.approx(brute_auc(usable), abs=1e-12)
        assert got[g].positives == sum(y for _, y in usable)
    assert got[3].auc is None


def test_auc_without_groups_and_negation(spark):
    rows = [(float(i % 7), int(i % 3 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "score double, y int")
    auc = roc_auc_by(df, "score", "y").first().auc
    neg = roc_auc_by(df.selectExpr("-score AS score", "y"), "score", "y").first().auc
    assert auc == pytest.approx(brute_auc(rows), abs=1e-12)
    assert auc + neg == pytest.approx(1.0, abs=1e-12)


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(3)
    rows = [(rng.random() + (0.3 if i % 4 == 0 else 0.0), int(i % 4 == 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "score double, y int")
    exact = roc_auc_by(df, "score", "y").first().auc
    assert binned_roc_auc(df, "score", "y", 0) == pytest.approx(exact, abs=1e-12)
    assert binned_roc_auc(df, "score", "y", 1000) == pytest.approx(exact, rel=0.004)


def test_confusion_counts_has_all_four_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label int, prediction int")
    got = {(r.label, r.prediction): r.rows for r in confusion_counts(df).collect()}
    assert got == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}
