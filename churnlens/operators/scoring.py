"""Scoring rows with a stored pipeline without dropping the ones it cannot score.

The pipeline's assembler skips rows with a NULL or NaN feature.  To keep one
output row per input row in a single pass, unscorable rows get a status,
their gaps are filled with a placeholder before ``transform``, and their
outputs are masked to NULL afterwards; no join back to the input is needed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import FEATURE_COLUMNS
from churnlens.operators.boosting import churn_probability, complete


def _filled(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v), v).otherwise(F.lit(0.0)).alias(c)


def feature_status(cols: list[str] = FEATURE_COLUMNS) -> Column:
    """'ok' when none of ``cols`` is NULL or NaN, else 'incomplete'."""
    return F.when(complete(cols), F.lit("ok")).otherwise(F.lit("incomplete"))


def for_filled_rows(model: PipelineModel) -> PipelineModel:
    """The same pipeline with its assembler told to keep every row.

    Rows reach it with their gaps already filled, so nothing would be
    skipped; keeping the assembler's skip rule would only add a NOT NULL
    filter that the optimizer pushes below the projections that fill the
    gaps, where it re-evaluates their whole expressions per row.
    """
    stages = list(model.stages)
    if stages and isinstance(stages[0], VectorAssembler):
        stages[0] = stages[0].copy({stages[0].handleInvalid: "keep"})
    return PipelineModel(stages)


def score_with_status(
    model: PipelineModel, df: DataFrame, status: str = "status", cols: list[str] = FEATURE_COLUMNS
) -> DataFrame:
    """``df`` plus ``churn_probability`` and ``churn_prediction``, NULL unless ``status`` is 'ok'.

    The feature columns are replaced by their filled values; callers select
    the columns they report.
    """
    others = [c for c in df.columns if c not in cols]
    ready = df.select(*others, *[_filled(c) for c in cols])
    scored = for_filled_rows(model).transform(ready)
    ok = F.col(status) == "ok"
    return scored.select(
        *others,
        F.when(ok, churn_probability()).alias("churn_probability"),
        F.when(ok, F.col("prediction").cast("int")).alias("churn_prediction"),
    )


def score_features(model: PipelineModel, df: DataFrame, cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Score feature rows: status from completeness, outputs only for complete rows."""
    return score_with_status(model, df.withColumn("status", feature_status(cols)), "status", cols)


def reply_text(prediction: str = "churn_prediction") -> Column:
    """The scoring service's JSON reply, NULL when there is no prediction."""
    p = F.col(prediction)
    return F.when(p.isNotNull(), F.format_string('{"churn_prediction": %d}', p))
