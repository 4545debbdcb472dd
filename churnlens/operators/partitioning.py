"""Spreading CPU-heavy per-row work over the cluster's task slots.

A small input stored as a single Parquet row group is read by one task, so
per-row work on it (JSON validation, model scoring) would run on one core.
``spread`` redistributes such an input round-robin over the default
parallelism.  It only acts on inputs read as very few partitions: each scan
partition holds at most ``spark.sql.files.maxPartitionBytes`` (128 MB by
default), so the shuffle it adds is bounded by ``max_input_partitions`` times
that size.  Larger inputs keep their own splits and cost no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_INPUT_PARTITIONS = 16


def spread(df: DataFrame, max_input_partitions: int = MAX_INPUT_PARTITIONS) -> DataFrame:
    """``df`` spread over the default parallelism when it has fewer than
    ``min(parallelism, max_input_partitions)`` partitions; otherwise ``df`` itself.

    A streaming input is returned as it is.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, max_input_partitions):
        return df
    return df.repartition(target)
