"""Attaching per-subscriber tables to a base table.

Every attached side is keyed by subscriber and grows with the subscriber
count, so no side is broadcast by hint.  Adaptive execution may still switch
a join to a broadcast at run time when the measured size of a side is below
``spark.sql.autoBroadcastJoinThreshold``, which is a checked bound.  Totals
come out of their aggregation already hash-partitioned on the key, so the
sort-merge joins on the same key reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(base: DataFrame, other: DataFrame, key: str = "msno") -> DataFrame:
    """Left outer equi-join on ``key``, keeping the key once.

    Every base row survives; rows of ``other`` without a base row are dropped;
    a key repeated in ``other`` repeats the base row once per match.
    """
    return base.join(other, on=key, how="left")


def attach_collapsed(base: DataFrame, other: DataFrame, key: str = "msno") -> DataFrame:
    """``attach`` for a side that may hold many identical copies of a row.

    Identical rows of ``other`` are collapsed, with their number of copies,
    in a map-side combinable aggregate before any shuffle; the collapsed rows
    are joined and each joined row is then repeated once per copy inside the
    joining task.  The result equals ``attach(base, other, key)``, but a key
    whose copies make up a large share of ``other`` never shuffles them.
    """
    collapsed = other.groupBy(*other.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.coalesce(F.col("_copies"), F.lit(1)).cast("int")
    joined = base.join(collapsed, on=key, how="left")
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies))).drop("_copy", "_copies")
