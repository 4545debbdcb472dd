"""A mix of sources at target weights, none repeated more often than allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", (F.pmod(place - 1, F.lit(cycle)) + 1).cast("double").alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Share the sum of ``source_size`` by ``weight``, with no source above its capacity.

    A source whose share exceeds ``max_epochs`` times its size is held there,
    and the excess goes to the others by weight, until no share is too large.
    Only two sums come to the driver in each turn.  Adds ``target``.
    """
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = None, -1
    while True:
        held = F.lit(False) if level is None else F.col("weight") * level >= capacity
        now, taken, weight = sources.agg(
            F.count_if(held), F.sum(F.when(held, capacity)), F.sum(F.when(~held, F.col("weight")))
        ).first()
        if now == full or not weight:
            break
        level, full = (total - (taken or 0.0)) / weight, now
    return sources.withColumn("target", F.least(capacity, F.col("weight") * F.lit(level or 0.0)))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 1, buckets: int = 4096
) -> DataFrame:
    """How often a mix takes each document, so that sources meet their target sizes.

    ``weights`` has a source and its weight in each row; weights of a repeated
    source add up, and a source without one is not taken.  If it is absent, the
    sources have ``cycled_weights``.

    The size of a document is its number of words.  A source is repeated whole
    as often as its target allows; the rest is filled with documents in a
    seeded order up to the one at which the target is reached.  The order is
    cut into ``buckets`` per source, and only the bucket in which the target
    falls is sorted, so that no source lands in one task.

    Returns doc_id, source, size, source_size, target, copies and taken
    (size times copies).  Null and empty texts have size 0.  Null is a source
    like any other.  Rows with an equal id and size are drawn in any order.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            draw.alias("draw"), F.pmod(draw, F.lit(buckets)).alias("bucket"),
        )
    )
    by_bucket = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sources = stored(by_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")))
    weights = cycled_weights(sources.select("source")) if weights is None else weights
    given = weights.groupBy(F.col("source").alias("weighted")).agg(F.sum("weight").cast("double").alias("weight"))
    weighted = sources.join(given, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted").fillna(0.0, ["weight"])
    targets = water_fill(stored(weighted), max_epochs)

    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        by_bucket.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
        .withColumnsRenamed({"source": "plan_source", "bucket": "plan_bucket"})
        .join(
            targets.withColumn("whole", F.floor(epochs)).withColumn(
                "extra", F.col("target") - F.col("whole") * F.col("source_size")
            ),
            F.col("plan_source").eqNullSafe(F.col("source")),
        )
        .drop("source", "weight")
    )
    planned = sized.join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("bucket") == F.col("plan_bucket"))
    )
    split = (F.col("bucket_start") < F.col("extra")) & (F.col("bucket_start") + F.col("bucket_size") > F.col("extra"))
    output = ["doc_id", "source", "size", "source_size", "target"]
    copies = lambda more: (F.col("whole") + more.cast("long")).alias("copies")
    clear = planned.filter(~split).select(*output, copies(F.col("bucket_start") < F.col("extra")))
    running = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bucket_start") + F.sum("size").over(running) - F.col("size") / 2
    partly = planned.filter(split).withColumn("middle", middle).select(*output, copies(F.col("middle") <= F.col("extra")))
    return clear.unionByName(partly).withColumn("taken", F.col("size") * F.col("copies"))
