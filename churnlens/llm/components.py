"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored


def component_ids(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, itself included.

    ``links`` has long columns a and b.  Each turn replaces every id by the
    smallest of itself and its neighbours and keeps the links that still join
    different ids; the replacements are then followed back.  No component has
    to fit into one task.  Returns node and component; ids without a link to
    another id are absent.
    """
    edge = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    links = stored(links.select(*edge).filter("a != b").distinct())
    turns = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("parent")))
        turns.append(parents)
        moved = (
            links.join(parents.toDF("a", "parent_a"), "a")
            .join(parents.toDF("b", "parent_b"), "b")
            .select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
        )
        links = stored(moved.select(*edge).filter("a != b").distinct())
    if not turns:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = turns.pop().withColumnRenamed("parent", "component")
    while turns:
        later = found.toDF("later", "component")
        found = (
            turns.pop()
            .join(later, F.col("parent") == F.col("later"), "left")
            .select("node", F.coalesce("component", "parent").alias("component"))
        )
    return found
