"""Shards of nearly equal bytes from sampled splitters."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: A group of equal texts is placed on its own if it fills more than this share of a shard.
LARGE = 0.01


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, by binary search."""
    steps = max(1, len(splitters).bit_length())
    padded = splitters + [2**63 - 1] * (2**steps - len(splitters))
    bounds = F.lit(padded)
    return F.aggregate(
        F.array(*(F.lit(2**i) for i in reversed(range(steps)))),
        F.lit(0),
        lambda low, step: F.when(F.get(bounds, low + step - 1) <= key, low + step).otherwise(low),
    )


def _splitters(keyed: DataFrame, total: int, ranges: int, sample_rows: int) -> list[int]:
    """Quantiles of a sample of text keys drawn by size, and of all keys of the ranges that come out overfull."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    drawn = keyed.filter(chance * total < F.col("size") * sample_rows)
    at = [i / ranges for i in range(1, ranges)]
    splitters = sorted(set(drawn.agg(F.percentile_approx("text", at, 10 * ranges)).first()[0] or []))
    limit = 3 * total / ranges
    while True:
        ranged = keyed.withColumn("part", _range_of(F.col("text"), splitters))
        sizes = ranged.groupBy("part").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > limit)
        cuts = ranged.join(F.broadcast(sizes), "part").groupBy("part").agg(F.percentile_approx("text", [0.25, 0.5, 0.75]).alias("cuts"))
        more = {c for r in cuts.collect() for c in r.cuts} - set(splitters)  # fewer than a third of the ranges are overfull
        if not more:
            return splitters
        splitters = sorted({*splitters, *more})


def _pack(groups: list[tuple[int, list[int]]], shards: int, total: int) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Deal large groups to shards, the largest first and each to the emptiest shard.

    A group comes as its key and the bytes of its blocks.  It is cut between
    blocks only if it is larger than a shard.  Returns the shard of each block,
    and the bytes of all shards.
    """
    items = []
    for key, blocks in groups:
        whole = sum(blocks) * shards <= total
        items += [(sum(blocks), key, range(len(blocks)))] if whole else [(size, key, [i]) for i, size in enumerate(blocks)]
    loads, place = [(0, shard) for shard in range(shards)], {}
    for size, key, blocks in sorted(items, key=lambda x: (-x[0], x[1], x[2][0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        place |= {(key, i): shard for i in blocks}
    return place, [load for load, _ in sorted(loads, key=lambda x: x[1])]


def _fill(loads: list[int], rest: int) -> list[int]:
    """Where the shards end among ``rest`` more bytes that bring the emptier ones to one level."""
    order, level = sorted(loads), 0.0
    for n in range(1, len(order) + 1):
        level = (sum(order[:n]) + rest) / n
        if n == len(order) or level <= order[n]:
            break
    ends, end = [], 0.0
    for load in loads:
        end += max(0.0, level - load)
        ends.append(int(end))
    return ends[:-1]


def shard_by_size(
    docs: DataFrame, shards: int = 40, row_bytes: int = 16, ranges_per_shard: int = 25, sample_rows: int = 200_000
) -> DataFrame:
    """Deal documents to shards whose byte sizes are nearly equal, and equal texts to one shard.

    Groups of equal texts that fill more than a hundredth of a shard are placed
    first, each in the emptiest shard; only a group larger than a shard is cut.
    All other rows are ordered by a hash of their text, cut into many ranges at
    sampled splitters, with overfull ranges cut again, and fill the shards up
    by the bytes that lie before them.

    Returns doc_id, size, text_crc32, shard and slot (gapless from 0 in a shard).
    A null text has ``row_bytes`` bytes and the checksum of an empty text, and
    belongs with empty ones.  An empty table gives no rows; repeated rows are
    placed one by one.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text).cast("long") + row_bytes).alias("size")
    keyed = stored(docs.select("doc_id", size, F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text")))
    total = keyed.agg(F.sum("size")).first()[0] or 1
    block_bytes = max(1, total // (shards * ranges_per_shard))

    # At most shards / LARGE groups are large, and they have at most as many more blocks as there are ranges.
    groups = keyed.groupBy("text").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") * shards > total * LARGE)
    groups = groups.select(F.col("text").alias("large"), F.ceil(F.col("bytes") / block_bytes).alias("blocks"))
    marked = stored(
        keyed.join(F.broadcast(groups), F.col("text") == F.col("large"), "left")
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks")).cast("int"))
        .drop("large", "blocks")
    )
    sizes: dict[int, list[int]] = {}
    for r in marked.filter("block is not null").groupBy("text", "block").agg(F.sum("size").alias("bytes")).collect():
        sizes.setdefault(r.text, []).extend([0] * (r.block + 1 - len(sizes[r.text])))
        sizes[r.text][r.block] = r.bytes
    place, loads = _pack(list(sizes.items()), shards, total)
    ends = _fill(loads, total - sum(loads))

    small = marked.filter("block is null").drop("block")
    splitters = _splitters(small, total, shards * ranges_per_shard, sample_rows)
    ranged = small.withColumn("part", _range_of(F.col("text"), splitters))
    # One row per range: what lies before it in all ranges together.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes"))
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"))
    texts = ranged.groupBy("part", "text").agg(F.sum("size").alias("bytes"))
    in_part = Window.partitionBy("part").orderBy("text").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.floor(F.col("bytes_before") + F.sum("bytes").over(in_part) - F.col("bytes") / 2)
    texts = texts.join(F.broadcast(parts), "part").select("part", "text", _range_of(middle, ends).alias("shard"))  # one row per range
    filled = ranged.join(texts, ["part", "text"])

    blocks = [(key, block, shard, len(splitters) + 1 + i) for i, ((key, block), shard) in enumerate(sorted(place.items()))]
    blocks = spark.createDataFrame(blocks, "text long, block int, shard int, part int")
    alone = marked.filter("block is not null").join(F.broadcast(blocks), ["text", "block"])
    output = ["doc_id", "size", "text_crc32", "text", "shard", "part"]
    placed = stored(filled.select(*output).unionByName(alone.select(*output)))

    # One row per range or block in each shard.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    cells = cells.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_slot"))
    row = F.row_number().over(Window.partitionBy("shard", "part").orderBy("text", "doc_id")) - 1
    return placed.withColumn("row", row).join(F.broadcast(cells), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row")).alias("slot")
    )
