"""Near-duplicate texts: a Jaccard join of word shingles along chosen paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.batches import whole_groups
from churnlens.llm.components import component_ids
from churnlens.llm.storage import stored
from churnlens.llm.textbytes import SPACE, mix, prefix_hashes, runs, span_hashes, text_slices

#: Coordinates of a sketch, and the odd factors that give each its own order of shingles.
COORDINATES = 32
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 32-bit hashes in order, and where each text's begin.

    A shingle is ``width`` words in a row; a text with fewer words is one shingle.
    """
    starts, ends, bounds = runs(~SPACE[data], offsets)
    words = np.append(span_hashes(prefix_hashes(data), starts, ends), np.zeros(width, np.uint64))
    n_words = np.diff(bounds)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(starts)) - bounds[doc]
    first = np.flatnonzero(place < np.maximum(n_words - width + 1, 1)[doc])
    hashes = np.zeros(len(first), np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0x9FB21C651E98DF25) + np.where(place[first] + k < n_words[doc[first]], words[first + k], np.uint64(0))
    found = np.unique(doc[first].astype(np.uint64) << np.uint64(32) | mix(hashes) >> np.uint64(32))
    return found.astype(np.uint32), np.searchsorted(found >> np.uint64(32), np.arange(len(offsets)))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.asarray(bounds, np.int32)), pa.array(values))


def _sketches(width: int):
    """Sketch and fingerprint of each text with words: equal shingle sets have equal ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                sets, bounds = shingle_sets(data, offsets, width)
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                spread, at = mix(sets.astype(np.uint64) + np.uint64(1)), bounds[full]
                sketch = np.stack([np.minimum.reduceat((spread * f) >> np.uint64(32), at) for f in _FACTORS], 1)
                prints = [np.add.reduceat(mix(spread + np.uint64(k)), at).view(np.int64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(full)), *map(pa.array, prints),
                        _lists(sketch.ravel().astype(np.uint32).view(np.int32), np.arange(len(full) + 1) * COORDINATES),
                    ],
                    ["doc_id", "print_a", "print_b", "sketch"],
                )

    return run


def chosen_paths(sketches: DataFrame, runs_: int, splits: int, small: int, max_depth: int) -> DataFrame:
    """Buckets of texts that share sampled coordinates of their sketches.

    Each run starts with all texts in one node.  A node samples ``splits``
    coordinates and deals its texts by their values there.  Nodes that remain
    larger than ``small`` are split again, up to ``max_depth`` times or until a
    split hardly makes them smaller.  Returns path (the bucket), rep and
    bucket_rows; buckets with the same texts are returned once.
    """
    level = sketches.select("rep", "sketch", F.explode(F.sequence(F.lit(1), F.lit(runs_))).alias("run"))
    level = level.select("rep", "sketch", F.xxhash64("run").alias("path"), F.lit(None).cast("long").alias("above"))
    leaves = []
    for depth in range(1, max_depth + 1):
        split = F.explode(F.sequence(F.lit(1), F.lit(splits))).alias("split")
        # Stratified: the splits of a node never sample the same coordinate.
        strata = COORDINATES // splits
        coordinate = (F.col("split") - 1) * strata + F.pmod(F.xxhash64("path", "split"), F.lit(strata)) + 1
        dealt = stored(
            level.select("rep", "path", "above", "sketch", split).select(
                "rep", F.col("above"),
                F.xxhash64("path", coordinate, F.element_at("sketch", coordinate.cast("int"))).alias("path"),
            )
        )
        # Two sums of independent 64-bit hashes tell buckets with different texts apart.
        members = [F.sum(F.xxhash64(*seed, "rep").cast("decimal(20,0)")).alias(f"members_{len(seed)}") for seed in ([], [F.lit(1)])]
        sizes = (
            dealt.groupBy("path")
            .agg(F.count("*").alias("bucket_rows"), *members, F.max("above").alias("above_rows"))
            .filter("bucket_rows > 1")
        )
        done = (F.col("bucket_rows") <= small) | (F.lit(depth) == max_depth) | F.coalesce(2 * F.col("bucket_rows") > F.col("above_rows"), F.lit(False))
        sizes = stored(sizes.withColumn("done", done))
        once = sizes.filter("done").groupBy("bucket_rows", "members_0", "members_1").agg(F.min("path").alias("path"))
        leaves.append(dealt.select("rep", "path").join(once.select("path", "bucket_rows"), "path"))
        large = sizes.filter("not done").select("path", "bucket_rows")
        if large.isEmpty():
            break
        level = dealt.select("rep", "path").join(large, "path").join(sketches, "rep").select("rep", "sketch", "path", F.col("bucket_rows").alias("above"))
    found = leaves[0]
    for more in leaves[1:]:
        found = found.unionByName(more)
    return stored(found)


def _shared(rows: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two of the sets share."""
    values, sizes = np.concatenate(rows), [len(r) for r in rows]
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(rows)), sizes), counts[column] > 1
    row, column = row[common], (np.cumsum(counts > 1) - 1)[column[common]]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    step = max(1, (1 << 22) // len(rows))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [at, at + step])
        marks = np.zeros((len(rows), step), np.float32)
        marks[row[low:high], column[low:high] - at] = 1
        shared += marks @ marks.T
    return shared


def _compare(min_jaccard: float):
    """Links within each bucket, or between two blocks of a large one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["path", "one", "two"]):
            path, one, two, block, rep, copies = (table[c].to_numpy() for c in ("path", "one", "two", "block", "rep", "copies"))
            tokens, paths = table["tokens"].combine_chunks(), table["paths"].combine_chunks()
            token_at, path_at = tokens.offsets.to_numpy(), paths.offsets.to_numpy()
            tokens, paths = tokens.values.to_numpy(), paths.values.to_numpy()
            found = []
            for low, high in zip(starts[:-1], starts[1:]):
                if high - low < 2:
                    continue
                sets = [tokens[token_at[i] : token_at[i + 1]] for i in range(low, high)]
                sizes = np.array([len(x) for x in sets], np.float32)
                both = _shared(sets)
                near = both >= min_jaccard * (sizes[:, None] + sizes - both) - 1e-3
                np.fill_diagonal(near, False)
                if one[low] != two[low]:
                    near &= block[low:high, None] != block[low:high]
                if not near.any():
                    continue
                # A pair that shares several buckets is counted in the first of them.
                earlier = [p[p < path[low]] for p in (paths[path_at[i] : path_at[i + 1]] for i in range(low, high))]
                counted = near & (_shared(earlier) == 0)
                root = np.arange(high - low)
                while True:
                    lower = np.minimum(root, np.where(near, root, high - low).min(1))
                    lower = lower[lower]
                    if (lower == root).all():
                        break
                    root = lower
                own = rep[low:high]
                found.append((own, counted @ copies[low:high], own[root]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["rep", "links", "root"])

    return run


def near_duplicates(
    docs: DataFrame, width: int = 5, min_jaccard: float = 0.8, runs: int = 3, splits: int = 2,
    small: int = 256, max_depth: int = 4, block_rows: int = 1024,
) -> DataFrame:
    """Links between texts whose sets of word shingles have a Jaccard similarity of ``min_jaccard`` or more.

    Texts with equal shingle sets are joined first and count as one from then
    on.  Chosen paths bring similar texts into common buckets, where whole sets
    are compared exactly.  With the defaults a pair at 0.8 is found with a
    chance above 0.999: a run finds it with 0.96 if its first bucket is small
    and above 0.93 otherwise.  Large buckets are compared in blocks, so no
    group has to fit into one task.

    Words are parted by white space and compared as they are.  Returns doc_id,
    class_id (smallest id reachable by links, itself included), n_links (other
    documents linked directly) and kept.  Null texts and texts without words
    link with nothing.  Rows that repeat an id count as one, whichever comes first.
    """
    texts = docs.select("doc_id", "text")
    sketches = texts.mapInArrow(_sketches(width), "doc_id long, print_a long, print_b long, sketch array<int>")
    members = stored(sketches.dropDuplicates(["doc_id"]))
    prints = ["print_a", "print_b"]
    classes = stored(
        members.groupBy(*prints).agg(
            F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")
        )
    )
    buckets = chosen_paths(classes.select("rep", "sketch"), runs, splits, small, max_depth)
    candidates = buckets.groupBy("rep").agg(F.collect_set("path").alias("paths")).join(classes.select("rep", "copies"), "rep")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                sets, bounds = shingle_sets(data, offsets, width)
                yield part.drop_columns(["text"]).append_column("tokens", _lists(sets.view(np.int32), bounds))

    sets = (
        texts.dropDuplicates(["doc_id"]).join(candidates.withColumnRenamed("rep", "doc_id"), "doc_id")
        .select(F.col("doc_id").alias("rep"), "paths", "copies", "text")
        .mapInArrow(with_sets, "rep long, paths array<long>, copies long, tokens array<int>")
    )
    blocks = F.ceil(F.col("bucket_rows") / block_rows)
    placed = buckets.withColumnRenamed("rep", "placed").select(
        "placed", "path", F.pmod(F.xxhash64("placed"), blocks).alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("partner")
    )
    keys = ["path", "one", "two"]
    found = stored(
        sets.join(placed, F.col("rep") == F.col("placed"))
        .select("path", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"), "block", "rep", "copies", "paths", "tokens")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_compare(min_jaccard), "rep long, links long, root long")
    )
    links = found.groupBy(F.col("rep").alias("linked")).agg(F.sum("links").alias("links"))
    groups = component_ids(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    totals = (
        classes.select(*(F.col(p).alias(f"of_{p}") for p in prints), "rep", "copies")
        .join(links, F.col("rep") == F.col("linked"), "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("of_print_a", "of_print_b", F.coalesce("component", "rep").alias("found_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("found_links"))
    )
    known = members.select("doc_id", *prints).join(totals, (F.col("print_a") == F.col("of_print_a")) & (F.col("print_b") == F.col("of_print_b")))
    known = known.select(F.col("doc_id").alias("known"), "found_id", "found_links")
    class_id = F.coalesce("found_id", "doc_id")
    return (
        docs.select("doc_id").distinct()
        .join(known, F.col("doc_id") == F.col("known"), "left")
        .select("doc_id", class_id.alias("class_id"), F.coalesce("found_links", F.lit(0)).alias("n_links"), (F.col("doc_id") == class_id).alias("kept"))
    )
