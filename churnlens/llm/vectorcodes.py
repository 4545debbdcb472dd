"""Short codes for vectors: each part of a vector is named by the nearest entry of a small codebook."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: Rows that share one tree, and about how many of them its leaves hold.
BLOCK_ROWS = 4096
LEAF_ROWS = 32
#: Components must stay below this, so that all distances fit into 64 bits.
LARGEST = 1 << 15

_BLOCK = "ids array<bigint>, labels array<bigint>, points binary, places binary"


def node_cuts(sizes: np.ndarray, level: int) -> np.ndarray:
    """Where the nodes of a level begin, for trees of ``sizes`` rows that stand one after another.

    Every level halves the nodes of the one above; node n has children 2n and 2n + 1.
    """
    starts = np.cumsum(sizes) - sizes
    cuts = starts[:, None] + (sizes[:, None] * np.arange(1 << level) >> level)
    return np.append(cuts.ravel(), sizes.sum())


def node_boxes(points: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest value of each node in each dimension; those of an empty node mean nothing."""
    padded = np.concatenate([points, points[:1]])
    return np.minimum.reduceat(padded, cuts[:-1]), np.maximum.reduceat(padded, cuts[:-1])


def tree_order(points: np.ndarray, sizes: np.ndarray, levels: int) -> np.ndarray:
    """The order of rows in which every node of the trees is one range, cut along its widest dimension."""
    order = np.arange(len(points))
    for level in range(levels):
        cuts = node_cuts(sizes, level)
        low, high = node_boxes(points[order], cuts)
        node = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        order = order[np.lexsort((points[order, (high - low).argmax(1)[node]], node))]
    return order


def _levels(rows: int, leaf: int) -> int:
    return int(max(0, -(-rows // leaf) - 1)).bit_length()


class Codebooks:
    """Entries of each part position, with a tree over them to compare whole groups of points at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # part, entry, position
        found = [np.unique(part, axis=0, return_index=True)[1] for part in entries]  # an equal, later entry never wins
        self.sizes = np.array([len(f) for f in found])
        flat = np.concatenate([part[f] for part, f in zip(entries, found)])
        self.levels = _levels(self.sizes.max(), 1)
        order = tree_order(flat, self.sizes, self.levels)
        self.points, self.names = flat[order], np.concatenate(found)[order]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entry of every point, and sums and counts of the points of each entry.

        ``points`` holds equally many rows for each part, in tree order.  Pairs
        of a node of points and a node of entries go down both trees together.
        A pair is dropped when its boxes are further apart than all points of
        the node are from some entry.  A node left with one entry is assigned as
        a whole, with the sum of its range; what is left in the leaves is
        measured point by point.  All arithmetic is in integers, and the lower
        entry wins a tie.
        """
        parts, width = len(self.entries), self.entries.shape[1]
        sizes = np.full(parts, len(points) // parts)
        last = _levels(sizes[0], LEAF_ROWS)
        sums_before = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
        chosen = np.zeros(len(points), np.int64)
        sums, counts = np.zeros((parts * width, points.shape[1]), np.int64), np.zeros(parts * width, np.int64)
        node = entry = np.arange(parts)
        for level in range(max(last, self.levels) + 1):
            cuts, entry_cuts = node_cuts(sizes, min(level, last)), node_cuts(self.sizes, min(level, self.levels))
            low, high = node_boxes(points, cuts)
            entry_low, entry_high = node_boxes(self.points, entry_cuts)
            full = (np.diff(cuts)[node] > 0) & (np.diff(entry_cuts)[entry] > 0)
            node, entry = node[full], entry[full]
            over, under = entry_low[entry] - high[node], low[node] - entry_high[entry]
            least = (np.maximum(0, np.maximum(over, under)) ** 2).sum(1)
            most = (np.maximum(high[node] - entry_low[entry], entry_high[entry] - low[node]) ** 2).sum(1)
            first = np.flatnonzero(np.diff(node, prepend=-1))
            pairs = np.diff(np.append(first, len(node)))
            close = least <= np.repeat(np.minimum.reduceat(most, first), pairs) if len(node) else full[:0]
            node, entry = node[close], entry[close]
            if level >= self.levels and len(node):
                alone = np.bincount(node)[node] == 1
                start, end, name = cuts[node[alone]], cuts[node[alone] + 1], self.names[entry_cuts[entry[alone]]]
                at = np.repeat(start - np.cumsum(end - start) + (end - start), end - start) + np.arange((end - start).sum())
                chosen[at] = np.repeat(name, end - start)
                slot = start // sizes[0] * width + name
                np.add.at(sums, slot, sums_before[end] - sums_before[start])
                np.add.at(counts, slot, end - start)
                node, entry = node[~alone], entry[~alone]
            if level < last:
                node, entry = np.repeat(node * 2, 2) + np.tile([0, 1], len(node)), np.repeat(entry, 2)
            if level < self.levels:
                node, entry = np.repeat(node, 2), np.repeat(entry * 2, 2) + np.tile([0, 1], len(entry))
            order = np.argsort(node, kind="stable")
            node, entry = node[order], entry[order]
        if len(node):
            rows = cuts[node + 1] - cuts[node]
            at = np.repeat(cuts[node] - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
            entry = np.repeat(entry_cuts[entry], rows)
            left, row = np.unique(at, return_inverse=True)
            distances = np.full((len(left), width), np.iinfo(np.int64).max)
            distances[row, self.names[entry]] = ((points[at] - self.points[entry]) ** 2).sum(1)
            chosen[left] = distances.argmin(1)
            slot = left // sizes[0] * width + chosen[left]
            np.add.at(sums, slot, points[left])
            np.add.at(counts, slot, 1)
        return chosen, sums, counts


def _blocks(parts: int, scale: int) -> Callable:
    """Whole numbers of up to ``BLOCK_ROWS`` vectors in tree order, a tree for each part position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                values = np.floor(rows["vector"].flatten().to_numpy() * scale).astype(np.int64).reshape(len(rows), -1)
                values = np.pad(values, ((0, 0), (0, -values.shape[1] % parts)))
                points = values.reshape(len(rows), parts, -1).swapaxes(0, 1).reshape(parts * len(rows), -1)
                order = tree_order(points, np.full(parts, len(rows)), _levels(len(rows), LEAF_ROWS))
                one = np.array([0, len(rows)], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(one, rows["vec_id"]), pa.ListArray.from_arrays(one, rows["label"]),
                        pa.array([points[order].astype(np.int32).tobytes()]), pa.array([order.astype(np.int32).tobytes()]),
                    ],
                    ["ids", "labels", "points", "places"],
                )

    return run


def _points(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(block, np.int32).reshape(-1, width).astype(np.int64)


def _totals(books: Codebooks) -> Callable:
    """Sums and counts of the points of each entry, added up over a whole task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((books.entries.shape[0] * books.entries.shape[1], books.entries.shape[2] + 1), np.int64)
        for batch in batches:
            for block in batch["points"].to_pylist():
                _, sums, counts = books.nearest(_points(block, books.entries.shape[2]))
                total += np.concatenate([sums, counts[:, None]], 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    return run


def _codes(books: Codebooks) -> Callable:
    """Code and squared distance of every vector of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.entries.shape
        for batch in batches:
            for i, (block, places) in enumerate(zip(batch["points"].to_pylist(), batch["places"].to_pylist())):
                points, places = _points(block, width), np.frombuffer(places, np.int32)
                chosen, _, _ = books.nearest(points)
                rows = len(points) // parts
                code, error = np.zeros(len(points), np.uint8), np.zeros(len(points), np.int64)
                code[places] = chosen
                error[places] = ((points - books.entries[np.arange(len(points)) // rows, chosen]) ** 2).sum(1)
                code = np.ascontiguousarray(code.reshape(parts, rows).T)
                codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), rows, [None, pa.py_buffer(code)])
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, batch["labels"][i].values, codes.cast(pa.binary()), pa.array(error.reshape(parts, rows).sum(0))],
                    ["vec_id", "label", "code", "error"],
                )

    return run


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest codebook entry of each of its ``parts`` equal, consecutive parts.

    ``vectors`` has vec_id, embedding and label.  Components become whole
    numbers ``floor(scale * x)``, so all results are exact and do not depend on
    how rows are dealt to tasks.  The codebooks start with the ``entries``
    smallest ids and are refined ``rounds`` times: every part goes to its
    nearest entry, and entries move to the mean of their parts, rounded down.
    Blocks of rows are ordered into trees once and stored; only sums and counts
    of the entries reach the driver, a number set by the arguments.

    Returns vec_id, label, code (one byte a part) and error (squared distance
    to the entries), and the codebooks as an array (part, entry, position).

    Left out are vectors that are null or empty, hold null or non-finite
    components or any of ``LARGEST`` or beyond, or differ in length from that of the
    smallest id.  A length that ``parts`` does not divide is filled up with
    zeros.  Repeated rows count and return as often as they stand there; with
    fewer rows than ``entries`` the codebooks are shorter.  Without a usable
    vector there are no rows and no entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte a part, so a codebook has 1 to 256 entries")
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.filter((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    length = usable.agg(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0]
    usable = usable.filter(F.size("vector") == F.lit(length))
    first = np.array([r.vector for r in usable.orderBy("vec_id", "vector").limit(entries).collect()])
    if not len(first):
        empty = usable.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    blocks = stored(usable.mapInArrow(_blocks(parts, scale), _BLOCK))
    start = np.pad(np.floor(first * scale).astype(np.int64), ((0, 0), (0, -length % parts)))
    books = np.ascontiguousarray(start.reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        totals = blocks.select("points").mapInArrow(_totals(Codebooks(books)), "slot long, total long")
        found = totals.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        np.put(total, found["slot"].to_numpy(), found["total"].to_numpy())
        counts = total[..., -1:]
        books = np.where(counts > 0, total[..., :-1] // np.maximum(counts, 1), books)
    return blocks.mapInArrow(_codes(Codebooks(books)), "vec_id long, label long, code binary, error long"), books
