"""All pairs of vectors above a cosine, by dual traversal of cover trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import component_ids
from churnlens.llm.storage import stored

#: Pairs of vectors whose products are taken at once.
_PAIRS = 1 << 17


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point a centre within the radius; no two centres are that close."""
    near = 1 - radius**2 / 2
    owner, centres = np.empty(len(points), np.int64), np.empty(0, np.int64)
    for at in range(0, len(points), 512):
        chunk = points[at : at + 512]
        free = np.ones(len(chunk), bool)
        if len(centres):
            cosines = chunk @ points[centres].T
            best = cosines.argmax(1)
            free = cosines[np.arange(len(chunk)), best] < near
            owner[at : at + 512] = centres[best]
        left = np.flatnonzero(free)
        close = chunk[left] @ chunk[left].T >= near
        np.fill_diagonal(close, True)
        free, new = np.ones(len(left), bool), []
        for i in range(len(left)):
            if free[i]:
                mine = close[i] & free
                owner[at + left[mine]] = at + left[i]
                free &= ~mine
                new.append(at + left[i])
        centres = np.concatenate([centres, np.array(new, np.int64)])
    return owner


def radii(min_cosine: float) -> list[float]:
    """Radii of the levels from the lowest up, each twice the one below.

    Points within the lowest of one centre are all closer than the threshold.
    Levels of radius 1 and more could not tell unit vectors apart.
    """
    found = [math.sqrt(2 - 2 * min_cosine) / 2 * (1 - 1e-6)]
    while found[-1] * 2 < 1:
        found.append(found[-1] * 2)
    return found


class CoverTree:
    """Unit vectors in the order of nested nodes, the centre of each node first.

    ``starts[level]`` holds where the nodes of a level begin, with the number
    of vectors at the end, and ``reach[level]`` the distance from each node's
    centre to its farthest vector.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, owners: np.ndarray):
        keys, below = [], ids
        for own in owners.T:  # from the lowest level up
            keys += [below, below != own]
            below = own
        order = np.lexsort([*keys, below])
        self.ids, self.vectors, owners = ids[order], vectors[order], owners[order]
        self.starts, self.reach = [], []
        for own in owners.T:
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            centre = np.repeat(starts, np.diff(np.append(starts, len(ids))))
            away = np.sqrt(((self.vectors - self.vectors[centre]) ** 2).sum(1))
            self.starts.append(np.append(starts, len(ids)))
            self.reach.append(np.maximum.reduceat(away, starts))

    @staticmethod
    def owners(ids: np.ndarray, vectors: np.ndarray, levels: list[float]) -> np.ndarray:
        """Ids of each vector's centres at all levels; the centres of a level are among those below."""
        at, found = np.arange(len(ids)), []
        for radius in levels:
            centres, place = np.unique(at, return_inverse=True)
            at = centres[_net(vectors[centres], radius)][place]
            found.append(ids[at])
        return np.stack(found, 1)

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and number of the nodes (vectors below level 0) that lie in each node."""
        low, high = self.starts[level][nodes], self.starts[level][nodes + 1]
        if level:
            low, high = np.searchsorted(self.starts[level - 1], low), np.searchsorted(self.starts[level - 1], high)
        return low, high - low


def _products(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """All pairs of members of each pair of ranges, about ``_PAIRS`` at a time: which pair of ranges, and both members."""
    (low_a, n_a), (low_b, n_b) = first, second
    ends = np.cumsum(n_a * n_b)
    for at in range(0, int(ends[-1]) if len(ends) else 0, _PAIRS):
        flat = np.arange(at, min(at + _PAIRS, int(ends[-1])))
        pair = np.searchsorted(ends, flat, "right")
        inside = flat - (ends[pair] - n_a[pair] * n_b[pair])
        yield pair, low_a[pair] + inside // n_b[pair], low_b[pair] + inside % n_b[pair]


def linked(a: CoverTree, b: CoverTree, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each vector of ``a`` and of ``b`` with the other tree, and pairs of lowest nodes that a link joins.

    A pair of nodes is dropped if even their closest vectors must be too far
    apart, and counted whole if even their farthest must be close enough.
    """
    limit = math.sqrt(2 - 2 * min_cosine)
    top = len(a.starts) - 1
    links_a, links_b, joined = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64), []
    heads_b = b.vectors[b.starts[top][:-1]].astype(np.float32).T
    kept = []
    for at in range(0, len(a.reach[top]), 1024):
        heads = a.vectors[a.starts[top][:-1][at : at + 1024]].astype(np.float32)
        least = 1 - np.minimum(limit + a.reach[top][at : at + 1024].max() + b.reach[top], 2) ** 2 / 2
        near = np.nonzero(heads @ heads_b >= (least - 1e-4).astype(np.float32))
        kept.append((near[0] + at, near[1]))
    node_a, node_b = (np.concatenate(x) for x in zip(*kept))
    for level in range(top, -1, -1):
        parts = []
        for at in range(0, len(node_a), _PAIRS):
            p, q = node_a[at : at + _PAIRS], node_b[at : at + _PAIRS]
            apart = a.vectors[a.starts[level][p]] - b.vectors[b.starts[level][q]]
            away, slack = np.sqrt(np.einsum("ij,ij->i", apart, apart)), a.reach[level][p] + b.reach[level][q]
            near = away <= limit + slack + 1e-9
            whole = (away + slack <= limit - 1e-9) if level == 0 else np.zeros(len(p), bool)
            if whole.any():
                joined.append(np.stack([p[whole], q[whole]], 1))
            parts.append((p[near & ~whole], q[near & ~whole]))
        node_a, node_b = (np.concatenate(x) for x in zip(*parts)) if parts else (node_a, node_b)
        if level:
            grown = [(i, j) for _, i, j in _products(a.children(level, node_a), b.children(level, node_b))]
            node_a, node_b = (np.concatenate(x) for x in zip(*grown)) if grown else (node_a[:0], node_b[:0])
    if joined:  # nodes counted whole: every vector has a link with every vector of the other node
        pairs = np.concatenate(joined)
        for links, own, other, p, q in ((links_a, a, b, *pairs.T), (links_b, b, a, *pairs.T[::-1])):
            per_node = np.bincount(p, np.diff(other.starts[0])[q], len(own.reach[0])).astype(np.int64)
            links += np.repeat(per_node, np.diff(own.starts[0]))
    for pair, i, j in _products(a.children(0, node_a), b.children(0, node_b)):
        hit = np.einsum("ij,ij->i", a.vectors[i], b.vectors[j]) >= min_cosine
        links_a += np.bincount(i[hit], minlength=len(links_a))
        links_b += np.bincount(j[hit], minlength=len(links_b))
        found = np.unique(pair[hit])
        joined.append(np.stack([node_a[found], node_b[found]], 1))
    return links_a, links_b, np.concatenate(joined) if joined else np.empty((0, 2), np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    vectors = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, block_rows: int = 8192) -> DataFrame:
    """Number of links and component of every vector, where a link is a cosine of ``min_cosine`` or more.

    Vectors are dealt to blocks of about ``block_rows``, each with a cover
    tree, and every pair of blocks is compared in a task of its own.  A task
    returns counts and a few links that keep its components together, never
    all pairs.

    ``vectors`` has vec_id and embedding.  Null, empty and zero vectors, and
    those with null or non-finite components, link with nothing, and nor do
    vectors of different lengths.  Of rows that repeat an id the smallest
    embedding counts.  Returns vec_id, n_links, component_id and kept.
    """
    each = vectors.groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    usable = stored(each.filter(finite & (square > 0)).withColumn("length", F.size("embedding")))
    blocks = max(1, math.ceil(usable.count() / block_rows))
    levels = radii(min_cosine)

    def plant(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        owners = CoverTree.owners(ids, _matrix(table["embedding"]), levels)
        lists = pa.ListArray.from_arrays(np.arange(0, owners.size + 1, len(levels), np.int32), pa.array(owners.ravel()))
        return table.append_column("owners", lists)

    def compare(table: pa.Table) -> pa.Table:
        own, one, two = table["block"].to_numpy(), table["one"][0].as_py(), table["two"][0].as_py()
        trees = []
        for block in sorted({one, two} & set(own.tolist())):
            part = table.filter(pa.array(own == block))
            owners = part["owners"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
            trees.append(CoverTree(part["vec_id"].to_numpy(), _matrix(part["embedding"]), owners))
        if one != two and len(trees) < 2:
            return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        a, b = trees[0], trees[-1]
        links_a, links_b, joined = linked(a, b, min_cosine)
        heads = np.repeat(a.ids[a.starts[0][:-1]], np.diff(a.starts[0]))
        rows = [(a.ids, links_a - 1, heads)] if one == two else [(a.ids, links_a, a.ids), (b.ids, links_b, b.ids)]
        pairs = a.ids[a.starts[0][joined[:, 0]]], b.ids[b.starts[0][joined[:, 1]]]
        rows.append((pairs[0], np.zeros(len(joined), np.int64), pairs[1]))
        ids, links, other = (np.concatenate(x) for x in zip(*rows))
        used = (links > 0) | (ids != other)
        return pa.table({"vec_id": ids[used], "links": links[used], "other": other[used]})

    planted = stored(
        usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .groupBy("length", "block")
        .applyInArrow(plant, "vec_id long, embedding array<double>, length int, block int, owners array<long>")
    )
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    found = stored(
        planted.select("*", partner.alias("partner"))
        .select("vec_id", "embedding", "length", "block", "owners", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"))
        .groupBy("length", "one", "two")
        .applyInArrow(compare, "vec_id long, links long, other long")
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = component_ids(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id").distinct()
        .join(links, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )
