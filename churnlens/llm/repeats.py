"""Byte strings that occur more than once in a corpus, from suffix arrays of the text around common anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.batches import whole_groups
from churnlens.llm.storage import stored
from churnlens.llm.textbytes import prefix_hashes, span_hashes, text_slices

#: Length in bytes of the anchors; every window is filed under one that it contains.
ANCHOR = 40
#: Text in one suffix array, which takes about 150 times its size while it is built.
ARRAY_BYTES = 1 << 19
#: Never part of UTF-8, so it ends a fragment.
_END = 0xFF
_LOW = np.uint64(0xFFFFFFFF)
_FRAGMENT = "doc_id long, start int, windows int, anchor long, print long"
_PIECE = "doc_id long, start int, windows int, anchor long, single boolean, content binary"
_SPAN = "repeat long, doc_id long, start int, length int"


def _fragments(window: int):
    """Cut texts where the anchor of their windows changes.

    The anchor of a window is its substring of ``ANCHOR`` bytes with the lowest
    hash.  Equal windows have equal anchors, wherever they stand.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                long_ = np.diff(offsets) >= window
                if not long_.any():
                    continue
                prefixes, at = prefix_hashes(data), np.arange(len(data) - ANCHOR + 1)
                hashes = span_hashes(prefixes, at, at + ANCHOR)
                lowest, width, span = (hashes & ~_LOW) | at.astype(np.uint64), window - ANCHOR + 1, 1
                while 2 * span <= width:
                    lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
                if span < width:
                    lowest = np.minimum(lowest[: span - width], lowest[width - span :])
                anchor = (lowest & _LOW).astype(np.int64)
                change = np.zeros(len(anchor) + 1, np.int8)
                change[offsets[:-1][long_]] += 1
                change[offsets[1:][long_] - window + 1] -= 1
                inside = np.cumsum(change[:-1]) > 0
                first, last = inside.copy(), inside.copy()
                first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
                last[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
                first, last = np.flatnonzero(first), np.flatnonzero(last)
                doc = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(doc)), pa.array((first - offsets[doc]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)), pa.array(hashes[anchor[first]].view(np.int64)),
                        pa.array(span_hashes(prefixes, first, last + window).view(np.int64)),
                    ],
                    ["doc_id", "start", "windows", "anchor", "print"],
                )

    return run


def suffix_array(data: np.ndarray, suffixes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order of their first ``longest`` bytes or more, and how many bytes each shares with the next."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k : k + len(data)]
    ranks, length = [(8, np.unique(words, return_inverse=True)[1])], 8
    while length < longest:
        rank = ranks[-1][1]
        later = np.concatenate([rank[length:] + 1, np.zeros(min(length, len(rank)), rank.dtype)])
        length *= 2
        ranks.append((length, np.unique(rank << 32 | later, return_inverse=True)[1]))
    order = suffixes[np.argsort(ranks[-1][1][suffixes], kind="stable")]
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
    room = len(data) - 1
    for length, rank in reversed(ranks):
        same = (rank[np.minimum(a + shared, room)] == rank[np.minimum(b + shared, room)]) & (np.maximum(a, b) + shared <= room)
        shared[same] += length
    for _ in range(7):
        i, j = a + shared, b + shared
        shared += (np.maximum(i, j) <= room) & (data[np.minimum(i, room)] == data[np.minimum(j, room)]) & (shared < longest)
    return order, shared


def maximal_repeats(shared: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Groups of suffixes that share ``least`` bytes or more and cannot all be extended to the left.

    Scans the common prefixes of an ordered suffix array with a stack, as the
    nodes of its interval tree open and close.  ``before`` is the byte in front
    of each suffix, -1 at an edge.  Yields first, last (both included) and length.
    """
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))])
    stack: list[tuple[int, int]] = []  # (shared bytes, first suffix)
    deep = np.flatnonzero(shared >= least)
    previous = -2
    for i, length in zip(deep.tolist(), shared[deep].tolist()):
        if i != previous + 1:
            while stack:
                depth, first = stack.pop()
                if changes[previous + 1] > changes[first]:
                    yield first, previous + 1, depth
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            if changes[i] > changes[first]:
                yield first, i, depth
        if not stack or stack[-1][0] < length:
            stack.append((length, first))
        previous = i
    while stack:
        depth, first = stack.pop()
        if changes[previous + 1] > changes[first]:
            yield first, previous + 1, depth


def _few_bytes(table: pa.Table, starts: np.ndarray, window: int) -> Iterator[pa.Table]:
    """Whole groups of fragments, about ``ARRAY_BYTES`` at a time; a larger group comes alone."""
    before = np.concatenate([[0], np.cumsum(table["windows"].to_numpy() + window, dtype=np.int64)])[starts]
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(before, before[first] + ARRAY_BYTES, "right")) - 1)
        yield table.slice(starts[first], starts[last] - starts[first])
        first = last


def _repeats(window: int):
    """Maximal repeats among the fragments of each anchor; equal windows always share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (part for groups, starts in whole_groups(batches, ["anchor"]) for part in _few_bytes(groups, starts, window)):
            doc_id, start, windows = (table[c].to_numpy() for c in ("doc_id", "start", "windows"))
            sizes = windows + window  # with the end mark
            ends = np.cumsum(sizes, dtype=np.int64)
            data = np.frombuffer(b"".join(x + b"\xff" for x in table["content"].to_pylist()), np.uint8)
            owner = np.repeat(np.arange(len(table)), windows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(windows, dtype=np.int64) - windows, windows)
            order, shared = suffix_array(data, (ends - sizes)[owner] + place, int(sizes.max()))
            own = np.searchsorted(ends, order, "right")
            left = ends[own] - 1 - order
            shared = np.minimum(shared, np.minimum(left[:-1], left[1:]))
            offset = order - (ends - sizes)[own]
            before = np.where(offset > 0, data[order - 1].astype(np.int64), -1)
            groups = np.array(list(maximal_repeats(shared, before, window)), np.int64).reshape(-1, 3)
            if not len(groups):
                continue
            # Each place once, under the longest repeat that starts there: inner groups overwrite outer ones.
            inner = np.full(len(order), -1)
            for group in range(len(groups) - 1, -1, -1):
                inner[groups[group, 0] : groups[group, 1] + 1] = group
            member = np.flatnonzero(inner >= 0)
            first, _, length = groups[inner[member]].T
            name = span_hashes(prefix_hashes(data), order[first], order[first] + length).view(np.int64)
            at = own[member]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name), pa.array(doc_id[at]), pa.array((start[at] + offset[member]).astype(np.int32)), pa.array(length.astype(np.int32))],
                ["repeat", "doc_id", "start", "length"],
            )

    return run


def _cut(window: int):
    """Contents of listed fragments; where an anchor is too common, the single windows under two hashes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                pieces = part["pieces"].flatten()
                doc = np.repeat(np.arange(len(part)), part["pieces"].value_lengths().to_numpy(zero_copy_only=False))
                start, windows, anchor = (pieces.field(c).to_numpy() for c in ("start", "windows", "anchor"))
                single = pieces.field("single").to_numpy(zero_copy_only=False)
                raw, low = data.tobytes(), offsets[doc] + start
                content = [raw[a : a + n + window - 1] for a, n in zip(low[~single].tolist(), windows[~single].tolist())]
                whole = [doc[~single], start[~single], windows[~single], anchor[~single], np.zeros(len(content), bool), content]
                n = windows[single]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(low[single], n) + step
                prefixes = prefix_hashes(data)
                halves = [span_hashes(prefixes, at + a, at + b) for a, b in ((0, window), (0, window // 2))]
                hashes = halves[1].tobytes()
                alone = [
                    np.repeat(doc[single], n), np.repeat(start[single], n) + step, np.ones(len(at), np.int64),
                    halves[0].view(np.int64), np.ones(len(at), bool), [hashes[i : i + 8] for i in range(0, len(hashes), 8)],
                ]
                for owner, begin, count, key, mark, text in (whole, alone):
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["doc_id"].take(pa.array(owner)), pa.array(begin.astype(np.int32)), pa.array(count.astype(np.int32)),
                            pa.array(key), pa.array(mark), pa.array(text, pa.binary()),
                        ],
                        ["doc_id", "start", "windows", "anchor", "single", "content"],
                    )

    return run


def repeated_spans(docs: DataFrame, window: int = 200, common: int = 2000) -> DataFrame:
    """All strings of ``window`` bytes or more that start at two places or more, with all their places.

    Texts are cut into short fragments, filed under an anchor that they
    contain.  Fragments with equal contents are repeats as a whole and go on as
    one.  The different fragments of an anchor meet in a suffix array, whose
    interval tree gives the maximal repeats.  An anchor with more than
    ``common`` of them has its windows counted one by one instead, so that no
    anchor has to fit into one task.

    Returns repeat (names the string), doc_id, start and length in bytes.  A
    place is listed under the longest repeat that starts there; repeats that
    are its prefixes start there too.  The spans of a long repeat overlap, and
    together they cover exactly the bytes that lie in repeated strings.  Null
    texts count as empty.
    """
    texts = docs.select("doc_id", "text")
    fragments = stored(texts.mapInArrow(_fragments(window), _FRAGMENT))
    # Stored first, so that the join below can split an anchor that is very common.
    met = stored(fragments.groupBy(F.col("anchor").alias("met")).count().filter("count > 1").select("met"))
    fragments = stored(fragments.join(met, F.col("anchor") == F.col("met")).drop("met"))
    contents = stored(
        fragments.groupBy("anchor", "print").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("at"))
    )
    copied = contents.filter("copies > 1").select("anchor", "print")
    length = (F.col("windows") + window - 1).alias("length")
    whole = fragments.join(copied, ["anchor", "print"]).select(F.col("print").alias("repeat"), "doc_id", "start", length)

    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    piece = F.struct("at.start", "at.windows", "anchor", (F.col("kinds") > common).alias("single"))
    wanted = contents.join(kinds, "anchor").groupBy(F.col("at.doc_id").alias("wanted")).agg(F.collect_list(piece).alias("pieces"))
    pieces = stored(
        texts.dropDuplicates(["doc_id"]).join(wanted, F.col("doc_id") == F.col("wanted")).select("doc_id", "text", "pieces").mapInArrow(_cut(window), _PIECE)
    )
    partly = pieces.filter("not single").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats(window), _SPAN)
    single = pieces.filter("single").select("anchor", "content", "doc_id", "start")
    again = single.groupBy("anchor", "content").count().filter("count > 1").drop("count")
    single = single.join(again, ["anchor", "content"]).select(F.col("anchor").alias("repeat"), "doc_id", "start", F.lit(window).alias("length"))
    return whole.unionByName(partly).unionByName(single)


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Texts without the bytes that lie in a string of ``window`` bytes found elsewhere too.

    Strings are judged on the texts as given, so every copy goes, the first
    one included.  Returns doc_id, n_bytes, kept (the bytes left, joined) and
    spans (start and length of each removed run, in order).  A null text has no
    bytes.  Rows that repeat an id are copies of each other.
    """

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                found = part["found"].flatten()
                doc = np.repeat(np.arange(len(part)), part["found"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                low = offsets[doc] + found.field("start").to_numpy(zero_copy_only=False)
                high = np.minimum(low + found.field("length").to_numpy(zero_copy_only=False), offsets[doc + 1])
                change = np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                starts = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
                ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
                of = np.searchsorted(offsets, starts, "right") - 1
                kept_at = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(kept_at), pa.py_buffer(data[~gone])])
                runs = pa.StructArray.from_arrays([pa.array(starts - offsets[of]), pa.array(ends - starts)], ["start", "length"])
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), runs)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(offsets)), kept.cast(pa.binary()), spans], ["doc_id", "n_bytes", "kept", "spans"]
                )

    spans = repeated_spans(docs, window)
    found = spans.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_set(F.struct("start", "length")).alias("found"))
    return (
        docs.select("doc_id", "text")
        .join(found, F.col("doc_id") == F.col("found_id"), "left")
        .select("doc_id", "text", F.coalesce("found", F.array().cast("array<struct<start:int,length:int>>")).alias("found"))
        .mapInArrow(removed, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,length:long>>")
    )
