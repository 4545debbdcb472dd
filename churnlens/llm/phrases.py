"""Phrases whose words stand together more often than chance, from truncated suffix trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.llm.textbytes import mix, prefix_hashes, runs, span_hashes, text_slices
from churnlens.llm.urls import BlockedBloom

_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Bytes that end a piece: . , ; : ! ? and line feed to carriage return.
_STOP = np.isin(_CODES, list(b".,;:!?\n\x0b\x0c\r"))
#: Neither a space nor a tab nor the end of a piece.
_WORD = ~_STOP & (_CODES != 32) & (_CODES != 9)
#: Counts that a task keeps before it hands them on.
TALLY_ROWS = 1 << 20
#: Most heavy words that tasks must know to cut their subtrees.
MAX_HEAVY = 100_000


class Words:
    """Lower-cased words of several texts, each followed by one space in ``data``."""

    def __init__(self, part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        inside = _WORD[data]
        starts, ends, bounds = runs(inside, offsets)
        self.count = len(starts)
        self.doc = np.repeat(np.arange(len(part)), np.diff(bounds))
        lengths = ends - starts
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.data = np.full(self.starts[-1], 32, np.uint8)
        self.data[np.arange(lengths.sum()) + np.repeat(np.arange(self.count), lengths)] = _LOWER[data[inside]]
        piece = np.cumsum(_STOP[data])[starts] if self.count else starts
        #: Whether the next word stands in the same piece of the same text.
        self.joined = np.zeros(self.count, bool)
        self.joined[:-1] = (self.doc[1:] == self.doc[:-1]) & (piece[1:] == piece[:-1])
        self.prefixes = prefix_hashes(self.data)
        self.group = part["group_key"].to_numpy()[self.doc].view(np.uint64)

    def keys(self, first: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """64-bit names of phrases, different for different languages."""
        return mix(span_hashes(self.prefixes, self.starts[first], self.starts[first + length]) ^ self.group[first])


def _tally(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Sums by key over many slices of text, handed on whenever they grow long."""
    keys, counts, waiting = [], [], 0

    def total() -> pa.RecordBatch:
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.bincount(at, np.concatenate(counts)).astype(np.int64))], ["key", "n"])

    for more in found:
        key, count = np.unique(more, return_counts=True)
        keys, counts, waiting = [*keys, key], [*counts, count], waiting + len(key)
        if waiting > 4 * TALLY_ROWS:
            merged = total()
            if len(merged) > TALLY_ROWS:
                yield merged
                keys, counts, waiting = [], [], 0
            else:
                keys, counts = [merged["key"].to_numpy().view(np.uint64)], [merged["n"].to_numpy()]
                waiting = len(merged)
    if keys:
        yield total()


def _all_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for part, data, offsets in text_slices(batch):
            yield Words(part, data, offsets)


def _maybe_frequent(w: Words, filters: list[BlockedBloom]) -> np.ndarray:
    """Whether a phrase one word longer than the last filter's may be frequent, for each place that it could start at.

    All that it contains must be frequent, so only phrases whose first and
    last words pass the filters remain.
    """
    possible = np.ones(w.count, bool)
    for length, frequent in enumerate(filters, 1):
        at = np.flatnonzero(possible)
        possible[at] = frequent.may_hold(w.keys(at, length))
        possible[:-1] &= possible[1:] & w.joined[:-1]
        possible[-1:] = False
    return possible


def _count(filters: list[BlockedBloom]) -> Callable:
    """Counts of the phrases one word longer than the last filter's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tally(w.keys(np.flatnonzero(_maybe_frequent(w, filters)), len(filters) + 1) for w in _all_words(batches))

    return run


def _suffixes(filters: list[BlockedBloom], heavy: np.ndarray, depth: int, groups: int) -> Callable:
    """The words from each place on, up to ``depth``, as long as the phrases among them pass the filters.

    Each goes to the group of its prefix: the first word, or the first two
    after a heavy word.  An empty suffix counts all words of a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in _all_words(batches):
            at = np.arange(w.count)
            first, length = w.keys(at, 1), np.zeros(w.count, np.int64)
            for words, frequent in enumerate(filters):
                start = np.flatnonzero(_maybe_frequent(w, filters[:words]))
                more = np.zeros(w.count + depth, bool)
                more[start] = frequent.may_hold(w.keys(start, words + 1))
                length += (length == words) & more[at]
            for words in range(len(filters), depth):  # a longer phrase needs all that it contains
                length += (length == words) & more[at + words + 1 - len(filters)]
            used = np.flatnonzero(length)
            name, one, count = np.unique(w.keys(used, length[used]), return_index=True, return_counts=True)
            one = used[one]
            split = np.isin(first[one], heavy) & (length[one] > 1)
            prefix = np.where(split, w.keys(one, np.where(split, 2, 1)), first[one])
            groups_here, sizes = np.unique(w.group, return_counts=True)
            data, low, high = w.data.tobytes(), w.starts[one].tolist(), w.starts[one + length[one]].tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([w.group[one], groups_here]).view(np.int64)),
                    pa.array(np.concatenate([prefix, groups_here]) % np.uint64(groups), pa.uint64()).cast(pa.int32()),
                    pa.array([data[a:b] for a, b in zip(low, high)] + [b""] * len(sizes), pa.binary()), pa.array(np.concatenate([count, sizes])),
                ],
                ["group_key", "subtree", "suffix", "n"],
            )

    return run


def _same_words(batch: pa.RecordBatch, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """How many first words each row shares with the row before it, and where its words end."""
    data, lengths = np.frombuffer(b"".join(batch["suffix"].to_pylist()), np.uint8), pc.binary_length(batch["suffix"]).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    spaces = np.flatnonzero(data == 32)
    row = np.searchsorted(offsets, spaces, "right") - 1
    place = np.arange(len(spaces)) - np.searchsorted(spaces, offsets[:-1])[row]
    ends = np.zeros((len(lengths), depth), np.int64)
    ends[row, place] = spaces - offsets[row] + 1
    shared, same = np.zeros(len(lengths), np.int64), np.ones(len(lengths) - 1, bool)
    group = batch["group_key"].to_numpy()
    same &= group[1:] == group[:-1]
    begin = np.zeros(len(lengths), np.int64)
    for level in range(depth):
        end = ends[:, level]
        same &= (end[1:] == end[:-1]) & (end[1:] > 0)
        rows = np.flatnonzero(same) + 1
        size = end[rows] - begin[rows]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        own, other = (np.repeat(offsets[r] + begin[rows], size) + step for r in (rows, rows - 1))
        differ = np.bincount(np.repeat(rows, size)[data[own] != data[other]], minlength=len(lengths)) > 0
        same &= ~differ[1:]
        shared[1:][same] = level + 1
        begin = end
    return shared, ends


def _subtree_counts(depth: int, least: int) -> Callable:
    """Number of leaves below every node of the subtrees: how often each phrase occurs.

    Suffixes come in order, so a node is a run of rows that share their first
    words.  Nodes still open at the end of a batch are carried to the next, and
    memory does not grow with a subtree.  Single words are passed on whatever
    their count, since a heavy word has several subtrees.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[tuple[int, bytes, int]] = []  # the open node of each level: group, phrase, leaves so far

        def rows(found: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
            group, phrase, words, n = zip(*found) if found else ((),) * 4
            columns = [pa.array(group, pa.int64()), pa.array(phrase, pa.binary()), pa.array(words, pa.int32()), pa.array(n, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["group_key", "phrase", "words", "f"])

        for batch in batches:
            if not len(batch):
                continue
            shared, ends = _same_words(batch, depth)
            group, texts = batch["group_key"], batch["suffix"]
            before = np.concatenate([[0], np.cumsum(batch["n"].to_numpy())])
            roots = np.flatnonzero(ends[:, 0] == 0)
            found, still_open = [(group[i].as_py(), b"", 0, batch["n"][i].as_py()) for i in roots.tolist()], []
            for level in range(1, depth + 1):
                starts = np.flatnonzero((shared < level) & (ends[:, level - 1] > 0))
                # A node ends where a row has other first words, or fewer of them.
                breaks = np.append(np.flatnonzero(shared < level), len(batch))
                stops = breaks[np.searchsorted(breaks, starts, "right")]
                total = before[stops] - before[starts]
                node = carried[level - 1] if level <= len(carried) else None
                if node and len(starts) and starts[0] == 0 and (group[0].as_py(), texts[0].as_py()[: ends[0, level - 1]]) == node[:2]:
                    total[0] += node[2]
                elif node:
                    found.append((node[0], node[1], level, node[2]))
                last = len(starts) and stops[-1] == len(batch) and ends[-1, level - 1] > 0
                closed = np.arange(len(starts) - bool(last))
                for i in closed[(total[closed] >= least) | (level == 1)].tolist():
                    at = int(starts[i])
                    found.append((group[at].as_py(), texts[at].as_py()[: ends[at, level - 1]], level, int(total[i])))
                at = int(starts[-1]) if last else 0
                still_open.append((group[at].as_py(), texts[at].as_py()[: ends[at, level - 1]], int(total[-1])) if last else None)
            carried = still_open
            yield rows([f for f in found if f[3] >= least or f[2] < 2])
        yield rows([(n[0], n[1], level, n[2]) for level, n in enumerate(carried, 1) if n and (n[2] >= least or level == 1)])

    return run


def phrase_counts(docs: DataFrame, least: int = 100, depth: int = 5, subtree_rows: int = 1_000_000, word_bits: int = 20) -> DataFrame:
    """How often every phrase of up to ``depth`` words occurs in each language, from ``least`` times on.

    Counts words, then pairs and triples made of frequent ones; Bloom filters of
    those that are frequent (``2 ** word_bits`` words of 64 bits at most, false
    hits only cost time) keep rare text out of the suffixes.  Prefixes are dealt to groups of
    about ``subtree_rows`` places each, and heavy words are split by the word
    that follows.  Every group is sorted and read as a suffix tree cut off at
    ``depth`` words, whose leaf totals are the counts.

    Returns lang, phrase (words with single spaces), words, f and n (all words
    of the language).
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    keyed = texts.select(F.xxhash64("lang").alias("group_key"), "text")

    def frequent(counts: DataFrame) -> BlockedBloom:
        keys = counts.filter(F.col("n") >= least).select("key")
        bits = min(word_bits, max(10, (keys.count() // 8).bit_length()))  # 8 keys a word or fewer
        return BlockedBloom(bits).fill(keys)

    def counted(count: Callable) -> DataFrame:
        return stored(keyed.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))

    word_counts = counted(_count([]))
    places = word_counts.agg(F.sum("n")).first()[0] or 0
    budget = max(subtree_rows, -(-places // MAX_HEAVY))
    heavy = word_counts.filter(F.col("n") > budget).select("key").toArrow()["key"].to_numpy().view(np.uint64)  # MAX_HEAVY at most
    filters = [frequent(word_counts)]
    while len(filters) < min(3, depth):
        filters.append(frequent(counted(_count(filters))))
    groups = max(spark.sparkContext.defaultParallelism, -(-places // budget))
    suffixes = keyed.mapInArrow(_suffixes(filters, heavy, depth, groups), "group_key long, subtree int, suffix binary, n long")
    suffixes = suffixes.groupBy("group_key", "subtree", "suffix").agg(F.sum("n").alias("n"))  # adds up within tasks first
    trees = suffixes.repartition(groups, "subtree").sortWithinPartitions("group_key", "suffix")
    nodes = trees.mapInArrow(_subtree_counts(depth, least), "group_key long, phrase binary, words int, f long")
    counts = stored(nodes.groupBy("group_key", "phrase", "words").agg(F.sum("f").alias("f")))
    names = texts.select("lang", F.xxhash64("lang").alias("group_key")).distinct()
    sizes = names.join(counts.filter("words = 0").select("group_key", F.col("f").alias("n")), "group_key")
    found = counts.filter((F.col("words") > 0) & (F.col("f") >= least)).join(sizes, "group_key")
    return found.select("lang", F.rtrim(F.col("phrase").cast("string")).alias("phrase"), "words", "f", "n")


def best_cuts(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut, from counts of all phrases."""
    left = F.expr("substring_index(phrase, ' ', k)")
    cuts = (
        counts.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left", left).withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    )
    part = counts.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("f"))
    for side, count in (("left", "l"), ("right", "r")):
        known = part.withColumnRenamed("f", count)
        cuts = cuts.join(known, (F.col("lang") == F.col("of")) & (F.col(side) == F.col("part"))).drop("of", "part")
    wide = "cast({} as decimal(38, 0))".format
    cuts = cuts.withColumn("score", F.expr(f"({wide('f')} * n * 1000) div ({wide('l')} * r)"))
    return cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", F.col("f").alias("a"), "n")).alias("cut")).select("lang", "phrase", "cut.*")


def collocations(docs: DataFrame, least: int = 100, depth: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each language whose parts stand together most often for their own frequency.

    A phrase that occurs ``a`` times scores ``floor(1000 * a * n / (l * r))`` at
    the cut that makes this lowest, where its parts occur ``l`` and ``r`` times
    among ``n`` words; the first such cut counts.  A phrase that never stands
    outside a longer one is left out.  All arithmetic is in whole numbers.

    ``docs`` has text and lang.  Words are lower-cased from A to Z only, and
    phrases do not cross ``.,;:!?`` or line ends.  A null text has no words, a null
    language is ``und``, and repeated rows count each.

    Returns lang, rank, phrase, a, l, r, n and score for the first ``top`` of each language.
    """
    counts = stored(phrase_counts(docs, least, depth))
    scored = best_cuts(counts)

    # What always stands in a longer phrase stands in one that is a word longer.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    inner = counts.filter("words > 2").select(F.col("lang").alias("of"), inner.alias("part"), "f")
    same = (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("part")) & (F.col("a") == F.col("f"))
    own = scored.join(inner, same, "left_anti")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    own = own.withColumn("some", F.pmod(F.xxhash64("phrase"), F.lit(64)))  # no language has to fit into one task
    own = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "some").orderBy(*order))).filter(F.col("rank") <= top)
    own = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return own.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
