"""Quality rules on words and lines, within a document and across the documents of a host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.llm.textbytes import SPACE, mix, prefix_hashes, runs, span_hashes, text_slices

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_LINE = _CODES != 10
_CONTINUES = (_CODES & 0xC0) == 0x80
#: For comparing lines across documents: A-Z as a-z, every digit as 0.
_FOLD = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, np.where((_CODES >= 48) & (_CODES <= 57), 48, _CODES)).astype(np.uint8)

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = "doc_id long, text string, " + ", ".join(f"{c} long" for c in [*_COUNTS, "n_boilerplate_words"])


def _sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the marks of each text."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _order(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order by owner and hash, and which of the ordered entries equal the one before."""
    order = np.lexsort((hashes, owner))
    o, h = owner[order], hashes[order]
    again = np.zeros(len(order), bool)
    again[1:] = (o[1:] == o[:-1]) & (h[1:] == h[:-1])
    return order, again


def _repeat_words(words: np.ndarray, doc: np.ndarray, width: int) -> np.ndarray:
    """Marks the words that lie in a window of ``width`` words found more than once in their text."""
    covered = np.zeros(len(words) + 1, np.int64)
    n = len(words) - width + 1
    if n > 0:
        window = np.zeros(n, np.uint64)
        for k in range(width):
            window = window * np.uint64(0x2545F4914F6CDD1D) + words[k : k + n]
        start = np.flatnonzero(doc[:n] == doc[width - 1 :])
        order, again = _order(doc[start], mix(window[start]))
        again[:-1] |= again[1:]
        hit = start[order[again]]
        np.add.at(covered, hit, 1)
        np.add.at(covered, hit + width, -1)
    return np.cumsum(covered[:-1]) > 0


def _full_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Lines with a word: their text, start, end, number of words, and hash for comparing them across documents.

    That hash is of the folded bytes from the first word to the last.
    """
    line_starts, line_ends, line_bounds = runs(_LINE[data], offsets)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last > first
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(line_bounds))[full]
    first, last = first[full], last[full]
    folded = span_hashes(prefix_hashes(_FOLD[data]), starts[first], ends[last - 1])
    return doc, line_starts[full], line_ends[full], last - first, folded


def _line_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each document, each once."""
    for batch in batches:
        for part, data, offsets in text_slices(batch):
            starts, ends, _ = runs(~SPACE[data], offsets)
            doc, _, _, _, folded = _full_lines(data, offsets, starts, ends)
            order, again = _order(doc, folded)
            heads = order[~again]
            bounds = np.searchsorted(doc[heads], np.arange(len(part) + 1)).astype(np.int32)
            lines = pa.ListArray.from_arrays(pa.array(bounds), pa.array(folded[heads].view(np.int64)))
            yield part.drop_columns(["text"]).append_column("lines", lines)


def _without(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The texts without the given lines and their line breaks."""
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    edges = np.zeros(len(data) + 2, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(ends + 1, text_ends), -1)
    stays = np.cumsum(edges[: len(data)]) == 0
    # A last line has no break after it, so the one before it goes.
    left, cut = np.flatnonzero(stays), text_ends[ends == text_ends]
    before = np.searchsorted(left, cut) - 1
    begin = offsets[np.searchsorted(offsets, cut) - 1]
    before, begin = before[before >= 0], begin[before >= 0]
    stays[left[before][left[before] >= begin]] = False
    kept = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(kept), pa.py_buffer(data[stays]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each text, and the text without the lines whose hashes ``common`` holds."""
    for batch in batches:
        for part, data, offsets in text_slices(batch):
            docs = np.arange(len(part))
            inside = ~SPACE[data]
            starts, ends, bounds = runs(inside, offsets)
            n_words = np.diff(bounds)
            word_doc = np.repeat(docs, n_words)
            repeated = _repeat_words(span_hashes(prefix_hashes(data), starts, ends), word_doc, 5)

            line_doc, line_starts, line_ends, line_words, folded = _full_lines(data, offsets, starts, ends)
            order, again = _order(line_doc, span_hashes(prefix_hashes(data), line_starts, line_ends))
            n_dup = np.bincount(line_doc[order][again], minlength=len(docs))

            common = part["common"]
            common_doc = np.repeat(docs, pc.fill_null(pc.list_value_length(common), 0).to_numpy(zero_copy_only=False))
            own = lambda hashes, doc: hashes + mix(doc.astype(np.uint64) + np.uint64(1))
            lost = np.isin(own(folded, line_doc), own(common.flatten().to_numpy(zero_copy_only=False).view(np.uint64), common_doc))
            text = _without(data, offsets, line_starts[lost], line_ends[lost])
            counts = [
                n_words, _sums(inside & ~_CONTINUES[data], offsets), _sums(_SYMBOL[data], offsets), n_dup,
                np.bincount(word_doc[repeated], minlength=len(docs)),
                np.bincount(line_doc[lost], line_words[lost], len(docs)),
            ]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pc.if_else(part["text"].is_valid(), text, None), *(pa.array(c.astype(np.int64)) for c in counts)],
                ["doc_id", "text", *_COUNTS, "n_boilerplate_words"],
            )


def line_quality(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_line_docs: int = 10,
    min_words_left: float = 0.3,
) -> DataFrame:
    """Take out the lines that a host repeats, and judge documents by their words and by what is left.

    A line is over the limit when it stands in more than ``max_line_docs``
    documents of its host, however many others the host has.  Lines are compared
    without outer white space, case of A-Z and digits.  A document is rejected if
    less than ``min_words_left`` of its words remain without those lines, or if
    it fails the rules on its own words.

    Returns doc_id, text (without those lines), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_boilerplate_words, base_failed and kept.  The
    counts are those of the whole text.  Null and empty texts have no words and
    fail.  Null is a host like any other.  Rows that repeat an id count as
    documents of their own.
    """
    # The lines that go depend on host and text alone, so rows need no id of their own.
    keyed = docs.select("doc_id", F.col(host).alias("host"), "text", F.unhex(F.sha2("text", 256)).alias("text_key"))
    sets = stored(keyed.drop("doc_id").mapInArrow(_line_sets, "host string, text_key binary, lines array<long>"))
    lines = sets.select("host", "text_key", F.explode("lines").alias("line"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("line_docs")).filter(F.col("line_docs") > max_line_docs)
    often = often.select(F.col("host").alias("line_host"), F.col("line").alias("common_line"))
    lost = stored(
        lines.join(often, F.col("host").eqNullSafe(F.col("line_host")) & (F.col("line") == F.col("common_line")))
        .groupBy(F.col("host").alias("lost_host"), F.col("text_key").alias("lost_key"))
        .agg(F.collect_set("line").alias("common"))
    )
    measured = (
        keyed.join(lost, F.col("host").eqNullSafe(F.col("lost_host")) & (F.col("text_key") == F.col("lost_key")), "left")
        .select("doc_id", "text", "common")
        .mapInArrow(_measure, _SCHEMA)
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= min_words_left * F.col("n_words")))
