"""Words, runs and hashes of many texts at once, on their UTF-8 bytes in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes of text handled together; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the bytes of their texts and the offset of each text.

    A null text counts as empty.  A part holds whole texts, about
    ``SLICE_BYTES`` of them, so memory does not grow with the batch.
    """
    if not len(batch):
        return
    texts = pc.fill_null(batch[column], "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(batch))
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the unbroken runs of marked bytes, and the first run of each text.

    Runs of text ``d`` are those from ``bounds[d]`` to ``bounds[d + 1]``; none crosses texts.
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    breaks = edge[1:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | breaks
    last[:-1] &= ~inside[1:] | breaks
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, from which ``span_hashes`` takes those of any spans."""
    if len(_powers[0]) <= len(data):
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(len(data), SLICE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes have equal hashes wherever they stand."""
    return mix((prefixes[ends] - prefixes[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))
