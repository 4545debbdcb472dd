"""SentencePiece segmentation with seeded merge-dropout, and its exact inverse."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.textbytes import mix, text_slices

#: What SentencePiece writes for a space.
_MARK = "▁"
#: Longer stretches without a break are merged one at a time.
_LONG = 256
_NEVER = np.int64(2**62)


class PieceModel:
    """Pieces and merges of a BPE model with byte fallback, as arrays that executors share."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_piece = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        byte_of = {int(p): b for b, p in enumerate(self.byte_piece)}
        normal = {n: i for i, n in enumerate(names) if i not in byte_of and not model.is_control(i) and not model.is_unknown(i)}

        texts = [bytes([byte_of[i]]) if i in byte_of else n.replace(_MARK, " ").encode() if n in normal else b"" for i, n in enumerate(names)]
        self.piece_ends = np.cumsum([len(t) for t in texts])
        self.piece_sizes = np.array([len(t) for t in texts])
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)

        self.of_character = np.full(0x110000, -1, np.int32)
        for name, i in normal.items():
            if len(name) == 1 and name != _MARK:
                self.of_character[ord(name)] = i
        self.of_character[32] = normal[_MARK]

        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        pairs = [(normal[n[:k]] << 32 | normal[n[k:]], i) for n, i in normal.items() for k in range(1, len(n)) if n[:k] in normal and n[k:] in normal]
        keys, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        # Open addressing: a pair stands at its slot or within the next few.
        self.bits, self.probes = max(10, (16 * len(keys)).bit_length()), 1
        self.slots = np.full((1 << self.bits) + 64, -1, np.int32)
        for i, slot in enumerate(self._slot(keys)):
            step = 0
            while self.slots[slot + step] >= 0:
                step += 1
            self.slots[slot + step] = i
            self.probes = max(self.probes, step + 1)
        self.pairs = np.append(keys, -1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        keys = left.astype(np.int64) << 32 | right
        slot, found = self._slot(keys), np.full(len(keys), -1, np.int64)
        entry = self.slots[slot]
        open_ = np.flatnonzero(entry >= 0)  # most pairs form no piece and meet an empty slot
        for step in range(1, self.probes + 1):
            hit = self.pairs[entry[open_]] == keys[open_]
            found[open_[hit]] = self.merged[entry[open_[hit]]]
            open_ = open_[~hit]
            entry[open_] = self.slots[slot[open_] + step]
            open_ = open_[entry[open_] >= 0]
        return found

    def symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One piece per character, or one per byte where the character has none, and where each begins."""
        first = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.diff(np.append(first, len(data)))
        code = data[first].astype(np.int64) & np.array([0, 127, 31, 15, 7])[size]
        for k in range(1, 4):
            longer = size > k
            code[longer] = code[longer] << 6 | data[first[longer] + k] & 63
        piece = self.of_character[code]
        whole = np.full(len(data), -1, np.int64)
        whole[first] = piece
        at = np.flatnonzero((whole >= 0) | np.repeat(piece < 0, size))
        return np.where(whole[at] >= 0, whole[at], self.byte_piece[data[at]]), at

    def encode(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each text, and where each text's begin.

        The best merge of each stretch is made first, as on an agenda.  A
        candidate is skipped for good if a hash of the text's key, its place and
        its parts falls below ``dropout``.
        """
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)  # the space that SentencePiece puts first
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        symbol, place = self.symbols(data)
        text = np.searchsorted(offsets, place, "right") - 1
        salt = keys.astype(np.uint64)[text]
        inner = place - offsets[text]
        limit = np.uint64(int(dropout * 2**64)) if dropout < 1 else np.uint64(2**64 - 1)

        def candidates(i: np.ndarray, j: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Merged pieces and priorities (rank, then place) of neighbours that begin at i and j."""
            piece = self.merge(left, right)
            order, formed = np.full(len(piece), _NEVER), np.flatnonzero(piece >= 0)
            i, j, merged = i[formed], j[formed], piece[formed]
            places = self.rank[merged] << 36 | i
            if dropout:
                chance = mix(salt[i] + (inner[i] << 32 | inner[j]).view(np.uint64) * np.uint64(0xD1342543DE82EF95) + merged.view(np.uint64))
                places[chance < limit] = _NEVER
            order[formed] = places
            return piece, order

        space, alone = symbol == self.of_character[32], np.isin(symbol, self.byte_piece)
        begins = np.ones(len(symbol), bool)
        begins[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1] | (text[1:] != text[:-1])
        result = np.full(len(symbol), -1, np.int64)
        heads = np.flatnonzero(begins)
        sizes = np.diff(np.append(heads, len(symbol)))
        for head, size in zip(heads[sizes > _LONG], sizes[sizes > _LONG]):
            self._merge_long(np.arange(head, head + size), symbol, result, candidates)

        at = np.flatnonzero(np.repeat(sizes <= _LONG, sizes))
        piece, opens = symbol[at], begins[at]
        joined, order = np.full(len(at), -1, np.int64), np.full(len(at), _NEVER)
        near = np.flatnonzero(~opens[1:])
        joined[near], order[near] = candidates(at[near], at[near + 1], piece[near], piece[near + 1])
        while len(at):
            heads = np.flatnonzero(opens)
            best = np.minimum.reduceat(order, heads)
            sizes = np.diff(np.append(heads, len(at)))
            open_ = best < _NEVER
            if not open_.all():  # stretches without a merge left are done
                stays = np.repeat(open_, sizes)
                result[at[~stays]] = piece[~stays]
                at, piece, opens, joined, order = (x[stays] for x in (at, piece, opens, joined, order))
                best = best[open_]
                if not len(at):
                    break
            i = np.searchsorted(at, best & (2**36 - 1))
            piece[i] = joined[i]
            stays = np.ones(len(at), bool)
            stays[i + 1] = False
            i = i - np.arange(len(i))  # one symbol goes before each later place
            at, piece, opens, joined, order = (x[stays] for x in (at, piece, opens, joined, order))
            joined[i], order[i] = -1, _NEVER
            ends = np.append(opens[1:], True)
            left = np.concatenate([i[~ends[i]], i[~opens[i]] - 1])
            joined[left], order[left] = candidates(at[left], at[left + 1], piece[left], piece[left + 1])
        return result[result >= 0], np.searchsorted(place[result >= 0], offsets)

    @staticmethod
    def _merge_long(at: np.ndarray, symbol: np.ndarray, result: np.ndarray, candidates) -> None:
        """The same merges for one long stretch, from a heap of candidates."""
        piece = dict(zip(at.tolist(), symbol[at].tolist()))
        after = {i: i + 1 for i in piece}
        before = {i + 1: i for i in piece}
        joined, order = candidates(at[:-1], at[1:], symbol[at[:-1]], symbol[at[1:]])
        agenda = [(o, i, i + 1, i + 2, p) for o, i, p in zip(order.tolist(), at.tolist(), joined.tolist()) if o < _NEVER]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, end, merged = heapq.heappop(agenda)
            if after.get(i) != j or after.get(j) != end:
                continue  # one of the parts has changed
            piece[i], after[i], before[end] = merged, end, i
            del piece[j], after[j]
            for a, b in ((before.get(i), i), (i, end)):
                if a in piece and b in piece:
                    p, o = candidates(*(np.array([x]) for x in (a, b, piece[a], piece[b])))
                    if o[0] < _NEVER:
                        heapq.heappush(agenda, (int(o[0]), a, b, after[b], int(p[0])))
        result[list(piece)] = list(piece.values())

    def decode(self, pieces: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each text, without the space that encoding puts first, and where each text's begin."""
        sizes = self.piece_sizes[pieces]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.piece_ends[pieces] - ends[1:], sizes) + np.arange(ends[-1])
        full = np.diff(bounds) > 0
        data = np.delete(self.piece_bytes[source], ends[bounds[:-1][full]])
        return data, ends[bounds] - np.concatenate([[0], np.cumsum(full)])


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Segment every whole text; another ``seed`` gives other pieces of the same text.

    With ``dropout`` 0 the pieces are those of SentencePiece itself.  A literal
    U+2581 is written as bytes, so that it does not come back as a space.

    Returns doc_id, pieces (array of ids) and n_pieces.  A null text has null
    pieces, an empty one none.  Rows that repeat an id and text get equal pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                pieces, bounds = shared.value.encode(data, offsets, part["key"].to_numpy(), dropout)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces.astype(np.int32)))
                lists = pc.if_else(pc.is_valid(part["text"]), lists, pa.scalar(None, lists.type))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(np.diff(bounds))], ["doc_id", "pieces", "n_pieces"])

    keyed = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    return keyed.mapInArrow(encoded, "doc_id long, pieces array<int>, n_pieces long")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts that ``encode_pieces`` segmented, with all other columns of ``encoded``.

    Null pieces give a null text.  The text replaces a column ``text``, if there is one.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    rest = encoded.drop("text")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sizes = pc.fill_null(pc.list_value_length(part["pieces"]), 0).to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                data, offsets = shared.value.decode(part["pieces"].flatten().to_numpy(zero_copy_only=False), bounds)
                texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
                texts = pc.if_else(pc.is_valid(part["pieces"]), texts, pa.scalar(None, pa.string()))
                yield part.append_column("text", texts)

    return rest.mapInArrow(decoded, T.StructType([*rest.schema, T.StructField("text", T.StringType())]))
