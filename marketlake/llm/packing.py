"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Every document becomes its token ids and one closing id. Only documents longer than a sequence are cut.
The pieces are dealt at random into groups of a few thousand, each packed by one task: best fit, longest
first, then a local search over the sequences that still have room. It moves a piece, exchanges one
piece for another, or two for one, whenever that makes fuller sequences fuller (the sum of squared fills
rises), until the emptiest are empty. A group wastes a fraction of one sequence against packing all
pieces together, so the result stays as tight at any size while no task holds more than its group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import WordMemory, batches_of_task, read_table, text_groups, tokenizer_file, utf8, written
from .token_counts import pair_merger

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
PIECES_PER_GROUP = 8192
# Words whose ids a task holds, up to twice as many; others are encoded again when they return.
WORDS_HELD = 100_000

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def packed_ids(texts: pa.Array, ids: WordMemory) -> Iterator[bytes]:
    """Each text's token ids as little-endian unsigned 32-bit numbers, without the closing id.

    The vocabulary's pre-tokens never hold white space, so a text's ids are those of its words in turn;
    ``ids`` knows those of words.
    """
    for group in text_groups(texts):
        split = [text.split() for text in group]
        known = ids.of(split)
        for words in split:
            yield b"".join(map(known.__getitem__, words))


def cut(ids: bytes, size: int) -> list[dict]:
    """The pieces of one document's ids: all of at most ``size`` tokens, only the last one shorter when cut."""
    return [
        {
            "piece": n,
            "start": at // 4,
            "length": len(part := ids[at : at + 4 * size]) // 4,
            "ids_crc32": zlib.crc32(part),
        }
        for n, at in enumerate(range(0, len(ids), 4 * size))
    ]


class Bins:
    """Sequences under packing: which one holds each piece, and how much room each has left."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.bin_of = np.zeros(len(lengths), dtype=np.int64)
        self.free = np.zeros(0, dtype=np.int64)

    def best_fit(self) -> None:
        """Longest piece first, each into the sequence with the least room that takes it."""
        rooms: dict[int, list[int]] = {}
        free: list[int] = []
        mask = 0  # bit r is set if a sequence has room r
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            length = int(self.lengths[i])
            fitting = mask >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                at = rooms[room].pop()
                if not rooms[room]:
                    mask ^= 1 << room
            else:
                at, room = len(free), self.size
                free.append(0)
            self.bin_of[i] = at
            free[at] = room - length
            if free[at]:
                rooms.setdefault(free[at], []).append(at)
                mask |= 1 << free[at]
        self.free = np.array(free, dtype=np.int64)

    def fewest(self) -> int:
        """A number of sequences that no packing can beat: pieces over half a sequence never share one,
        and pieces of at least ``k`` never fit beside those over ``size - k``."""
        lengths = np.sort(self.lengths)
        total = np.r_[0, np.cumsum(lengths)]
        least = -(-int(total[-1]) // self.size)
        half = int(np.searchsorted(lengths, self.size // 2, side="right"))
        for k in np.unique(lengths[:half]).tolist():
            alone = int(np.searchsorted(lengths, self.size - k, side="right"))
            low = int(np.searchsorted(lengths, k, side="left"))
            shared = alone - half
            rest = int(total[half] - total[low]) - (shared * self.size - int(total[alone] - total[half]))
            least = max(least, len(lengths) - half + max(0, -(-rest // self.size)))
        return max(least, len(lengths) - half)

    def search(self) -> None:
        """Exchange pieces between sequences with room until none gets fuller or no packing could be better."""
        fewest, used = self.fewest(), len(self.free)
        improved = True
        while improved and used > fewest:
            improved = False
            open_pieces = np.flatnonzero(self.free[self.bin_of] > 0)
            for at in np.argsort(-self.free, kind="stable").tolist():
                if not 0 < self.free[at] < self.size:
                    continue
                improved |= self._spread(at, open_pieces)
                if self.free[at] == self.size:
                    used -= 1
                    if used <= fewest:
                        return

    def _spread(self, at: int, pieces: np.ndarray) -> bool:
        """Give the pieces of sequence ``at`` to fuller ones, whole or against smaller pieces."""
        improved = False
        own = pieces[self.bin_of[pieces] == at]
        for i in own[np.argsort(-self.lengths[own])].tolist():
            if self.bin_of[i] == at:
                improved |= self._place([i], at, pieces)
        # Two for one: pairs of equal length are alike, so one of each summed length is tried, longest first.
        own = pieces[self.bin_of[pieces] == at]
        first, second = np.triu_indices(len(own), 1)
        pairs = np.unique(self.lengths[own[first]] + self.lengths[own[second]], return_index=True)[1]
        for pair in pairs[::-1].tolist():
            given = [int(own[first[pair]]), int(own[second[pair]])]
            if (self.bin_of[given] == at).all():
                improved |= self._place(given, at, pieces)
        return improved

    def _place(self, given: list[int], at: int, pieces: np.ndarray) -> bool:
        """Move ``given`` out of sequence ``at`` to where they leave the least room, for a smaller piece or none."""
        length = int(self.lengths[given].sum())
        fill = self.size - self.free[at]
        room = self.free.copy()
        room[at] = -1
        left = np.where((room >= length) & (room < self.size) & (self.size - room + length > fill), room - length, self.size)
        target = int(left.argmin())
        if left[target] < self.size:
            self._move(given, at, target)
            return True
        bins, theirs = self.bin_of[pieces], self.lengths[pieces]
        gain = length - theirs
        left = room[bins] - gain
        left = np.where((gain > 0) & (left >= 0) & (bins != at) & (self.size - room[bins] + gain > fill), left, self.size)
        best = int(left.argmin())
        if left[best] >= self.size:
            return False
        target = int(bins[best])
        self._move(given, at, target)
        self._move([int(pieces[best])], target, at)
        return True

    def _move(self, given: list[int], at: int, to: int) -> None:
        length = int(self.lengths[given].sum())
        self.free[at] += length
        self.free[to] -= length
        self.bin_of[given] = to


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; full-length pieces have a sequence of their own."""
    bins = Bins(np.asarray(lengths, dtype=np.int64), size)
    bins.best_fit()
    bins.search()
    order = np.argsort(bins.bin_of, kind="stable")
    placed, sizes = bins.bin_of[order], bins.lengths[order]
    before = np.cumsum(sizes) - sizes
    first = np.r_[True, placed[1:] != placed[:-1]][: len(placed)]
    offsets = np.empty(len(placed), dtype=np.int64)
    offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return bins.bin_of, offsets


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None, vocabulary: str, size: int, id_col: str, text_col: str
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_file(vocabulary, tokenizer_dir))
    closing = CLOSING_ID.to_bytes(4, "little")

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordMemory(pair_merger(content.value).pack_words, WORDS_HELD)
        piece = pa.struct({"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})
        for texts in batches_of_task(batches):
            yield pa.array([cut(ids + closing, size) for ids in packed_ids(texts, known)], pa.list_(piece))

    return docs.select(F.col(id_col).alias("doc_id"), F.inline(pieces(utf8(F.col(text_col)))))


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    vocabulary: str = VOCABULARY,
    size: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place of every document, or of each of its pieces, in training sequences of ``size`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty text is one
    piece holding the closing id. Repeated rows are packed as often as they occur, an empty table gives no
    rows, and other columns of the input are not carried and may have any name.
    """
    pieces = written(token_pieces(docs, tokenizer_dir, vocabulary, size, id_col, text_col), "pieces")
    groups = max(1, -(-pieces.count() // pieces_per_group))
    # Row numbers of the written pieces deal repeated documents to all groups alike.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = pack(table["length"].to_numpy(), size)
        ids = bins + (key[0].as_py() << 32)
        for field, values in zip(schema, (ids, offsets), strict=True):
            table = table.append_column(field, pa.array(values, field.type))
        return table.drop_columns(["group"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return dealt.groupBy("group").applyInArrow(place, ", ".join([*columns, "sequence_id long, offset long"]))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))
