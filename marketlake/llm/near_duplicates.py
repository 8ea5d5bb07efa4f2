"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one set from the start. All sets list their shingles in one random order.
Two sets that are similar enough differ in few shingles, so of a set's first ``differing + k`` shingles at
least ``k`` also lead the other set. Sets with fewer shared ones than that drop out, which leaves few
besides true near copies, however common a single passage is. Those left are indexed by what they share:
by each single shingle that is rare, and by pairs of frequent ones, dealt to so few classes that two
similar sets must share a pair. Sets of like size that meet in the index form families, and inside a family
whole sets are compared, in blocks of bounded size. Only who belongs together leaves a block, never all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import batches_of_task, read_table, text_groups, utf8, written
from .shingles import mixed, shingle_set, word_hashes
from .similar_sets import families_by_key, group_similar, size_band

SHINGLE_WORDS = 5
PERCENT = 80
# A shingle that leads more sets than this is frequent. A batch of rows that alone has so many says so
# itself instead of sending them all to the task that counts the shingle.
FREQUENT = 64
SHINGLES_PER_TASK = 400_000


class Overlap:
    """How many shingles similar sets share, for a similarity of at least ``percent`` in a hundred."""

    def __init__(self, percent: int):
        self.percent = percent

    def least(self, size):
        """Fewest shingles a set of ``size`` shares with any similar set."""
        return -(-size * self.percent // 100)

    def leading(self, size):
        """Fewest leading shingles it shares: as many as may differ, or all that must be shared."""
        return np.minimum(size - self.least(size) + 1, self.least(size))

    def prefix(self, size):
        """How many leading shingles that takes."""
        return size - self.least(size) + self.leading(size)

    def band(self, size: int) -> int:
        """Similar sets are in the same band of sizes or in neighbouring ones."""
        return size_band(size, self.percent)

    def classes(self, band: int) -> int:
        """Number of classes for which similar sets of this band and the one below share two shingles of a class."""
        smallest = max(1, math.floor((100 / self.percent) ** (band - 1) + 1e-6)) if self.percent < 100 else band
        return int(self.leading(smallest)) - 1


def index_keys(shingles: np.ndarray, frequent: np.ndarray, band: int, overlap: Overlap) -> np.ndarray:
    """Keys of a set among the sets of ``band`` and the one below, at least one of which every similar set has."""
    keys = [shingles[~frequent]]
    common = shingles[frequent]
    classes = overlap.classes(band)
    if classes < 1:
        keys.append(common)
    else:
        label = mixed(common) % np.uint64(classes)
        order = np.lexsort((common, label))
        ordered, label = common[order], label[order]
        for gap in range(1, len(ordered)):
            same = label[gap:] == label[:-gap]
            if not same.any():
                break
            keys.append(mixed(mixed(ordered[:-gap][same]) + ordered[gap:][same]))
    return mixed(np.unique(np.concatenate(keys)) + np.uint64(band))


def _sketches(docs: DataFrame, width: int, overlap: Overlap, id_col: str, text_col: str) -> DataFrame:
    """``row, doc_id, text_hash, size, digest, leading`` of every text; ``row`` tells rows apart that repeat an identifier."""

    @F.arrow_udf("struct<size:long,digest:binary,leading:binary>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = word_hashes()
        for texts in batches_of_task(batches):
            sizes, digests, leading = [], [], []
            for group in text_groups(texts):
                for text in group:
                    found = shingle_set(text, width, hashes)
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    leading.append(found[: int(overlap.prefix(len(found)))].tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(leading, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["size", "digest", "leading"])

    text = utf8(F.col(text_col))
    made = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), sketched(text).alias("s"))
    return written(made.select("doc_id", "text_hash", "s.*").withColumn("row", F.monotonically_increasing_id()), "sketches")


def _shared_leading(sets: DataFrame) -> DataFrame:
    """``row, shingle, frequent`` for the leading shingles that more than one set has."""
    total = sets.agg(F.sum(F.octet_length("leading"))).first()[0] or 0
    tasks = max(1, -(-total // (8 * SHINGLES_PER_TASK)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A batch's shingles by the task that counts them. Those frequent in the batch go there once, and
        their rows are spread over negative tasks, which have nothing to count."""
        for batch in batches_of_task(batches):
            parts = [np.frombuffer(b, dtype=np.uint64) for b in batch["leading"].to_pylist()]
            if not parts:
                continue
            rows = np.repeat(batch["row"].to_numpy(), [len(p) for p in parts])
            shingles, place, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
            often = times > FREQUENT
            known = often[place]
            spread = (mixed(rows[known].astype(np.uint64)) % np.uint64(tasks)).astype(np.int64)
            yield _blobs(-1 - spread, shingles[place[known]], rows[known])
            shingles = np.concatenate([shingles[place[~known]], shingles[often]])
            rows = np.concatenate([rows[~known], np.full(int(often.sum()), -1)])
            yield _blobs((mixed(shingles) % np.uint64(tasks)).astype(np.int64), shingles, rows)

    def counted(key: tuple, table: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), dtype=np.uint64)
        rows = np.frombuffer(b"".join(table["rows"].to_pylist()), dtype=np.int64)
        if key[0].as_py() < 0:
            return _rows(rows, shingles, np.ones(len(rows), dtype=bool))
        _, place, times = np.unique(shingles, return_inverse=True, return_counts=True)
        frequent = times > FREQUENT
        frequent[place[rows < 0]] = True
        kept = (rows >= 0) & ((times > 1) | frequent)[place]
        return _rows(rows[kept], shingles[kept], frequent[place[kept]])

    # What is frequent in a batch depends on its rows. So each batch is dealt once for all tasks, and rows are in a
    # fixed order, for a batch that is dealt again after a failure to be the same.
    packed = sets.select("row", "leading").sortWithinPartitions("row").mapInArrow(dealt, "task long, shingles binary, rows binary")
    return packed.groupBy("task").applyInArrow(counted, "row long, shingle long, frequent boolean")


def _blobs(tasks: np.ndarray, shingles: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One row per task: its shingles and their rows, packed."""
    order = np.argsort(tasks, kind="stable")
    tasks, shingles, rows = tasks[order], shingles[order], rows[order].astype(np.int64)
    starts = np.flatnonzero(np.r_[True, tasks[1:] != tasks[:-1]][: len(tasks)])
    ends = np.r_[starts[1:], len(tasks)][: len(starts)]
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
    return pa.record_batch([pa.array(tasks[starts], pa.int64()), cut(shingles), cut(rows)], ["task", "shingles", "rows"])


def _rows(rows: np.ndarray, shingles: np.ndarray, frequent: np.ndarray) -> pa.Table:
    return pa.table({"row": pa.array(rows, pa.int64()), "shingle": pa.array(shingles.view(np.int64)), "frequent": pa.array(frequent, pa.bool_())})


def _families(sets: DataFrame, overlap: Overlap) -> DataFrame:
    """``row, family`` of the sets that share index keys, directly or through others.

    A set stands among those of its band of sizes and the band below, and again among those of its band and
    the one above. The two are separate, so that no chain of ever larger sets joins families.
    """

    @F.arrow_udf("array<long>")
    def keys(sizes: pa.Array, shingles: pa.Array, frequent: pa.Array, above: pa.Array) -> pa.Array:
        found = []
        for size, own, often, up in zip(sizes.to_pylist(), shingles, frequent, above.to_pylist(), strict=True):
            own, often = own.values.to_numpy().view(np.uint64), np.asarray(often.values)
            smallest = int(overlap.least(size))  # of any similar set
            enough = len(own) >= min(overlap.leading(size), overlap.leading(smallest))
            found.append(index_keys(own, often, overlap.band(size) + up, overlap).view(np.int64) if enough else np.zeros(0, np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    shared = _shared_leading(sets).groupBy("row").agg(F.collect_list("shingle").alias("shingles"), F.collect_list("frequent").alias("frequent"))
    placed = shared.join(sets.select("row", "size"), "row").withColumn("above", F.explode(F.array(F.lit(0), F.lit(1))))
    node = F.col("row") * 2 + F.col("above")
    indexed = written(placed.select(node.alias("node"), F.explode(keys("size", "shingles", "frequent", "above")).alias("key")), "index")
    return families_by_key(indexed)


def link_similar_texts(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of texts linked by shared shingles.

    A text's set is its distinct runs of ``width`` words, A-Z lower-cased; a shorter text is one run. Two texts
    are linked when their sets share at least ``percent`` in a hundred of all shingles that either has. Returns
    ``doc_id, n_shingles, component_id``, one row per input row: the size of the set and the smallest identifier
    that chains of links reach. Null texts and texts without words have no shingles and no links. Rows that repeat
    an identifier or have none are texts of their own; a null is reached only where no identifier is. Other columns of the input are not carried and may have any name.
    """
    overlap = Overlap(percent)
    sketches = _sketches(docs, width, overlap, id_col, text_col)
    return group_similar(docs, sketches, lambda sets: _families(sets, overlap), width, percent, id_col, text_col)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, 85 in a hundred shared."""
    return link_similar_texts(read_table(spark, base_dir, "documents"), width=4, percent=85)
