"""Near duplicates by circulant MinHash: two permutations give all coordinates of a signature.

A shingle's hash falls into one of ``CELLS`` places. A first permutation scatters the places; a second one,
shifted by one place more for each coordinate, ranks them, and a coordinate is the lowest rank in the set. So
the ranks of one shingle for all coordinates lie side by side in memory. Signatures are cut into bands, and
sets that agree in a whole band may be near copies. Whether they are, their full sets decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import batches_of_task, read_table, text_groups, utf8, written
from .shingles import mixed, shingle_set, word_hashes
from .similar_sets import group_similar

SHINGLE_WORDS = 5
PERCENT = 80
CELLS = 1 << 20
# Two sets that are just similar enough agree in a band about one time in four, and in none of all bands
# about once in 200,000 times.
BANDS = 40
BAND_AGREES = 0.26
SHINGLES_AT_ONCE = 4096
SEED = 17


@lru_cache(maxsize=1)
def permutations(coordinates: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for each place the ranks it has under all shifts of the other one."""
    rng = np.random.default_rng(seed)
    scatter, ranks = (rng.permutation(CELLS).astype(np.uint32) for _ in range(2))
    around = np.concatenate([ranks, ranks[: coordinates - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(around, coordinates)


def band_width(percent: int) -> int:
    """How many coordinates make sets of that similarity agree in a band as often as they should."""
    return max(1, round(math.log(BAND_AGREES) / math.log(percent / 100))) if percent < 100 else 8


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of shingle hashes."""
    scatter, shifted = permutations(coordinates)
    places = scatter[shingles % np.uint64(CELLS)]
    lowest = np.full(coordinates, CELLS, dtype=np.uint32)
    for at in range(0, len(places), SHINGLES_AT_ONCE):
        np.minimum(lowest, shifted[places[at : at + SHINGLES_AT_ONCE]].min(axis=0), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of a signature; bands of different numbers never share a key but by chance."""
    parts = coordinates.reshape(bands, -1).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in parts.T:
        keys = mixed(keys + column)
    return keys


def _sketches(docs: DataFrame, width: int, percent: int, bands: int, id_col: str, text_col: str) -> DataFrame:
    """``row, doc_id, text_hash, size, digest, keys`` of every text; the keys of its bands are packed."""
    coordinates = bands * band_width(percent)

    @F.arrow_udf("struct<size:long,digest:binary,keys:binary>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = word_hashes()
        for texts in batches_of_task(batches):
            sizes, digests, keys = [], [], []
            for group in text_groups(texts):
                for text in group:
                    found = shingle_set(text, width, hashes)
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    keys.append(band_keys(signature(found, coordinates), bands).tobytes() if len(found) else b"")
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["size", "digest", "keys"])

    text = utf8(F.col(text_col))
    made = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), sketched(text).alias("s"))
    return written(made.select("doc_id", "text_hash", "s.*").withColumn("row", F.monotonically_increasing_id()), "signatures")


def _families(sets: DataFrame) -> DataFrame:
    """``row, family`` of the sets that agree in a band, directly or through others."""

    @F.arrow_udf("array<long>")
    def unpacked(keys: pa.Array) -> pa.Array:
        found = [np.frombuffer(k, dtype=np.int64) for k in keys.to_pylist()]
        return pa.array(found, pa.list_(pa.int64()))

    banded = written(sets.select("row", F.explode(unpacked("keys")).alias("key")), "bands")
    first = banded.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    edges = banded.join(first, "key").where("row <> first").select(F.col("row").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("row"), F.col("component").alias("family"))


def find_near_copies(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, bands: int = BANDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of near copies among texts, and the document of each group that stays.

    A text's set is its distinct runs of ``width`` words, A-Z lower-cased; a shorter text is one run. Texts are
    linked when their sets share at least ``percent`` in a hundred of all shingles that either has. Returns ``doc_id,
    n_shingles, component_id, kept``, one row per input row: the size of the set, the smallest identifier that
    chains of links reach, and whether it is the row's own. Null texts and texts without words have no shingles and
    no links, and stay. Rows that repeat an identifier are texts of their own. A row without identifier has that of
    its group, or stays if the group has none. An empty table gives no rows, and other columns may have any name.
    """
    sketches = _sketches(docs, width, percent, bands, id_col, text_col)
    found = group_similar(docs, sketches, _families, width, percent, id_col, text_col)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents: two-word shingles, 80 in a hundred shared."""
    return find_near_copies(read_table(spark, base_dir, "documents"), width=2)
