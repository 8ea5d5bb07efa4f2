"""Groups of texts whose shingle sets are similar, from families of sets that may be.

Texts with equal sets are one set from the start. A large family is first taken apart: similar sets differ in few
shingles, so if each set is dealt to a few more parts than that, two similar ones agree on a whole part. Sets that
agree on none are no longer compared. Inside a family whole sets are compared, in blocks of bounded size. Only who
belongs together leaves a block, never all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .components import connected_components
from .corpus import batches_of_task, return_memory, text_groups, utf8, written
from .shingles import mixed, shingle_set, word_hashes

SETS_PER_BLOCK = 256
BROADCAST_ROWS = 500_000


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest place of a set that chains of similar sets lead to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    owner, place = owner[shared], number[place[shared]]
    both = np.zeros((len(sets), len(sets)))
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    columns = max(64, (1 << 22) // len(sets))
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        part = slice(*np.searchsorted(place, [first, first + columns]))
        holds = np.zeros((len(sets), min(columns, int(place[-1]) + 1 - first)), dtype=np.float32)
        holds[owner[part], place[part] - first] = 1
        both += holds @ holds.T
    similar = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(similar, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(similar, root, len(sets)).min(axis=1)
        if (lower == root).all():
            return root
        root = lower


def size_band(size: int, percent: int) -> int:
    """Similar sets are in the same band of sizes or in neighbouring ones."""
    return int(math.log(size) / math.log(100 / percent) + 1e-9) if percent < 100 else size


def part_keys(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Keys of a set among the sets of ``band`` and the one below, at least one of which every similar set has.

    Sets that are only similar to equal ones have none.
    """
    largest = math.floor((100 / percent) ** (band + 1) + 1e-6) if percent < 100 else band
    differing = 2 * largest * (100 - percent) // (100 + percent)  # most shingles that only one of two similar sets has
    if differing < 1:
        return np.zeros(0, dtype=np.uint64)
    parts = differing + 2 + differing // 10
    place = (mixed(shingles) % np.uint64(parts)).astype(np.int64)
    content = np.zeros(parts, dtype=np.uint64)
    np.add.at(content, place, mixed(shingles + np.uint64(1)))
    keys = mixed(mixed(content + np.arange(parts, dtype=np.uint64)) + np.uint64(band))
    filled = np.bincount(place, minlength=parts) > 0
    # Two similar sets agree on ``parts - differing`` parts or more. Only if all of those may be empty do empty ones count.
    return keys if parts - filled.sum() >= parts - differing else keys[filled]


def families_by_key(indexed: DataFrame) -> DataFrame:
    """``row, family`` of the sets that share keys, directly or through others. ``indexed``: ``node, key``, a node being
    twice the row, plus one where the set stands among those of the band above its own."""
    hubs = indexed.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    edges = indexed.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")).where("a <> b")
    return connected_components(edges).select(F.expr("node div 2").alias("row"), F.col("component").alias("family"))


def _from_whole_sets(
    docs: DataFrame, wanted: DataFrame, width: int, id_col: str, text_col: str, name: str, kind: str, made: Callable[[np.ndarray], object]
) -> DataFrame:
    """``wanted`` (``row, doc_id, text_hash, digest`` and others) with what ``made`` returns for each whole set.

    Texts are never shuffled. Wanted rows are broadcast, and if they are many, a part at a time.
    """
    others = [c for c in wanted.columns if c not in ("doc_id", "text_hash", "digest")]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A few texts at a time, so that no more sets than theirs are held."""
        hashes = word_hashes()
        for batch in batches_of_task(batches):
            start = 0
            for group in text_groups(batch["text"]):
                part = batch.slice(start, len(group))
                start += len(group)
                sets = [shingle_set(text, width, hashes) for text in group]
                right = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() == d for s, d in zip(sets, part["digest"].to_pylist(), strict=True)]
                values = pa.array([made(s) for s in sets], pa.binary() if kind == "binary" else pa.list_(pa.int64()))
                yield part.select(others).append_column(name, values).filter(pa.array(right, pa.bool_()))

    text = utf8(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    # Rows may repeat an identifier, or have none, with another text. The hash keeps most of those apart, the digest all.
    same = F.expr("t.doc_id <=> m.doc_id AND t.text_hash = m.text_hash")
    rounds = max(1, -(-wanted.count() // BROADCAST_ROWS))
    turn = F.pmod(F.xxhash64("row"), F.lit(rounds))
    met = [texts.alias("t").join(F.broadcast(wanted.where(turn == i)).alias("m"), same).select(*others, "digest", "text") for i in range(rounds)]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.select(others).schema)
    return reduce(DataFrame.unionByName, met).mapInArrow(whole, f"{types}, {name} {kind}")


def _needed_keys(found: DataFrame, members: DataFrame) -> DataFrame:
    """``node, key`` for ``families_by_key``. ``found``: ``row, keys``, the first two of which are the set's band and how many
    of the others it has there; ``members``: ``family, row``.

    Sets of one band meet there. Keys of the band above only serve to meet sets of that band, so a set whose families
    have none does without them.
    """
    placed = members.join(found.select("row", F.col("keys")[0].alias("band")), "row")
    bands = bounded_broadcast(placed.groupBy("family").agg(F.collect_set("band").alias("bands")), BROADCAST_ROWS)
    higher = placed.join(bands, "family").groupBy("row").agg(F.max(F.array_contains("bands", F.col("band") + 1)).alias("higher"))
    own = F.col("keys")[1].cast("int")
    needed = F.slice("keys", F.lit(3), F.when(F.col("higher"), F.size("keys") - 2).otherwise(own))
    keys = found.join(higher, "row").select("row", own.alias("own"), F.posexplode(needed).alias("place", "key"))
    return keys.select((F.col("row") * 2 + (F.col("place") >= F.col("own")).cast("long")).alias("node"), "key")


def _smaller_families(docs: DataFrame, members: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``members`` with its large families taken apart, and each family once."""
    large = written(members.groupBy("family").count().where(F.col("count") > SETS_PER_BLOCK).select("family"), "large-families")
    if not large.isEmpty():
        sets = written(members.join(F.broadcast(large), "family", "left_semi").drop("family").distinct(), "large-members")

        def keys(shingles: np.ndarray) -> np.ndarray:
            """The set's band, how many keys it has there, those keys, and the ones in the band above."""
            band = size_band(len(shingles), percent)
            own, above = (part_keys(shingles, band + up, percent).view(np.int64) for up in (0, 1))
            return np.concatenate([[band, len(own)], own, above])

        found = written(_from_whole_sets(docs, sets, width, id_col, text_col, "keys", "array<bigint>", keys), "part-keys")
        placed = _needed_keys(found, members.join(F.broadcast(large), "family").select("family", "row"))
        apart = families_by_key(written(placed, "parts"))
        apart = sets.join(apart.withColumn("family", -1 - F.col("family")), "row")
        members = members.join(F.broadcast(large), "family", "left_anti").unionByName(apart)
    members = written(members, "candidates")
    # Sets of one band often meet twice, in their own band and in the one above.
    alike = [F.count("*").alias("sets"), F.min("row").alias("lowest"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("rows")]
    once = members.groupBy("family").agg(*alike).groupBy("sets", "lowest", "rows").agg(F.min("family").alias("family"))
    return members.join(once.select("family", "sets"), "family")


def verified_links(docs: DataFrame, members: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``a, b``: each member and the first one it is linked with in its block. ``members``: ``row, doc_id, text_hash, digest, family``."""
    members = _smaller_families(docs, written(members, "members"), width, percent, id_col, text_col)
    # Large families are dealt to blocks, and every two blocks of a family meet in one task.
    placed = members.withColumn("blocks", F.ceil(F.col("sets") / SETS_PER_BLOCK)).withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
    places = F.collect_list(F.struct("family", "blocks", "block")).alias("places")
    placed = written(placed.groupBy("row", "doc_id", "text_hash", "digest").agg(places), "placed")
    tasks = max(1, (placed.agg(F.sum(F.size("places"))).first()[0] or 0) // SETS_PER_BLOCK)
    found = (
        _from_whole_sets(docs, placed, width, id_col, text_col, "shingles", "binary", np.ndarray.tobytes)
        .select("row", "shingles", F.inline("places"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family")))
    )

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, family in rows.drop_duplicates(["family", "row"]).sort_values("row").groupby("family"):
            nodes = family["row"].to_numpy()
            root = linked([np.frombuffer(s, dtype=np.uint64) for s in family["shingles"]], percent)
            edges.append(pd.DataFrame({"a": nodes, "b": nodes[root]}))
        return_memory()
        return pd.concat(edges)

    pairs = found.select("task", "low", "high", "row", "family", "shingles").groupBy("task", "low", "high").applyInPandas(compared, "a long, b long")
    return pairs.where("a <> b")


def group_similar(
    docs: DataFrame, sketches: DataFrame, families: Callable[[DataFrame], DataFrame], width: int, percent: int, id_col: str, text_col: str
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``sketches``: the smallest identifier that links reach.

    ``sketches`` holds ``row, doc_id, text_hash, size, digest`` of every text, the digest being that of its set.
    ``families`` gets one row of it for each distinct set and returns ``row, family``: sets that may be similar
    must share a family. A text without identifier is named by one that has the same set or a link.
    """
    # A row without identifier stands for its set only if all rows of the set have none.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "text_hash")).alias("first")
    equal = sketches.where("size > 0").groupBy("digest").agg(first, F.count("*").alias("texts"))
    equal = written(equal.select("digest", "first.doc_id", "first.row", "first.text_hash", "texts"), "sets")
    repeated = bounded_broadcast(equal.where("texts > 1"), BROADCAST_ROWS).select("digest", F.col("row").alias("kept"))
    copies = sketches.select("row", "digest").join(repeated, "digest").where("row <> kept").select("row")
    sets = sketches.where("size > 0").join(bounded_broadcast(copies, BROADCAST_ROWS), "row", "left_anti")

    members = equal.join(families(sets), "row").select("row", "doc_id", "text_hash", "digest", "family")
    groups = connected_components(verified_links(docs, members, width, percent, id_col, text_col))

    joined = equal.join(groups, equal["row"] == groups["node"], "left").select("digest", "doc_id", "texts", F.coalesce("component", "row").alias("group"))
    lowest = joined.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("sets"))
    linked_sets = joined.join(lowest, "group").where("texts > 1 OR sets > 1").select("digest", "component_id")
    found = sketches.select("doc_id", "size", "digest").join(bounded_broadcast(written(linked_sets, "groups"), BROADCAST_ROWS), "digest", "left")
    component = F.when(F.col("size") > 0, F.col("component_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce(component, "doc_id").alias("component_id"))
