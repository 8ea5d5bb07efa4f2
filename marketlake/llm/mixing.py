"""Mixing document sources to target weights.

Each source's documents are dealt to shards and laid end to end in a seeded order, cut into blocks of
equally many words. Highest quotients (Sainte-Lague) allocate the mix's blocks first to sources by
target, then to each source's shards by size; a shard takes its quota by repeating all its blocks
evenly and drawing the rest by seed. Only one row per source reaches the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import batches_of_task, read_table, utf8, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 128
DOCUMENTS_PER_SHARD = 10_000
SEED = 17


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by highest quotients ``votes / (2 * seats held + 1)``, none above its ``most``.

    Ties go to the earlier party. Seats that no party may take stay empty.
    """
    votes, most = np.asarray(votes, dtype=float), np.asarray(most, dtype=np.int64)
    low, high = 0.0, float(votes.sum()) * 2 + 1
    taken = lambda price: np.minimum(np.floor(votes / price + 0.5), most).astype(np.int64)
    for _ in range(80):  # a price per seat at which slightly too few are bought; the last ones go one by one
        price = (low + high) / 2
        low, high = (price, high) if taken(price).sum() > seats else (low, price)
    held = taken(high)
    queue = [(-votes[i] / (2 * held[i] + 1), i) for i in np.flatnonzero((votes > 0) & (held < most)).tolist()]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> list[float]:
    """Words each source should give: the sum of all sizes shared by weight, none above ``most_repeats``
    times its size; what is above goes to the others by weight."""
    shares = [weights[i % len(weights)] for i in range(len(sizes))]
    found, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(shares[i] for i in open_)
        full = {i for i in open_ if unit * shares[i] > most_repeats * sizes[i]}
        for i in full or open_:
            found[i] = float(most_repeats * sizes[i]) if full else unit * shares[i]
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


def taken_words(sizes: np.ndarray, blocks: int, quota: int, seed: list[int]) -> np.ndarray:
    """Words taken of each document of a shard when ``quota`` of its ``blocks`` equal blocks are taken."""
    ends = np.cumsum(sizes)
    if not blocks:
        return np.zeros(len(sizes), dtype=np.int64)
    repeats = np.full(blocks, quota // blocks)
    repeats[np.random.default_rng(seed).permutation(blocks)[: quota % blocks]] += 1
    edges = np.arange(blocks + 1) * int(ends[-1]) // blocks
    before = np.r_[0, np.cumsum(repeats * np.diff(edges))]
    block = np.minimum(np.searchsorted(edges, ends, side="right") - 1, blocks - 1)
    until = before[block] + repeats[block] * (ends - edges[block])
    return np.diff(np.r_[0, until])


def word_counts(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``doc_id, source, size``: the number of words of every text."""

    @F.arrow_udf("long")
    def words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches_of_task(batches):
            yield pa.array([len(text.as_py().split()) for text in texts], pa.int64())

    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), words(utf8(F.col(text_col))).alias("size")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources in code-point order, null last, take the ``weights`` in turn. Returns ``doc_id, source, size,
    source_size, target, taken``, one row per input row; ``taken`` counts repeats and is at most
    ``most_repeats`` times ``size``. Null and empty texts have size 0 and give nothing. Rows that repeat an
    identifier are separate documents. Runs with the same rows and seed agree. Other columns of the input
    are not carried and may have any name.
    """
    spark = docs.sparkSession
    sized = written(word_counts(docs, id_col, text_col, source_col), "sizes")
    stats = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    stats.sort(key=lambda r: (r.source is None, r.source or ""))
    wanted = targets([r.size for r in stats], weights, most_repeats)
    catalog = spark.createDataFrame(
        [(r.source, i, r.size, t, -(-r.documents // documents_per_shard)) for i, (r, t) in enumerate(zip(stats, wanted, strict=True))],
        "source string, source_no int, source_size long, target double, shards long",
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = (
        sized.alias("d")
        .join(catalog.alias("c"), F.expr("d.source <=> c.source"))
        .select("doc_id", "d.source", "size", "source_no", "source_size", "target", "shards")
        # Rows that repeat an identifier meet in one shard, where their sizes decide the order.
        .withColumn("shard", F.pmod(order, F.col("shards")))
    )
    blocks = F.when(F.col("words") > 0, F.greatest(F.lit(1), F.round(F.col("words") / block_words))).otherwise(0).cast("long")
    cells = (
        dealt.groupBy("source_no", "shard", "source_size", "target").agg(F.sum("size").alias("words")).withColumn("blocks", blocks)
    )
    by_source = {r.source_no: r.blocks for r in cells.groupBy("source_no").agg(F.sum("blocks").alias("blocks")).collect()}
    held = np.array([by_source.get(i, 0) for i in range(len(stats))], dtype=np.int64)
    # A source's target in blocks of its own mean length.
    votes = np.array([t * n / r.size if r.size else 0.0 for t, n, r in zip(wanted, held, stats, strict=True)])
    quotas = apportion(votes, round(float(votes.sum())), held * most_repeats).tolist()

    def shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        counts = shards["blocks"].to_numpy()
        shards["quota"] = apportion(counts, quotas[int(shards["source_no"].iloc[0])], counts * most_repeats)
        return shards[["source_no", "shard", "blocks", "quota"]]

    shares = cells.groupBy("source_no").applyInPandas(shard_quotas, "source_no int, shard long, blocks long, quota long")

    def take(key: tuple, rows: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id", "size"])
        rows["taken"] = taken_words(
            rows["size"].to_numpy(), int(share["blocks"].iloc[0]), int(share["quota"].iloc[0]), [seed, *map(int, key)]
        )
        return rows[["doc_id", "source", "size", "source_size", "target", "taken"]]

    id_type = sized.schema["doc_id"].dataType.simpleString()
    return (
        # Identifiers travel as text: pandas would turn a column of numbers with a null into inexact floats.
        dealt.withColumns({"order": order, "doc_id": F.col("doc_id").cast("string")})
        .groupBy("source_no", "shard")
        .cogroup(shares.groupBy("source_no", "shard"))
        .applyInPandas(take, "doc_id string, source string, size long, source_size long, target double, taken long")
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sources(read_table(spark, base_dir, "documents"))
