"""Approximate nearest neighbours by cross-polytope hashing.

A table rotates all unit vectors at random and files each under the signed axis it lies closest to.
Rotations are products of random sign flips and fast Hadamard transforms. Queries look into the cells of
their closest axes in every table, and what they find there is ranked by exact distance on the original
vectors. Several tables with several probes each find nearly all true neighbours; a query that finds too
few vectors gets every cell of one table, which together hold all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .corpus import read_table, written

NEIGHBOURS = 10
TABLES = 8
PROBES = 14
VECTORS_PER_CELL = 4096
SEED = 29


def rotated(vectors: np.ndarray, table: int, seed: int = SEED) -> np.ndarray:
    """Unit vectors, padded to a power of two, after the table's pseudo-rotation."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    flips = np.random.default_rng([seed, table, size]).choice([-1.0, 1.0], (3, size))
    for signs in flips:
        turned *= signs
        step = 1
        while step < size:
            pairs = turned.reshape(len(turned), -1, 2, step)
            turned = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2)
            turned = turned.reshape(-1, size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def closest_axes(vectors: np.ndarray, table: int, count: int, seed: int = SEED) -> np.ndarray:
    """Numbers of the ``count`` signed axes closest to each vector: ``i`` for axis ``i``, ``i + size`` for its opposite."""
    turned = rotated(vectors, table, seed)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :count]


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> list[tuple[int, int, float]]:
    """Each query's ``count`` nearest other vectors as ``(query_id, vec_id, distance)``, ties to the smaller id."""
    found = []
    squares = (vectors**2).sum(axis=1)
    for at in range(0, len(queries), 256):
        block, block_ids = queries[at : at + 256], query_ids[at : at + 256]
        rough = squares + (block**2).sum(axis=1)[:, None] - 2 * block @ vectors.T
        rough[block_ids[:, None] == ids] = np.inf
        kept = min(count, len(ids))
        edge = np.partition(rough, kept - 1, axis=1)[:, kept - 1]
        # The product's rounding may change places near the edge; exact distances decide there.
        slack = 1e-9 * (squares.max() + (block**2).sum(axis=1))
        for i, row in enumerate(rough):
            near = np.flatnonzero((row <= edge[i] + slack[i]) & (row < np.inf))
            exact = np.sqrt(((vectors[near] - block[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:count]
            found += [(int(block_ids[i]), int(ids[near[j]]), float(exact[j])) for j in best]
    return found


def _cells(vectors: DataFrame, tables: range, probes: int | None, seed: int) -> DataFrame:
    """``vectors`` once for each table and probed cell, with ``cell`` numbering both; all cells if ``probes`` is None."""

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        lengths = np.asarray(column.value_lengths())
        out: list[list[int]] = [[] for _ in lengths]
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            rows = np.asarray(column.take(pa.array(at)).flatten(), dtype=np.float64).reshape(len(at), length)
            size = 1 << max(1, (int(length) - 1).bit_length())
            for table in tables:
                axes = closest_axes(rows, table, probes or 2 * size, seed)
                for i, found in zip(at, axes + table * 2 * size, strict=True):
                    out[i] += found.tolist()
        return pa.array(out, pa.list_(pa.int32()))

    return vectors.withColumn("cell", F.explode(cells("vector")))


def _search(queries: DataFrame, vectors: DataFrame, tables: range, probes: int | None, count: int, seed: int) -> DataFrame:
    """``query_id, vec_id, score`` found in the cells that each query probes."""
    filed = _cells(vectors, tables, 1, seed).withColumn("length", F.size("vector"))
    sizes = filed.groupBy("length", "cell").count()
    parts = sizes.select("length", "cell", F.ceil(F.col("count") / VECTORS_PER_CELL).alias("parts"))
    # A full cell is dealt to several tasks; each of its queries goes to all of them.
    filed = filed.join(F.broadcast(parts), ["length", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    asked = (
        _cells(queries, tables, probes, seed)
        .withColumn("length", F.size("vector"))
        .join(F.broadcast(parts), ["length", "cell"])
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )

    def ranked(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        sides = [np.stack(side["vector"].to_numpy()).astype(np.float64) for side in (asking, there)]
        found = nearest(sides[0], asking["id"].to_numpy(), sides[1], there["id"].to_numpy(), count)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["length", "cell", "part"]
    return (
        asked.select(*keys, "id", "vector")
        .groupBy(*keys)
        .cogroup(filed.select(*keys, "id", "vector").groupBy(*keys))
        .applyInPandas(ranked, "query_id long, vec_id long, score double")
    )


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    count: int = NEIGHBOURS,
    tables: int = TABLES,
    probes: int = PROBES,
    seed: int = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``count`` nearest vectors found for every row where ``is_query`` holds, by Euclidean distance.

    Returns ``query_id, rank, vec_id, score``; ranks start at 1 and ties go to the smaller identifier. A
    query has fewer rows only if fewer other vectors exist. Vectors that are null, zero, or hold a null or
    non-finite number take no part, and vectors are compared with those of their own length. Of rows that
    repeat an identifier and vector one counts. Other columns of the input may have any name.
    """
    numbers = F.col(vector_col).cast("array<double>")
    valid = (
        F.col(id_col).isNotNull()
        & numbers.isNotNull()
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(numbers, lambda x: x != 0)
    )
    usable = embeddings.where(F.coalesce(valid, F.lit(False)))
    columns = [F.col(id_col).cast("long").alias("id"), numbers.alias("vector")]
    # Of equal vectors only the smallest identifiers can be among the nearest, one more than asked for
    # since a query is not its own neighbour. This also keeps one very common vector from filling a cell.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = written(usable.select(*columns).distinct().withColumn("place", place).where(F.col("place") <= count + 1).drop("place"), "vectors")
    queries = written(usable.where(is_query).select(*columns).distinct(), "queries")
    found = written(_search(queries, indexed, range(tables), probes, count, seed), "neighbours")
    there = found.groupBy("query_id").agg(F.countDistinct("vec_id").alias("there"))
    short = queries.join(there, queries["id"] == there["query_id"], "left").where(F.coalesce("there", F.lit(0)) < count).select("id", "vector")
    rest = _search(written(short, "short-queries"), indexed, range(1), None, count, seed)
    return _best(found.unionByName(rest), count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings of every hundredth vector."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
