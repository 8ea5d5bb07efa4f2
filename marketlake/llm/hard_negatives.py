"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Scores are whole numbers, inner products of vectors scaled and rounded down, so ties and windows are exact.
Anchors meet all rows in blocks. A block first gives each anchor's best rows of its own label, from which its
positives follow. Then it gives, for the score window below each positive, the first rows of other labels;
no later one of the block can be asked for. What is left is shuffled once with keys of anchor, descending
score and identifier, sorted within partitions, and read as a stream: a positive opens its window, and rows
of other labels go to every open window they fall into. No task holds the rows of an anchor.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .corpus import read_table, written

POSITIVES = 5
NEGATIVES = 10
# A negative scores at least and at most so many hundredths of its positive.
LOWEST, HIGHEST = 30, 90
SCALE = 256
ANCHORS_PER_GROUP = 2048
ROWS_PER_BLOCK = 8192
SCORES_AT_ONCE = 1 << 21

_NONE = np.int64(-(1 << 62))
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _numbers(table: pa.Table, scale: int) -> np.ndarray:
    """The table's vectors, one per row, as whole numbers."""
    flat = np.asarray(table["vector"].combine_chunks().flatten(), dtype=np.float64)
    return np.floor(scale * flat).reshape(len(table), -1)


def first_columns(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row, ties to the left."""
    width = scores.shape[1]
    order = np.where(allowed, scores * width + np.arange(width)[::-1], _NONE)
    count = min(count, width)
    columns = np.argpartition(order, width - count, axis=1)[:, width - count :].ravel()
    rows = np.repeat(np.arange(len(scores)), count)
    there = order[rows, columns] != _NONE
    return rows[there], columns[there]


def _met(anchors: DataFrame, rows: DataFrame, keys: list[str], scale: int, choose: Callable[[np.ndarray, pa.Table, pa.Table], list]) -> DataFrame:
    """``anchor, id, score`` that ``choose`` takes from the scores of each group of anchors with each block of rows.

    Only anchors and rows with equal ``keys`` meet.
    """
    groups = max(1, -(-anchors.count() // ANCHORS_PER_GROUP))
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    there = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("group", F.col("group").cast("long"))

    def scored(asking: pa.Table, found: pa.Table) -> pa.Table:
        result = [(np.zeros(0, np.int64),) * 3]
        if len(asking) and len(found):
            found = found.sort_by("id")
            left, right = _numbers(asking, scale), _numbers(found, scale)
            if np.abs(left).max() * np.abs(right).max() * left.shape[1] * len(found) >= 2**62:
                raise ValueError("vectors are too large for exact whole-number scores")
            ids = found["id"].to_numpy()
            step = max(1, SCORES_AT_ONCE // len(found))
            for at in range(0, len(asking), step):
                part = asking.slice(at, step)
                scores = (left[at : at + step] @ right.T).astype(np.int64)
                own = part["id"].to_numpy()
                for rows, columns in choose(scores, part, found):
                    result.append((own[rows], ids[columns], scores[rows, columns]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*result)], ["anchor", "id", "score"])

    on = ["length", *keys, "group", "block"]
    return asked.groupBy(*on).cogroup(there.groupBy(*on)).applyInArrow(scored, "anchor long, id long, score long")


def _codes(asking: pa.Table, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The labels of both sides as numbers."""
    codes = pa.chunked_array([*asking["label"].chunks, *found["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[: len(asking)], codes[len(asking) :]


def negatives_in_windows(records: Iterable[tuple[tuple, None]], count: int, lowest: int, highest: int) -> Iterator[tuple]:
    """Negatives of every positive from keys ``(anchor, -score, is_negative, id)`` in ascending order.

    A negative never scores above its positive, so the positive has opened its window before. Only the open
    windows of one anchor are held.
    """
    anchor, windows = None, []
    for (at, below, is_negative, row), _ in records:
        score = -below
        if at != anchor:
            anchor, windows = at, []
        if not is_negative:
            windows.append([row, score, 0])
            continue
        windows = [w for w in windows if w[2] < count and (100 * score >= lowest * w[1])]
        for window in windows:
            positive, positive_score, _ = window
            if 100 * score <= highest * positive_score:
                window[2] += 1
                yield anchor, positive, window[2], row, positive_score, score


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives for every positive of the rows where ``is_anchor`` holds.

    Each vector component ``x`` becomes ``floor(scale * x)``; a score is the inner product of two vectors, ties
    go to the smaller identifier. An anchor's positives are the ``positives`` best other rows of its label, and
    a positive's negatives the first ``negatives`` rows of other labels that score between ``lowest`` and
    ``highest`` hundredths of it, which may not exceed 100. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. A positive below zero has no negatives. Rows without identifier, label or
    vector, or with a null or non-finite component, take no part. Vectors meet those of their own length. Of rows that
    repeat an identifier, the one with the smallest label and vector counts. Scores beyond 2^48 or so fail. An
    empty table gives no rows, and other columns may have any name.
    """
    if not 0 <= lowest <= highest <= 100:
        raise ValueError("windows must lie between 0 and 100 hundredths of a positive")
    spark = embeddings.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    valid = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0)
    chosen = embeddings.where(F.coalesce(valid, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")
    )
    rows = chosen.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    rows = written(rows.withColumn("length", F.size("vector")), "labelled-vectors")
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    def best(scores: np.ndarray, asking: pa.Table, found: pa.Table) -> list:
        return [first_columns(scores, asking["id"].to_numpy()[:, None] != found["id"].to_numpy(), positives)]

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    opened = _met(anchors, rows, ["label"], scale, best).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    opened = written(opened.drop("place"), "positives")

    def close(scores: np.ndarray, asking: pa.Table, found: pa.Table) -> list:
        own, other = _codes(asking, found)
        differs = own[:, None] != other
        taken = np.zeros(scores.shape, dtype=bool)
        tops = asking["tops"].to_pylist()
        for n in range(max(map(len, tops))):
            top = np.array([t[n] if n < len(t) else -1 for t in tops])[:, None]  # below zero nothing fits
            taken[first_columns(scores, differs & (100 * scores >= lowest * top) & (100 * scores <= highest * top) & (top >= 0), negatives)] = True
        return [np.nonzero(taken)]

    tops = opened.groupBy("anchor").agg(F.sort_array(F.collect_set("score")).alias("tops"))
    asking = written(anchors.join(tops, anchors["id"] == tops["anchor"]).drop("anchor"), "anchors")
    scored = opened.withColumn("negative", F.lit(False)).unionByName(_met(asking, rows, [], scale, close).withColumn("negative", F.lit(True)))

    keyed = scored.select("anchor", "score", "negative", "id").rdd.map(lambda r: ((r[0], -r[1], r[2], r[3]), None))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionAndSortWithinPartitions(partitions, lambda key: zlib.crc32(b"%d" % key[0]))
    mined = ordered.mapPartitions(lambda records: negatives_in_windows(records, negatives, lowest, highest))
    return spark.createDataFrame(mined, _MINED, verifySchema=False)


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh label is off by one, as noise to train against."""
    embeddings = read_table(spark, base_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(embeddings.withColumn("label", noisy), F.col("vec_id") % 100 == 0)
