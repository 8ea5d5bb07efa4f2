"""Hard negatives against a brute-force search. All vectors are invented."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import hard_negatives
from marketlake.llm.hard_negatives import mine_hard_negatives, negatives_in_windows


def by_hand(rows: list[tuple[int, np.ndarray, int]], anchors: set[int]) -> set[tuple]:
    found = set()
    whole = {i: np.floor(256 * v).astype(int) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    for a in anchors:
        ranked = sorted((-int(whole[a] @ whole[i]), i) for i in whole if i != a)
        for below, p in [r for r in ranked if labels[r[1]] == labels[a]][:5]:
            fits = [r for r in ranked if labels[r[1]] != labels[a] and 30 * -below <= 100 * -r[0] <= 90 * -below][:10]
            found |= {(a, p, n + 1, i, -below, -score) for n, (score, i) in enumerate(fits)}
    return found


@pytest.mark.parametrize("sizes", [(2048, 8192), (7, 60)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", sizes[0])
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", sizes[1])
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 4)).round(1)  # coarse, so that many scores tie
    vectors[100:300] = vectors[3]  # one vector holds a third of all rows
    vectors[50:60] = 0.0
    vectors[400:420] *= -1
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [1.0, None, 1.0, 1.0], 1), (1020, [math.nan] * 4, 2), (1030, [math.inf] * 4, 2), (1040, [9.0] * 4, None), (None, [9.0] * 4, 1), (1050, [9.0] * 3, 1), (1060, [], 1)]
    repeated = [(i, v.tolist(), label) for i, v, label in rows[:20]]
    table = spark.createDataFrame([*((i, v.tolist(), label) for i, v, label in rows), *odd, *repeated], "vec_id long, embedding array<double>, label int")
    got = mine_hard_negatives(table.withColumn("score", F.lit("x")).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == by_hand(rows, set(range(0, 600, 10)))


def test_empty_table_and_single_label(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(5)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_stream_gives_a_negative_to_every_open_window():
    keys = [(1, -100, False, 7), (1, -90, True, 2), (1, -80, False, 8), (1, -72, True, 3), (1, -29, True, 4), (1, -10, True, 5), (2, 0, False, 9), (2, 0, True, 1)]
    found = list(negatives_in_windows([(k, None) for k in keys], 2, 30, 90))
    assert found == [(1, 7, 1, 2, 100, 90), (1, 7, 2, 3, 100, 72), (1, 8, 1, 3, 80, 72), (1, 8, 2, 4, 80, 29), (2, 9, 1, 1, 0, 0)]
