"""Share-code repair: survivor rule, idempotence and verification."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import table_rows

from marketlake.operators import repair

CASES = [
    ([("*GCB*", 10)], "*GCB*"),
    ([("*GCB*", 10), ("GCB", 5)], "*GCB*"),
    ([("*GCB*", 5), ("GCB", 10)], "GCB"),
    ([("gcb", 10), ("GCB", 10)], "gcb"),
    ([("gcb", None), ("GCB", 0)], "gcb"),
    ([("gcb", 1), ("*GCB*", 9), ("GCB", 5)], "*GCB*"),
    ([("gcb", 7), ("*GCB*", 9)], "*GCB*"),
    ([("GCB\t", 3), (" gcb", 3)], " gcb"),
]


@pytest.mark.parametrize("rows, survivor", CASES)
def test_survivor(spark, rows, survivor):
    day = dt.date(2024, 1, 2)
    table = table_rows(spark, [
        {"date": day, "share_code": code, "total_value_traded": value, "source_file": f"f{i}.csv"}
        for i, (code, value) in enumerate(rows)
    ])
    out = repair.repair_share_codes(table).collect()
    assert len(out) == 1 and out[0].share_code == "GCB"
    expected = [i for i, (code, _) in enumerate(rows) if code == survivor][0]
    assert out[0].source_file == f"f{expected}.csv"
    if len(rows) > 1:
        members = repair.find_code_collisions(table).collect()
        assert sum(m.survives for m in members) == 1
        assert [m.share_code for m in members if m.survives] == [survivor]


def test_repair_is_idempotent_and_clean(spark, medium_dir):
    from marketlake.sources import MarketTables

    table = MarketTables(spark, medium_dir).eod_prices()
    once = repair.repair_share_codes(table)
    twice = repair.repair_share_codes(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert repair.residual_dirty_codes(once).count() == 0
    from pyspark.sql import functions as F

    from marketlake.functions import normalize_code

    keys = table.select("date", normalize_code(F.col("share_code")).alias("c")).distinct().count()
    assert once.count() == keys


def test_empty_code_is_kept(spark):
    table = table_rows(spark, [{"date": dt.date(2024, 1, 2), "share_code": "***", "total_value_traded": 1}])
    assert [r.share_code for r in repair.repair_share_codes(table).collect()] == [""]
