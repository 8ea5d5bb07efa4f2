"""Price series on small invented tables, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import T0, table_rows

from marketlake.operators import catalog, prices, quotes


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_price_trends(spark):
    rows = [{"date": day(n), "share_code": "A", "closing_vwap": n + 1} for n in range(20)]
    rows += [{"date": day(400), "share_code": "A", "closing_vwap": 5}, {"date": day(1), "share_code": "A2", "closing_vwap": 0}]
    rows += [{"date": day(2), "share_code": "A2", "closing_vwap": 3}, {"date": day(3), "share_code": "A2"}]
    got = {(r.share_code, r.date): tuple(r)[3:] for r in prices.stock_price_trends(table_rows(spark, rows)).collect()}
    assert got["A", day(0)] == (None, None, Decimal(1), Decimal(1))
    assert got["A", day(1)] == (1.0, None, Decimal(2), Decimal(1))
    assert got["A", day(19)][1:] == (10.5, Decimal(20), Decimal(1))
    assert got["A", day(400)] == (-0.75, 10.7, Decimal(5), Decimal(5))
    assert got["A2", day(2)] == (None, None, Decimal(3), Decimal(0))
    assert len(got) == 23


def test_monthly_bars(spark):
    rows = [
        {"date": day(0), "share_code": "A", "total_shares_traded": 0},
        {"date": day(1), "share_code": "A", "closing_vwap": 3, "total_shares_traded": 5, "source_file": "api:quotefeed:2024-01-02"},
        {"date": day(2), "share_code": "A", "closing_vwap": 2},
        {"date": day(40), "share_code": "A", "source_file": "f.csv"},
    ]
    got = {r.month: tuple(r)[2:] for r in prices.monthly_price_bars(table_rows(spark, rows)).collect()}
    assert got[dt.date(2024, 1, 1)] == (Decimal(3), Decimal(3), Decimal(2), Decimal(2), Decimal(5), None, 1, True)
    assert got[dt.date(2024, 2, 1)] == (None, None, None, None, None, None, 0, False)


def test_closing_price_breaks(spark):
    rows = [
        {"date": day(0), "share_code": "A", "closing_vwap": 1, "source_file": "a"},
        {"date": day(1), "share_code": "A", "closing_vwap": 2, "prev_closing_vwap": 1, "source_file": "a"},
        {"date": day(4), "share_code": "A", "closing_vwap": 2, "prev_closing_vwap": "1.9999", "source_file": "b"},
        {"date": day(0), "share_code": "B", "closing_vwap": 9, "source_file": "a"},
        {"date": day(4), "share_code": "B", "closing_vwap": 9, "prev_closing_vwap": 1, "source_file": "a"},
    ]
    rows = [{k: Decimal(v) if k == "prev_closing_vwap" else v for k, v in r.items()} for r in rows]
    got = [tuple(r) for r in prices.closing_price_breaks(table_rows(spark, rows)).collect()]
    assert got == [(day(4), "A", day(1), Decimal("1.9999"), Decimal(2), Decimal("-0.0001"), "b", "a")]


def test_sync_plan_and_bytes(spark):
    local = spark.createDataFrame(
        [("2024/a.csv", 10), ("2024/b.csv", 5), ("2024/c/d.csv", 7), ("top.csv", 3), ("2024/.x.csv", 9), ("2024/n.txt", 9), ("2024/U.CSV", 9)],
        "rel_path string, size long",
    )
    objects = spark.createDataFrame([("historical/2024/a.csv", 10), ("historical/2024/b.csv", 6)], "key string, size long")
    plan = {r.rel_path: r.action for r in catalog.plan_file_sync(local, objects).collect()}
    assert plan == {"2024/a.csv": "skip", "2024/b.csv": "upload", "2024/c/d.csv": "upload", "top.csv": "upload"}
    assert {tuple(r) for r in catalog.sync_upload_bytes(local, objects).collect()} == {("2024", 2, 12), (None, 1, 3)}


def test_arrival_delay_counts_every_landed_file(spark):
    landed = lambda hour, minute=0: dt.datetime(2024, 1, 4, hour, minute)
    rows = [("2024-01-04", landed(14), "[]"), ("2024-01-04", landed(16, 30), "broken"), ("2024-1-4", landed(17), "[]"), ("2024-02-31", T0, "[]")]
    snapshots = spark.createDataFrame(rows, "trade_date string, landed_at timestamp, body string")
    assert [tuple(r) for r in quotes.snapshot_arrival_delay(snapshots).collect()] == [(dt.date(2024, 1, 4), 2, -1.0, 1.5)]


def test_panel_carries_the_last_close_forward(spark):
    rows = [
        {"date": day(0), "share_code": "A", "total_shares_traded": 7},
        {"date": day(1), "share_code": "A", "closing_vwap": 3},
        {"date": day(4), "share_code": "A"},
        {"date": day(2), "share_code": "B", "closing_vwap": 9},
    ]
    got = prices.daily_price_panel(table_rows(spark, rows)).orderBy("share_code", "date").collect()
    assert [tuple(r) for r in got] == [
        (day(0), "A", True, None, None, Decimal(7)),
        (day(1), "A", True, Decimal(3), day(1), None),
        (day(2), "A", False, Decimal(3), day(1), None),
        (day(4), "A", True, Decimal(3), day(1), None),
        (day(2), "B", True, Decimal(9), day(2), None),
    ]


def test_top_movers(spark):
    moves = [("A", 11, 1, 5), ("B", 22, 2, 6), ("C", 22, 2, None), ("D", 1, 1, 1), ("E", 8, -2, 1), ("F", 5, 0, 1), ("G", None, 1, 1), ("H", 13, 1, 1)]
    rows = [{"date": day(0), "share_code": c, "closing_vwap": p, "price_change": d, "total_value_traded": v} for c, p, d, v in moves]
    got = prices.daily_top_movers(table_rows(spark, rows), size=3).orderBy("side", "rank").collect()
    assert [(r.side, r["rank"], r.share_code, r.change_pct) for r in got] == [
        ("gainer", 1, "B", Decimal(10)), ("gainer", 2, "A", Decimal(10)), ("gainer", 3, "C", Decimal(10)), ("loser", 1, "E", Decimal(-20)),
    ]
