"""Scalar functions on small hand-made inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake import schema as S
from marketlake.functions import (
    clean_export_code,
    normalize_code,
    parse_dayfirst_date,
    parse_grouped_number,
    parse_plain_number,
    parse_trade_date,
    parse_unbounded_number,
    traded_value,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_code(spark):
    got = _one(spark, ["**MTNGH**", "mtngh", "SCB PREF", "***", "\tgcb  ", "*scb pref*", None], normalize_code)
    assert got == ["MTNGH", "MTNGH", "SCBPREF", "", "GCB", "SCBPREF", None]


def test_normalize_code_is_idempotent(spark):
    raw = ["**a b**", " x\t", "Ab*C", "", "　z "]
    once = _one(spark, raw, normalize_code)
    assert _one(spark, once, normalize_code) == once


def test_export_code_sentinels(spark):
    got = _one(spark, [None, " None ", "n/a", "-", "*-*", "NA", "nan", "NULL", "", "**gcb**"], clean_export_code)
    assert got == ["", "", "", "", "-", "", "", "", "", "GCB"]


def test_grouped_numbers(spark):
    got = _one(spark, ["1,234.5", "1e3", "-", "(0.05)", "1 000", " 2.5 ", "NaN", "inf", "1.23455"],
               lambda c: parse_grouped_number(c, S.PRICE_TYPE))
    assert got == [Decimal("1234.5"), Decimal("1000"), None, None, None, Decimal("2.5"), None, None, Decimal("1.2346")]


def test_grouped_number_overflow_is_null(spark):
    assert _one(spark, ["123456789", "99999999.99994"], lambda c: parse_grouped_number(c, S.PRICE_TYPE)) == [
        None,
        Decimal("99999999.9999"),
    ]


def test_plain_numbers(spark):
    got = _one(spark, ["2.5", "1,234.5", "x", "true", "1E-2"], lambda c: parse_plain_number(c, S.PRICE_TYPE))
    assert got == [Decimal("2.5"), None, None, None, Decimal("0.01")]


def test_dayfirst_dates(spark):
    got = _one(
        spark,
        ["3/4/2024", "03/04/24", "3-Apr-2024", "3-apr-24", "2024-04-03", "2024-04-03 00:00:00", " 03/04/2024\t",
         "31/02/2024", "04/13/2024", "45123", "", None],
        parse_dayfirst_date,
    )
    day = dt.date(2024, 4, 3)
    assert got == [day, day, day, day, day, day, day, None, None, None, None, None]


def test_trade_dates(spark):
    got = _one(spark, ["2025-03-04", "20250304", "2025-3-4", "2025-02-31"], parse_trade_date)
    assert got == [dt.date(2025, 3, 4), None, None, None]


def test_traded_value_is_exact(spark):
    pairs = [("1.55", "200"), ("0.03125", "1"), (None, "5"), ("2.5", None), ("1e-9", "1e12"), ("1.123456789", "1000000"),
             ("-2.5", ".5"), (" 3. ", "2"), ("x", "2"), ("1", "1,000")]
    df = spark.createDataFrame(pairs, "p string, v string")
    value = traded_value(F.col("p"), F.col("v"), S.VOLUME_TYPE)
    want = ["310", "0.0313", None, None, "1000", "1123456.789", "-1.25", "6", None, None]
    assert [r[0] for r in df.select(value).collect()] == [w and Decimal(w) for w in want]


def test_numbers_beyond_any_type_stay_out_of_range(spark):
    got = _one(spark, ["1e35", "-1e40", "1,234.5", "x", None], parse_unbounded_number)
    assert got[0] > 10**16 and got[1] < -(10**16) and got[2:] == [Decimal("1234.5"), None, None]


def test_traded_value_of_numbers_of_any_length(spark):
    rows = [
        ("1.23456789012345678901", "1000000.0000000000000", "1234567.8901"),
        ("1e99999999999", "2", None),
        ("9" * 60 + "e-58", "1." + "1" * 50, "111.1111"),
        ("0.00005", "-1", "-0.0001"),
        ("1e20", "1e-12", "100000000.0000"),
        ("1e10", "1e10", None),
        ("000.0", "5", "0.0000"),
        (None, "1", None),
        ("1", "1,0", None),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "price string, volume string")
    got = [r[0] for r in df.select(traded_value(F.col("price"), F.col("volume"), S.VOLUME_TYPE)).collect()]
    assert got == [None if r[2] is None else Decimal(r[2]) for r in rows]
