"""Quote parsing and mapping, the two upsert rules, and their outcome counts."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from builders import snapshot_fixture, table_rows
from pyspark.sql import functions as F

from marketlake.operators import merge, quotes


def test_quarantine_and_parse(spark):
    snaps = snapshot_fixture(spark)
    tokens = quotes.tokenised_snapshots(snaps)
    faults = {r.path.split("=")[1]: r.fault for r in quotes.snapshot_quarantine(snaps, tokens).collect()}
    assert faults == {
        "20240105/0001.json": "bad_trade_date",
        "2024-01-05/0002.json": "invalid_json",
        "2024-01-05/0003.json": "not_an_array",
    }
    parsed = quotes.parse_quote_snapshots(tokens).orderBy("pos").collect()
    assert [r.pos for r in parsed] == list(range(6))
    assert (parsed[0].name, parsed[0].price, parsed[0].change) == ("**MTNGH**", "1.5", "0.0")
    assert parsed[1].change is None and parsed[4].name is None


def test_mapping_and_last_record_wins(spark):
    mapped = quotes.map_quote_records(quotes.tokenised_snapshots(snapshot_fixture(spark)))
    assert mapped.count() == 4
    last = {r.share_code: r for r in quotes.last_quote_per_code(mapped).collect()}
    assert set(last) == {"GCB", "MTNGH", "SCBPREF"}
    assert (last["GCB"].closing_vwap, last["GCB"].price_change, last["GCB"].total_value_traded) == (
        None, Decimal("-0.1"), None)
    assert (last["MTNGH"].closing_vwap, last["MTNGH"].total_value_traded) == (Decimal("1.55"), Decimal("31"))
    assert (last["SCBPREF"].price_change, last["SCBPREF"].total_value_traded) == (None, Decimal("0"))
    assert last["MTNGH"].source_file == "api:quotefeed:2024-01-04"


def test_tokeniser_matches_python_reader(spark, medium_dir):
    """Raw field texts equal those of Python's json with number literals kept as written."""
    from marketlake.sources import MarketTables

    snaps = MarketTables(spark, medium_dir).quote_snapshots()
    expected = set()
    for r in snaps.collect():
        try:
            doc = json.loads(r.body, parse_float=str, parse_int=str, parse_constant=str)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for pos, rec in enumerate(doc):
            rec = rec if isinstance(rec, dict) else {}
            text = []
            for f in ("name", "price", "change", "volume"):
                v = rec.get(f)
                text.append(None if v is None else "true" if v is True else "false" if v is False else
                            v if isinstance(v, str) else json.dumps(v))
            expected.add((r.path, pos, *text))
    got = {(r.path, r.pos, r.name, r.price, r.change, r.volume)
           for r in quotes.parse_quote_snapshots(quotes.tokenised_snapshots(snaps)).collect()}
    assert got == expected and expected


def _records(spark, rows):
    return spark.createDataFrame(
        rows,
        "date date, share_code string, closing_vwap decimal(12,4), price_change decimal(12,4), "
        "total_shares_traded decimal(20,4), total_value_traded decimal(20,4), source_file string, loaded_at timestamp",
    )


D = dt.date(2024, 1, 4)
RUN = dt.datetime(2024, 1, 4, 18, 0)


def _stored(spark):
    return table_rows(spark, [
        {"date": D, "share_code": "FEED", "year_high": 9, "closing_vwap": 1, "source_file": "api:quotefeed:2024-01-04",
         "loaded_at": dt.datetime(2024, 1, 4, 16, 0)},
        {"date": D, "share_code": "FILE", "closing_vwap": 2, "source_file": "historical/2024/jan.csv",
         "loaded_at": dt.datetime(2024, 2, 1)},
        {"date": D, "share_code": "NOSRC", "closing_vwap": 3, "source_file": None, "loaded_at": dt.datetime(2024, 2, 1)},
        {"date": D, "share_code": "QUIET", "closing_vwap": 4, "source_file": "x.csv", "loaded_at": dt.datetime(2024, 2, 1)},
        {"date": dt.date(2023, 5, 5), "share_code": "OLD", "closing_vwap": 5, "source_file": "api:quotefeed:2023-05-05",
         "loaded_at": dt.datetime(2023, 5, 5)},
    ])


def test_provisional_upsert_matrix(spark):
    recs = _records(spark, [
        (D, c, Decimal("7"), Decimal("0.1"), Decimal("10"), Decimal("70"), "api:quotefeed:2024-01-04", RUN)
        for c in ("FEED", "FILE", "NOSRC", "NEW")
    ])
    out = {r.share_code: r for r in merge.upsert_provisional(_stored(spark), recs).collect()}
    assert set(out) == {"FEED", "FILE", "NOSRC", "QUIET", "OLD", "NEW"}
    assert out["FEED"].closing_vwap == Decimal("7") and out["FEED"].year_high == Decimal("9") and out["FEED"].loaded_at == RUN
    assert out["FILE"].closing_vwap == Decimal("2") and out["FILE"].loaded_at == dt.datetime(2024, 2, 1)
    assert out["NOSRC"].closing_vwap == Decimal("3") and out["NOSRC"].source_file is None
    assert out["NEW"].year_high is None and out["NEW"].total_value_traded == Decimal("70")
    assert out["QUIET"].closing_vwap == Decimal("4") and out["OLD"].closing_vwap == Decimal("5")
    outcomes = {r.share_code: r.outcome for r in merge.feed_outcomes(_stored(spark), recs).collect()}
    assert outcomes == {"FEED": "updated", "FILE": "blocked", "NOSRC": "blocked", "NEW": "inserted"}


def test_authoritative_upsert_replaces_even_with_null(spark):
    history = spark.createDataFrame(
        [(D, "FILE", None, "historical/2024/feb.csv"), (D, "FEED", Decimal("8"), "historical/2024/feb.csv"),
         (D, "NEW", Decimal("1"), "historical/2024/feb.csv")],
        "date date, share_code string, closing_vwap decimal(12,4), source_file string",
    )
    from marketlake import schema as S

    for c in S.MEASURES:
        if c != "closing_vwap":
            history = history.withColumn(c, F.lit(None).cast(S.measure_type(c)))
    stored = _stored(spark)
    out = {r.share_code: r for r in merge.upsert_authoritative(stored, history, RUN).collect()}
    assert out["FILE"].closing_vwap is None and out["FILE"].source_file == "historical/2024/feb.csv"
    assert out["FEED"].year_high is None and out["FEED"].loaded_at == RUN
    assert out["QUIET"].loaded_at == dt.datetime(2024, 2, 1) and len(out) == 6
    counts = {r.action: r.rows for r in merge.load_outcome_counts(stored, history).collect()}
    assert counts == {"updated": 2, "inserted": 1, "kept": 3}
    twice = merge.upsert_authoritative(merge.upsert_authoritative(stored, history, RUN), history, RUN)
    assert sorted(twice.drop("id").collect()) == sorted(merge.upsert_authoritative(stored, history, RUN).drop("id").collect())


def test_feed_outcome_counts_per_date(spark):
    tokens = quotes.tokenised_snapshots(snapshot_fixture(spark))
    got = {r.trade_date: tuple(r)[1:] for r in merge.feed_outcome_counts(_stored(spark), tokens).collect()}
    assert got == {dt.date(2024, 1, 4): (4, 2, 3, 0, 0), dt.date(2024, 1, 5): (0, 0, 0, 0, 0),
                   dt.date(2024, 1, 6): (0, 0, 0, 0, 0)}


def test_ingest_refuses_malformed_trade_dates():
    import pytest

    from marketlake.plans.table_jobs import validate_trade_date

    assert validate_trade_date("2025-03-04") == dt.date(2025, 3, 4)
    for bad in ("20250304", "2025-3-4", "2025-02-31", " 2025-03-04", None):
        with pytest.raises((ValueError, TypeError)):
            validate_trade_date(bad)


def test_lookup_by_stock_ignores_spelling_and_bounds_dates(spark):
    from marketlake.operators import reports

    table = table_rows(spark, [
        {"date": dt.date(2024, 1, 2), "share_code": "**gcb**"},
        {"date": dt.date(2024, 1, 3), "share_code": "GCB"},
        {"date": dt.date(2024, 1, 4), "share_code": "G CB\t"},
        {"date": dt.date(2024, 1, 4), "share_code": "MTNGH"},
    ])
    rows = reports.lookup_by_stock(table, " g*cb ").collect()
    assert [r.date for r in rows] == [dt.date(2024, 1, 4), dt.date(2024, 1, 3), dt.date(2024, 1, 2)]
    bounded = reports.lookup_by_stock(table, "GCB", dt.date(2024, 1, 3), dt.date(2024, 1, 3)).collect()
    assert [r.share_code for r in bounded] == ["GCB"]
