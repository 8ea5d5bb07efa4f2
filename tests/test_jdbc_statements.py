"""Merge statements of the JDBC sink (the statements only; no database is started by the tests)."""

from __future__ import annotations

import pytest

from marketlake.sinks.jdbc import merge_statement


def test_authoritative_replaces_everything_but_the_key():
    sql = merge_statement("daily_trading", "daily_trading_staging", "authoritative")
    assert sql.startswith("INSERT INTO daily_trading (date, share_code, year_high")
    assert "SELECT date, share_code" in sql and "FROM daily_trading_staging" in sql
    assert "ON CONFLICT (date, share_code) DO UPDATE SET" in sql
    assert "year_high = EXCLUDED.year_high" in sql and "loaded_at = EXCLUDED.loaded_at" in sql
    assert "share_code = EXCLUDED" not in sql and "WHERE" not in sql


def test_provisional_updates_only_feed_rows():
    sql = merge_statement("daily_trading", "s", "provisional")
    assert "closing_vwap = EXCLUDED.closing_vwap" in sql and "total_value_traded = EXCLUDED.total_value_traded" in sql
    assert "year_high = EXCLUDED" not in sql
    assert sql.endswith("WHERE daily_trading.source_file LIKE 'api:%'")


def test_unknown_policy_is_refused():
    with pytest.raises(ValueError):
        merge_statement("t", "s", "other")
