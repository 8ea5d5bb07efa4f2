"""Reference SQL (DuckDB dialect) for the quote-feed queries, over views named after the tables.

DuckDB's JSON functions re-print numbers (``0.00`` as ``0.0``), so these references compare parsed
values, not the raw field texts; the raw texts are checked against a Python reader in the tests.
"""

from __future__ import annotations

from .exports_reference import EXPORT_STEPS_SQL, _trim
from .table_reference import _MEASURES, _norm, _ranked_over

_MEASURE_LIST = ", ".join(_MEASURES)
_TABLE_COLS = "date, share_code, " + _MEASURE_LIST + ", source_file, loaded_at"

_NUM = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _plain(x: str, ty: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS {ty}) END)"


_FIELD = "CASE WHEN json_type(elem, '$.{f}') IN ('NULL') THEN NULL ELSE json_extract_string(elem, '$.{f}') END"

QUOTE_STEPS_SQL = f"""
WITH checked AS (
  SELECT path, trade_date, landed_at, body,
    regexp_full_match(trade_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(trade_date AS DATE) IS NOT NULL
      AS date_ok,
    CASE WHEN NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) <> 'ARRAY' THEN 'not_an_array'
    END AS json_fault
  FROM quote_snapshots
),
snaps AS (
  SELECT *, CASE WHEN NOT date_ok THEN 'bad_trade_date' ELSE json_fault END AS fault FROM checked
),
elems AS (
  SELECT s.path, s.trade_date, s.landed_at, s.fault, CAST(p.pos AS INT) AS pos,
    json_extract(s.body, '$[' || p.pos || ']') AS elem
  FROM snaps s, LATERAL (
    SELECT unnest(range(CAST(json_array_length(CASE WHEN s.json_fault IS NULL THEN s.body ELSE '[]' END) AS BIGINT)))
      AS pos) p
  WHERE s.json_fault IS NULL
),
fields AS (
  SELECT path, trade_date, landed_at, fault, pos,
    {_FIELD.format(f='name')} AS name, {_FIELD.format(f='price')} AS price,
    {_FIELD.format(f='change')} AS change, {_FIELD.format(f='volume')} AS volume
  FROM elems
),
mapped AS (
  SELECT path, pos, CAST(trade_date AS DATE) AS date, {_norm('name')} AS share_code,
    {_plain('price', 'DECIMAL(12,4)')} AS closing_vwap,
    {_plain('change', 'DECIMAL(12,4)')} AS price_change,
    {_plain('volume', 'DECIMAL(20,4)')} AS total_shares_traded,
    TRY_CAST(round({_plain('price', 'DECIMAL(18,8)')} * {_plain('volume', 'DECIMAL(22,6)')}, 4) AS DECIMAL(20,4))
      AS total_value_traded,
    'api:quotefeed:' || trade_date AS source_file, landed_at
  FROM fields
  WHERE fault IS NULL AND name IS NOT NULL AND length({_norm('name')}) > 0
),
last_quote AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, share_code ORDER BY landed_at DESC, path DESC, pos DESC) AS rn
    FROM mapped) WHERE rn = 1
)
"""

MAP_QUOTE_RECORDS_SQL = QUOTE_STEPS_SQL + """SELECT path, pos, date, share_code, closing_vwap, price_change,
  total_shares_traded, total_value_traded, source_file FROM mapped"""

LAST_QUOTE_PER_CODE_SQL = QUOTE_STEPS_SQL + """SELECT date, share_code, path, pos, closing_vwap, price_change,
  total_shares_traded, total_value_traded FROM last_quote"""

PREVIEW_QUOTES_SQL = QUOTE_STEPS_SQL + """SELECT path, CAST(rnk AS INT) AS rank, share_code, closing_vwap, price_change,
  total_shares_traded FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY pos) AS rnk FROM mapped) WHERE rnk <= 3"""

SNAPSHOT_QUARANTINE_SQL = QUOTE_STEPS_SQL + "SELECT path, trade_date, landed_at, fault FROM snaps WHERE fault IS NOT NULL"

BLOCKED_QUOTE_RECORDS_SQL = QUOTE_STEPS_SQL + """SELECT q.date, q.share_code, q.path, q.closing_vwap AS quote_price,
  e.closing_vwap AS stored_price, e.source_file AS stored_source
FROM last_quote q JOIN eod_prices e ON e.date = q.date AND e.share_code = q.share_code
WHERE NOT coalesce(starts_with(e.source_file, 'api:'), false)"""

FEED_OUTCOME_COUNTS_SQL = QUOTE_STEPS_SQL + """, outcomes AS (
  SELECT q.date, CASE WHEN e.date IS NULL THEN 'inserted'
    WHEN coalesce(starts_with(e.source_file, 'api:'), false) THEN 'updated' ELSE 'blocked' END AS outcome
  FROM last_quote q LEFT JOIN eod_prices e ON e.date = q.date AND e.share_code = q.share_code
),
dates AS (SELECT DISTINCT CAST(trade_date AS DATE) AS date FROM snaps WHERE date_ok)
SELECT d.date AS trade_date,
  (SELECT count(*) FROM mapped m WHERE m.date = d.date) AS mapped,
  (SELECT count(*) FROM fields f WHERE f.fault IS NULL AND CAST(f.trade_date AS DATE) = d.date
     AND (f.name IS NULL OR length(""" + _norm("f.name") + """) = 0)) AS skipped,
  (SELECT count(*) FROM outcomes o WHERE o.date = d.date AND outcome = 'inserted') AS inserted,
  (SELECT count(*) FROM outcomes o WHERE o.date = d.date AND outcome = 'updated') AS updated,
  (SELECT count(*) FROM outcomes o WHERE o.date = d.date AND outcome = 'blocked') AS blocked
FROM dates d"""

_FEED_TABLE = """
stored AS (SELECT * EXCLUDE (id) FROM {table}),
applied AS (
  SELECT s.date, s.share_code, s.year_high, s.year_low, s.prev_closing_vwap, s.opening_price,
    s.last_transaction_price,
    CASE WHEN t THEN q.closing_vwap ELSE s.closing_vwap END AS closing_vwap,
    CASE WHEN t THEN q.price_change ELSE s.price_change END AS price_change,
    s.closing_bid, s.closing_offer,
    CASE WHEN t THEN q.total_shares_traded ELSE s.total_shares_traded END AS total_shares_traded,
    CASE WHEN t THEN q.total_value_traded ELSE s.total_value_traded END AS total_value_traded,
    CASE WHEN t THEN q.source_file ELSE s.source_file END AS source_file,
    CASE WHEN t THEN {stamp} ELSE s.loaded_at END AS loaded_at
  FROM (SELECT s.*, q.date IS NOT NULL AND coalesce(starts_with(s.source_file, 'api:'), false) AS t
        FROM stored s LEFT JOIN quotes q USING (date, share_code)) s
  LEFT JOIN quotes q USING (date, share_code)
  UNION ALL
  SELECT q.date, q.share_code, NULL, NULL, NULL, NULL, NULL, q.closing_vwap, q.price_change, NULL, NULL,
    q.total_shares_traded, q.total_value_traded, q.source_file, {stamp}
  FROM quotes q WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.date = q.date AND s.share_code = q.share_code)
)"""

STREAM_QUOTE_SNAPSHOTS_SQL = (
    QUOTE_STEPS_SQL
    + ", quotes AS (SELECT * FROM last_quote), "
    + _FEED_TABLE.format(stamp="q.landed_at", table="eod_prices")
    + " SELECT * FROM applied"
)

INGEST_QUOTE_SNAPSHOT_SQL = (
    QUOTE_STEPS_SQL
    + """, day AS (SELECT max(trade_date) AS d FROM snaps WHERE fault IS NULL OR fault <> 'bad_trade_date'),
quotes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY share_code ORDER BY landed_at DESC, path DESC, pos DESC) AS rn
    FROM mapped WHERE date = (SELECT CAST(d AS DATE) FROM day)) WHERE rn = 1
), """
    + _FEED_TABLE.format(stamp="TIMESTAMPTZ '2027-01-01 06:00:00+00'", table="eod_prices")
    + " SELECT * FROM applied WHERE date = (SELECT CAST(d AS DATE) FROM day)"
)

FEED_VS_EXPORT_RECONCILIATION_SQL = (
    EXPORT_STEPS_SQL.rstrip().removesuffix(")")
    + ")"
    + ","
    + QUOTE_STEPS_SQL.strip().removeprefix("WITH")
    + """SELECT q.date, q.share_code, q.closing_vwap AS feed_price, h.closing_vwap AS export_price,
  CAST(q.closing_vwap - h.closing_vwap AS DECIMAL(13,4)) AS price_diff,
  q.total_shares_traded AS feed_volume, h.total_shares_traded AS export_volume,
  CAST(q.total_shares_traded - h.total_shares_traded AS DECIMAL(21,4)) AS volume_diff
FROM last_quote q JOIN history h USING (date, share_code)"""
)

UNKNOWN_CODES_SQL = (
    EXPORT_STEPS_SQL.rstrip().removesuffix(")")
    + ")"
    + ","
    + QUOTE_STEPS_SQL.strip().removeprefix("WITH")
    + """, codes AS (
  SELECT 'export' AS source, share_code FROM parsed WHERE length(share_code) > 0
  UNION ALL SELECT 'quote', share_code FROM mapped
)
SELECT source, share_code, count(*) AS rows FROM codes
WHERE share_code NOT IN (SELECT share_code FROM known_codes)
GROUP BY 1, 2 ORDER BY 1, 2"""
)


# End to end: load history over the stored rows, apply every snapshot, repair codes, yearly summary.
_LOADED = f"""loaded AS (
  SELECT NULL::BIGINT AS id, * FROM (
    SELECT {_TABLE_COLS} FROM eod_prices e
    WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.date = e.date AND h.share_code = e.share_code)
    UNION ALL
    SELECT date, share_code, {_MEASURE_LIST}, source_file, TIMESTAMPTZ '2027-01-01 06:00:00+00' FROM history)
)"""

REFRESH_ALL_SQL = (
    EXPORT_STEPS_SQL.rstrip().removesuffix(")")
    + ")"
    + ","
    + QUOTE_STEPS_SQL.strip().removeprefix("WITH")
    + ", "
    + _LOADED
    + ", quotes AS (SELECT * FROM last_quote), "
    + _FEED_TABLE.format(stamp="q.landed_at", table="loaded")
    + ", "
    + _ranked_over("applied")
    + f""", repaired AS (SELECT * FROM ranked WHERE rnk = 1)
SELECT CAST(year(date) AS INT) AS yr, count(DISTINCT date) AS trading_days, count(DISTINCT clean_code) AS stocks,
  CAST(sum(total_shares_traded) AS DECIMAL(38,4)) AS volume, CAST(sum(total_value_traded) AS DECIMAL(38,4)) AS value
FROM repaired GROUP BY 1 ORDER BY 1"""
)

NORMALIZE_CODE_MAP_SQL = (
    EXPORT_STEPS_SQL.rstrip().removesuffix(")")
    + ")"
    + ","
    + QUOTE_STEPS_SQL.strip().removeprefix("WITH")
    + """, spellings AS (
  SELECT 'export' AS source, c.share_code AS raw_code, p.share_code AS clean_code
  FROM cells c JOIN parsed p USING (source_file, line_no)
  UNION ALL SELECT 'quote', name, """
    + _norm("name")
    + """ FROM fields
  UNION ALL SELECT 'table', share_code, """
    + _norm("share_code")
    + """ FROM eod_prices
)
SELECT source, raw_code, clean_code, count(*) AS rows FROM spellings GROUP BY ALL"""
)
