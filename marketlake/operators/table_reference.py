"""Reference SQL (DuckDB dialect) for queries over the stored table and the file catalog.

Views are named after the tables. Job parameters that default to data-derived values (a trade date,
a date range, a stock) are derived the same way here.
"""

from __future__ import annotations

from .exports_reference import EXPORT_STEPS_SQL, _trim

_MEASURES = [
    "year_high",
    "year_low",
    "prev_closing_vwap",
    "opening_price",
    "last_transaction_price",
    "closing_vwap",
    "price_change",
    "closing_bid",
    "closing_offer",
    "total_shares_traded",
    "total_value_traded",
]
_COLS = ", ".join(["date", "share_code", *_MEASURES, "source_file", "loaded_at"])


def _norm(x: str) -> str:
    without_stars = "replace(" + x + ", '*', '')"
    return f"replace(upper({_trim(without_stars)}), ' ', '')"


_FEED = "coalesce(starts_with(source_file, 'api:'), false)"
_SUM = "CAST(sum({c}) AS DECIMAL(38,4))"

YEARLY_SUMMARY_SQL = f"""
SELECT CAST(year(date) AS INT) AS yr, count(DISTINCT date) AS trading_days, count(DISTINCT share_code) AS stocks,
  {_SUM.format(c='total_shares_traded')} AS volume, {_SUM.format(c='total_value_traded')} AS value
FROM eod_prices GROUP BY 1 ORDER BY 1"""

YEARLY_PROVENANCE_SUMMARY_SQL = f"""
SELECT CAST(year(date) AS INT) AS yr,
  CASE WHEN source_file IS NULL THEN 'none' WHEN {_FEED} THEN 'feed' ELSE 'file' END AS provenance,
  count(*) AS rows, count(DISTINCT share_code) AS stocks, {_SUM.format(c='total_value_traded')} AS value
FROM eod_prices GROUP BY 1, 2 ORDER BY 1, 2"""

TABLE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM eod_prices"

FEED_ROWS_FOR_DATE_SQL = f"""
WITH day AS (SELECT coalesce(max(date) FILTER (WHERE {_FEED}), max(date)) AS d FROM eod_prices)
SELECT (SELECT d FROM day) AS trade_date, count(*) FILTER (WHERE {_FEED}) AS rows
FROM eod_prices WHERE date = (SELECT d FROM day)"""

DAILY_MARKET_SUMMARY_SQL = f"""
SELECT date, count(DISTINCT share_code) AS stocks, count(*) FILTER (WHERE total_shares_traded > 0) AS traded,
  {_SUM.format(c='total_shares_traded')} AS volume, {_SUM.format(c='total_value_traded')} AS value,
  count(*) FILTER (WHERE {_FEED}) AS feed_rows, count(*) FILTER (WHERE source_file IS NULL) AS null_source
FROM eod_prices GROUP BY date"""

PROVISIONAL_ROWS_SQL = f"""
SELECT id, date, share_code, closing_vwap, price_change, total_shares_traded, total_value_traded, source_file,
  loaded_at
FROM eod_prices WHERE {_FEED}"""

_LOOKUP = "id, date, share_code, closing_vwap, price_change, total_shares_traded, total_value_traded, source_file"

LOOKUP_BY_DATE_RANGE_SQL = f"""
SELECT {_LOOKUP} FROM eod_prices
WHERE date BETWEEN (SELECT max(date) - INTERVAL 90 DAY FROM eod_prices) AND (SELECT max(date) FROM eod_prices)
ORDER BY date DESC, share_code, id"""

LOOKUP_BY_STOCK_SQL = f"""
WITH busiest AS (
  SELECT {_norm('share_code')} AS code, count(*) AS n FROM eod_prices GROUP BY 1 ORDER BY n DESC, code LIMIT 1
)
SELECT {_LOOKUP} FROM eod_prices WHERE {_norm('share_code')} = (SELECT code FROM busiest)
ORDER BY date DESC, id"""

DIRTY_CODE_ROWS_SQL = f"""
SELECT id, date, share_code, {_norm('share_code')} AS clean_code FROM eod_prices
WHERE share_code IS DISTINCT FROM {_norm('share_code')}"""

DIRTY_CODE_PREVIEW_SQL = f"""
SELECT share_code AS raw_code, {_norm('share_code')} AS clean_code, count(*) AS rows FROM eod_prices
WHERE share_code IS DISTINCT FROM {_norm('share_code')} GROUP BY 1, 2 ORDER BY 1"""

def _ranked_over(table: str) -> str:
    """Rows of ``table`` ranked within their (date, normal-form code) group by the survivor rule."""
    return f"""
ranked AS (
  SELECT *, {_norm('share_code')} AS clean_code,
    count(*) OVER (PARTITION BY date, {_norm('share_code')}) AS members,
    row_number() OVER (
      PARTITION BY date, {_norm('share_code')}
      ORDER BY coalesce(total_value_traded, 0) DESC,
        CASE WHEN share_code <> {_norm('share_code')} THEN 0 ELSE 1 END, share_code) AS rnk
  FROM {table}
)"""


_RANKED = _ranked_over("eod_prices")

FIND_CODE_COLLISIONS_SQL = f"""
WITH {_RANKED}
SELECT id, date, share_code, clean_code, total_value_traded, rnk = 1 AS survives FROM ranked WHERE members > 1"""

_REPAIRED = f"""{_RANKED},
repaired AS (
  SELECT date, clean_code AS share_code, {", ".join(_MEASURES)}, source_file, loaded_at FROM ranked WHERE rnk = 1
)"""

REPAIR_SHARE_CODES_SQL = f"WITH {_REPAIRED} SELECT * FROM repaired"

RESIDUAL_DIRTY_CODES_SQL = f"""
WITH {_REPAIRED}
SELECT share_code, count(*) AS rows FROM repaired
WHERE share_code LIKE '%*%' OR share_code LIKE '% %' OR share_code <> upper(share_code)
GROUP BY 1 ORDER BY 1"""

TRADING_DAYS_PER_STOCK_SQL = f"""
WITH {_REPAIRED} SELECT share_code, count(*) AS trading_days FROM repaired GROUP BY 1 ORDER BY 1"""

PER_STOCK_REPORT_SQL = f"""
WITH {_REPAIRED}
SELECT share_code, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
  count(*) FILTER (WHERE total_shares_traded > 0) AS traded_days,
  {_SUM.format(c='total_shares_traded')} AS volume, {_SUM.format(c='total_value_traded')} AS value,
  arg_max_null(closing_vwap, date) AS last_close, count(*) FILTER (WHERE {_FEED}) AS feed_rows
FROM repaired GROUP BY share_code"""

WRITE_TRADING_TABLE_SQL = "SELECT *, CAST(year(date) AS INT) AS yr FROM eod_prices"

_CANON = (
    "['Daily Date', 'Share Code', 'Year High (GH¢)', 'Year Low (GH¢)', 'Previous Closing Price - VWAP (GH¢)', "
    "'Opening Price (GH¢)', 'Last Transaction Price (GH¢)', 'Closing Price - VWAP (GH¢)', 'Price Change (GH¢)', "
    "'Closing Bid Price (GH¢)', 'Closing Offer Price (GH¢)', 'Total Shares Traded', 'Total Value Traded (GH¢)']"
)

HEADER_VARIANTS_SQL = (
    EXPORT_STEPS_SQL
    + f"""SELECT header, files, accepted,
  list_filter({_CANON}, lambda h: NOT list_contains(names, h)) AS missing,
  list_filter(names, lambda n: n IS NULL OR NOT list_contains({_CANON}, n)) AS extra
FROM (
  SELECT header, count(*) AS files, any_value(g.accepted) AS accepted, any_value(names) AS names
  FROM listed JOIN gate g USING (key) WHERE header IS NOT NULL GROUP BY header
)"""
)

DETECT_CHANGED_FILES_SQL = (
    EXPORT_STEPS_SQL
    + """SELECT l.key, l.etag,
  CASE WHEN m.key IS NULL THEN 'new' WHEN m.etag = l.etag THEN 'unchanged' ELSE 'changed' END AS status
FROM listed l LEFT JOIN manifest_entries m USING (key)"""
)

STALE_MANIFEST_ENTRIES_SQL = (
    EXPORT_STEPS_SQL + "SELECT key, etag, rows, processed_at FROM manifest_entries WHERE key NOT IN (SELECT key FROM listed)"
)

_SYNC = """sync AS (
  SELECT rel_path, 'historical/' || rel_path AS key,
    CASE WHEN b.size IS NOT NULL AND b.size = l.size THEN 'skip' ELSE 'upload' END AS action
  FROM local_files l LEFT JOIN bucket_objects b ON b.key = 'historical/' || l.rel_path
  WHERE regexp_matches(string_split(rel_path, '/')[-1], '[.](csv|xlsx|xls)$')
    AND NOT starts_with(string_split(rel_path, '/')[-1], '.')
    AND string_split(rel_path, '/')[-1] <> 'complete_data.csv'
)"""

PLAN_FILE_SYNC_SQL = f"WITH {_SYNC} SELECT * FROM sync"

FILE_OUTCOME_COUNTS_SQL = (
    EXPORT_STEPS_SQL
    + f""", {_SYNC},
changes AS (
  SELECT l.key, CASE WHEN m.key IS NOT NULL AND m.etag = l.etag THEN 'unchanged' ELSE 'new_or_changed' END AS status,
    g.accepted
  FROM listed l LEFT JOIN manifest_entries m USING (key) JOIN gate g USING (key)
)
SELECT 'combine' AS job, 'found' AS status, count(*) AS files FROM changes
UNION ALL SELECT 'combine', 'unchanged', count(*) FILTER (WHERE status = 'unchanged') FROM changes
UNION ALL SELECT 'combine', 'new_or_changed', count(*) FILTER (WHERE status = 'new_or_changed') FROM changes
UNION ALL SELECT 'combine', 'rejected', count(*) FILTER (WHERE status = 'new_or_changed' AND NOT accepted) FROM changes
UNION ALL SELECT 'sync', 'upload', count(*) FILTER (WHERE action = 'upload') FROM sync
UNION ALL SELECT 'sync', 'skip', count(*) FILTER (WHERE action = 'skip') FROM sync"""
)

_COMPARED = [*_MEASURES, "source_file"]
_JOINED = """joined AS (
  SELECT h.*, e.date IS NOT NULL AS stored, e.source_file AS stored_source, """ + ", ".join(
    f"e.{c} AS old_{c}" for c in _COMPARED
) + """
  FROM history h LEFT JOIN eod_prices e ON e.date = h.date AND e.share_code = h.share_code
)"""
_CHANGED = " + ".join(f"CAST({c} IS DISTINCT FROM old_{c} AS INT)" for c in _COMPARED)

LOAD_CHANGE_PREVIEW_SQL = (
    EXPORT_STEPS_SQL
    + f""", {_JOINED}
SELECT date, share_code,
  CASE WHEN NOT stored THEN 'insert' WHEN ({_CHANGED}) > 0 THEN 'update' ELSE 'same' END AS action,
  stored_source, coalesce(starts_with(stored_source, 'api:'), false) AS was_feed,
  CAST(CASE WHEN stored THEN {_CHANGED} ELSE 0 END AS INT) AS changed
FROM joined"""
)

LOAD_OUTCOME_COUNTS_SQL = (
    EXPORT_STEPS_SQL
    + f""", {_JOINED},
actions AS (
  SELECT CASE WHEN NOT stored THEN 'inserted' WHEN ({_CHANGED}) > 0 THEN 'updated' ELSE 'unchanged' END AS action
  FROM joined
  UNION ALL
  SELECT 'kept' FROM eod_prices e WHERE NOT EXISTS (
    SELECT 1 FROM history h WHERE h.date = e.date AND h.share_code = e.share_code)
)
SELECT action, count(*) AS rows FROM actions GROUP BY action"""
)

# Run time stamped on loaded rows by the load job when none is given.
DEFAULT_RUN_TIME_SQL = "TIMESTAMPTZ '2027-01-01 06:00:00+00'"

LOAD_HISTORY_UPSERT_SQL = (
    EXPORT_STEPS_SQL
    + f"""SELECT {_COLS} FROM eod_prices e
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.date = e.date AND h.share_code = e.share_code)
UNION ALL
SELECT date, share_code, {", ".join(_MEASURES)}, source_file, {DEFAULT_RUN_TIME_SQL} FROM history"""
)

RETRACT_WITHDRAWN_FILES_SQL = (
    EXPORT_STEPS_SQL.rstrip()
    + f""",
marked AS (
  SELECT *, source_file IS NOT NULL AND NOT {_FEED}
    AND source_file NOT IN (SELECT key FROM listed WHERE key IS NOT NULL) AS withdrawn
  FROM eod_prices
),
remaining AS (SELECT * FROM marked WHERE NOT withdrawn),
{_ranked_over("remaining")},
lost AS (SELECT DISTINCT date, {_norm('share_code')} AS share_code FROM marked WHERE withdrawn),
replaced AS (SELECT h.* FROM history h JOIN lost USING (date, share_code))
SELECT date, clean_code AS share_code, {", ".join(_MEASURES)}, source_file, loaded_at FROM ranked r
WHERE rnk = 1 AND NOT EXISTS (SELECT 1 FROM replaced p WHERE p.date = r.date AND p.share_code = r.clean_code)
UNION ALL
SELECT date, share_code, {", ".join(_MEASURES)}, source_file, {DEFAULT_RUN_TIME_SQL} FROM replaced"""
)

PROVISIONAL_ROWS_PENDING_SQL = (
    EXPORT_STEPS_SQL
    + f"""SELECT id, date, share_code, source_file, loaded_at,
  CAST(date_diff('day', date, (SELECT max(date) FROM eod_prices)) AS INT) AS age_days
FROM eod_prices e WHERE {_FEED}
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.date = e.date AND h.share_code = e.share_code)"""
)

DUPLICATE_KEY_CENSUS_SQL = (
    EXPORT_STEPS_SQL
    + """SELECT date, share_code, count(*) AS lines, count(DISTINCT source_file) AS files,
  count(DISTINCT total_value_traded) AS "values", count(*) FILTER (WHERE total_value_traded IS NULL) AS null_values
FROM clean GROUP BY date, share_code HAVING count(*) > 1"""
)

LATE_EXPORT_ROWS_SQL = (
    EXPORT_STEPS_SQL
    + """, filed AS (
  SELECT *, CAST(regexp_extract(source_file, '^historical/([0-9]{4})/', 1) AS INT) AS fy,
    list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
      left(lower(string_split(source_file, '/')[-1]), 3)) AS fm
  FROM clean WHERE regexp_matches(source_file, '^historical/[0-9]{4}/')
)
SELECT source_file, line_no, date, share_code, CAST((fy * 12 + fm) - (year(date) * 12 + month(date)) AS INT) AS months_late
FROM filed WHERE fm IS NOT NULL AND fm > 0 AND (fy * 12 + fm) <> (year(date) * 12 + month(date))"""
)

IGNORED_DOWNWARD_CORRECTIONS_SQL = (
    EXPORT_STEPS_SQL
    + """, dated AS (
  SELECT p.*, f.last_modified,
    row_number() OVER (PARTITION BY p.date, p.share_code ORDER BY f.last_modified DESC, p.source_file DESC) AS newest_rank,
    count(*) OVER (PARTITION BY p.date, p.share_code) AS nfiles
  FROM per_file p JOIN f USING (source_file)
)
SELECT d.date, d.share_code, d.source_file AS newest_file, d.total_value_traded AS newest_value,
  h.source_file AS kept_file, h.total_value_traded AS kept_value
FROM dated d JOIN history h USING (date, share_code)
WHERE d.newest_rank = 1 AND d.nfiles > 1 AND d.source_file <> h.source_file"""
)

REPLAY_INCREMENTAL_COMBINES_SQL = (
    EXPORT_STEPS_SQL
    + """, runs AS (
  SELECT DISTINCT CAST(date_trunc('month', last_modified AT TIME ZONE 'UTC') AS DATE) AS run_month FROM f
),
months AS (SELECT f.source_file, CAST(date_trunc('month', f.last_modified AT TIME ZONE 'UTC') AS DATE) AS m FROM f),
pf AS (SELECT p.*, months.m FROM per_file p JOIN months USING (source_file))
SELECT r.run_month,
  (SELECT count(*) FROM months WHERE m = r.run_month) AS files,
  (SELECT count(*) FROM pf WHERE m = r.run_month) AS new_rows,
  (SELECT count(DISTINCT (date, share_code)) FROM pf WHERE m < r.run_month)
    + (SELECT count(*) FROM pf WHERE m = r.run_month)
    - (SELECT count(DISTINCT (date, share_code)) FROM pf WHERE m <= r.run_month) AS dupes_removed,
  (SELECT count(DISTINCT (date, share_code)) FROM pf WHERE m <= r.run_month) AS total_rows,
  (SELECT count(DISTINCT share_code) FROM pf WHERE m <= r.run_month) AS stocks,
  (SELECT count(DISTINCT date) FROM pf WHERE m <= r.run_month) AS dates,
  (SELECT min(date) FROM pf WHERE m <= r.run_month) AS first_date,
  (SELECT max(date) FROM pf WHERE m <= r.run_month) AS last_date
FROM runs r"""
)

DATA_QUALITY_BY_FILE_SQL = (
    EXPORT_STEPS_SQL
    + """, flags AS (
  SELECT p.source_file, p.share_code, p.date, length(p.share_code) > 0 AND p.date IS NOT NULL AS kept,
    k.share_code IS NOT NULL AS known,
    """
    + " + ".join(
        f"CAST(c.{m} IS NOT NULL AND c.{m} NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', "
        f"'-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') "
        f"AND p.{m} IS NULL AS INT)"
        for m in _MEASURES
    )
    + """ AS bad
  FROM parsed p JOIN cells c USING (source_file, line_no)
  LEFT JOIN (SELECT DISTINCT share_code FROM known_codes) k ON k.share_code = p.share_code
),
per_line AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE length(share_code) = 0) AS blank_code,
    count(*) FILTER (WHERE length(share_code) > 0 AND date IS NULL) AS bad_date,
    coalesce(sum(bad) FILTER (WHERE kept), 0) AS bad_numbers, count(*) FILTER (WHERE kept) AS kept,
    count(*) FILTER (WHERE kept AND NOT known) AS unknown
  FROM flags GROUP BY source_file
),
deduped AS (SELECT source_file, count(*) AS n FROM per_file GROUP BY source_file)
SELECT f.source_file, coalesce(lines, 0) AS lines, coalesce(blank_code, 0) AS blank_code,
  coalesce(bad_date, 0) AS bad_date, CAST(coalesce(bad_numbers, 0) AS BIGINT) AS bad_numbers,
  coalesce(kept, 0) - coalesce(n, 0) AS dupes_removed, coalesce(unknown, 0) AS unknown
FROM f LEFT JOIN per_line USING (source_file) LEFT JOIN deduped USING (source_file)"""
)

EXPORT_HISTORY_CSV_SQL = (
    EXPORT_STEPS_SQL
    + "SELECT strftime(date, '%d/%m/%Y') AS date, share_code, "
    + ", ".join(f"CAST({m} AS VARCHAR) AS {m}" for m in _MEASURES)
    + ", source_file FROM history"
)

PREPARE_HISTORY_CSV_SQL = EXPORT_STEPS_SQL + "SELECT * FROM history"

STREAM_COMBINE_EXPORTS_SQL = PREPARE_HISTORY_CSV_SQL

MANIFEST_JSON_ROUNDTRIP_SQL = "SELECT key, etag, rows, date_trunc('second', processed_at) AS processed_at FROM manifest_entries"

COMBINE_EXPORTS_INCREMENTAL_SQL = (
    EXPORT_STEPS_SQL
    + """, cand AS (
  SELECT l.key, l.etag FROM listed l LEFT JOIN manifest_entries m USING (key) JOIN gate g USING (key)
  WHERE (m.key IS NULL OR m.etag <> l.etag) AND g.accepted
)
SELECT * FROM manifest_entries WHERE key NOT IN (SELECT key FROM cand)
UNION ALL
SELECT c.key, c.etag, (SELECT count(*) FROM per_file p WHERE p.source_file = c.key) AS rows,
  TIMESTAMP '2027-01-01 06:00:00' AS processed_at
FROM cand c"""
)

MISSING_TRADING_DAYS_SQL = f"""
WITH {_REPAIRED},
numbered AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM repaired)),
spans AS (SELECT share_code, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
          FROM repaired GROUP BY share_code)
SELECT s.share_code, s.first_date, s.last_date, l.day_no - f.day_no + 1 AS market_days, s.rows,
  l.day_no - f.day_no + 1 - s.rows AS missing_days
FROM spans s JOIN numbered f ON f.date = s.first_date JOIN numbered l ON l.date = s.last_date"""

_NEGATIVE = " UNION ALL ".join(
    f"SELECT id, date, share_code, 'negative_measure' AS rule, '{c}' AS detail FROM eod_prices WHERE {c} < 0"
    for c in _MEASURES
    if c != "price_change"
)

MEASURE_CONSISTENCY_CHECKS_SQL = f"""
SELECT id, date, share_code, 'low_above_high' AS rule, NULL AS detail FROM eod_prices WHERE year_low > year_high
UNION ALL SELECT id, date, share_code, 'bid_above_offer', NULL FROM eod_prices WHERE closing_bid > closing_offer
UNION ALL SELECT id, date, share_code, 'value_without_volume', NULL FROM eod_prices
  WHERE total_value_traded > 0 AND coalesce(total_shares_traded = 0, true)
UNION ALL SELECT id, date, share_code, 'volume_without_value', NULL FROM eod_prices
  WHERE total_shares_traded > 0 AND coalesce(total_value_traded = 0, true)
UNION ALL {_NEGATIVE}"""
