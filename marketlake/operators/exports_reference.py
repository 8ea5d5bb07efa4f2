"""Reference SQL (DuckDB dialect) for the export queries, over views named after the tables.

Tests run these next to the Spark jobs and compare results. Each constant states, independently of
the DataFrame code, what its query returns.
"""

from __future__ import annotations

from ..functions.codes import MISSING_TOKENS

# Whitespace at either end, as the Spark trim: Unicode spaces, \v, \x85 and \x1c-\x1f.
_WS = r"[\s\pZ\x{0B}\x{85}\x{1C}-\x{1F}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing(x: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"(CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END)"


def _number(x: str, precision: int) -> str:
    t = _trim(f"replace({x}, ',', '')")
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL({precision},4)) END)"
    )


_TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_MONTHS = "CASE lower({m}) " + " ".join(
    f"WHEN '{name}' THEN {i}"
    for i, name in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], 1)
) + " END"


def _mkdate(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', CAST({y} AS INT), CAST({m} AS INT), CAST({d} AS INT)) AS DATE)"


def _date(x: str) -> str:
    t = _trim(x)

    def g(pat: str, i: int) -> str:
        return f"regexp_extract({t}, '^{pat}', {i})"

    dmy4 = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    dmy2 = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"
    dashed = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"
    mon4 = r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})"
    mon2 = r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})"
    iso = r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    cases = [
        (dmy4, _mkdate(g(dmy4, 3), g(dmy4, 2), g(dmy4, 1))),
        (dmy2, _mkdate(f"2000 + CAST({g(dmy2, 3)} AS INT)", g(dmy2, 2), g(dmy2, 1))),
        (dashed, _mkdate(g(dashed, 3), g(dashed, 2), g(dashed, 1))),
        (mon4, _mkdate(g(mon4, 3), _MONTHS.format(m=g(mon4, 2)), g(mon4, 1))),
        (mon2, _mkdate(f"2000 + CAST({g(mon2, 3)} AS INT)", _MONTHS.format(m=g(mon2, 2)), g(mon2, 1))),
        (iso, _mkdate(g(iso, 1), g(iso, 2), g(iso, 3))),
    ]
    whens = " ".join(f"WHEN regexp_full_match({t}, '{pat}{_TIME}') THEN {expr}" for pat, expr in cases)
    return f"(CASE {whens} END)"


def _code(x: str) -> str:
    m = _missing(x)
    cleaned = f"replace(upper({_trim(f"replace({m}, '*', '')")}), ' ', '')"
    return (
        f"(CASE WHEN {m} IS NULL OR lower({_trim(m)}) IN ('nan', 'none', 'n/a', '-', '') THEN '' "
        f"ELSE {cleaned} END)"
    )


_HEADERS = [
    ("Daily Date", "daily_date"),
    ("Share Code", "share_code"),
    ("Year High (GH¢)", "year_high"),
    ("Year Low (GH¢)", "year_low"),
    ("Previous Closing Price - VWAP (GH¢)", "prev_closing_vwap"),
    ("Opening Price (GH¢)", "opening_price"),
    ("Last Transaction Price (GH¢)", "last_transaction_price"),
    ("Closing Price - VWAP (GH¢)", "closing_vwap"),
    ("Price Change (GH¢)", "price_change"),
    ("Closing Bid Price (GH¢)", "closing_bid"),
    ("Closing Offer Price (GH¢)", "closing_offer"),
    ("Total Shares Traded", "total_shares_traded"),
    ("Total Value Traded (GH¢)", "total_value_traded"),
]
_MEASURES = [c for _, c in _HEADERS[2:]]
_PRECISION = {c: (20 if c in ("total_shares_traded", "total_value_traded") else 12) for c in _MEASURES}

_cell_cols = ",\n    ".join(
    f"CASE WHEN coalesce(list_position(f.names, '{h}'), 0) > 0 THEN l.cells[list_position(f.names, '{h}')] END AS {c}"
    for h, c in _HEADERS
)
_measures = ", ".join(_MEASURES)


def export_steps(bounded: bool = True) -> str:
    """Shared steps: listed export files, header gate, canonical cells, parsed cells, clean rows,
    per-file best rows and history; measures parsed to the table types, or to DECIMAL(38,4) when
    not ``bounded``. Queries append their own SELECT."""
    parsed_measures = ",\n    ".join(
        f"{_number(_missing(c), _PRECISION[c] if bounded else 38)} AS {c}" for c in _MEASURES
    )
    return f"""
WITH listed AS (
  SELECT key, etag, size, last_modified, header,
         list_transform(header, lambda h: {_trim('h')}) AS names
  FROM bucket_objects
  WHERE regexp_matches(lower(key), '[.](csv|xlsx|xls)$')
    AND NOT starts_with(string_split(key, '/')[-1], '.')
    AND string_split(key, '/')[-1] <> 'complete_data.csv'
),
gate AS (
  SELECT key,
         coalesce(header IS NOT NULL AND list_contains(names, 'Daily Date') AND list_contains(names, 'Share Code'), false)
           AS accepted,
         CASE WHEN header IS NOT NULL AND list_contains(names, 'Daily Date') AND list_contains(names, 'Share Code')
              THEN NULL WHEN header IS NULL THEN 'unreadable' ELSE 'missing required column' END AS reason
  FROM listed
),
f AS (
  SELECT l.key AS source_file, l.names, l.etag, l.last_modified FROM listed l JOIN gate g USING (key) WHERE g.accepted
),
cells AS (
  SELECT f.source_file, l.line_no,
    {_cell_cols}
  FROM export_lines l JOIN f ON l.file_key = f.source_file
),
parsed AS (
  SELECT source_file, line_no,
    {_date(_missing('daily_date'))} AS date,
    {_code('share_code')} AS share_code,
    {parsed_measures},
    share_code AS raw_code, daily_date AS raw_date
  FROM cells
),
clean AS (
  SELECT source_file, line_no, date, share_code, {_measures}
  FROM parsed WHERE length(share_code) > 0 AND date IS NOT NULL
),
per_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, date, share_code
      ORDER BY total_value_traded DESC NULLS LAST,
        {", ".join(f"{c} DESC NULLS LAST" for c in _MEASURES if c != "total_value_traded")}, line_no) AS rn
    FROM clean) WHERE rn = 1
),
history AS (
  SELECT date, share_code, {_measures}, source_file FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, share_code
      ORDER BY total_value_traded DESC NULLS LAST, source_file,
        {", ".join(f"{c} DESC NULLS LAST" for c in _MEASURES if c != "total_value_traded")}) AS rn
    FROM per_file) WHERE rn = 1
)
"""


EXPORT_STEPS_SQL = export_steps()

LIST_EXPORT_FILES_SQL = EXPORT_STEPS_SQL + "SELECT key, etag, size FROM listed"
HEADER_GATE_REPORT_SQL = EXPORT_STEPS_SQL + "SELECT key, accepted, reason FROM gate"
CANONICAL_EXPORT_CELLS_SQL = EXPORT_STEPS_SQL + "SELECT * FROM cells"
CLEAN_EXPORT_ROWS_SQL = EXPORT_STEPS_SQL + "SELECT * FROM clean"
REJECTED_EXPORT_LINES_SQL = (
    EXPORT_STEPS_SQL
    + """SELECT source_file, line_no,
  CASE WHEN length(share_code) = 0 THEN 'blank_code' ELSE 'bad_date' END AS reason, raw_code, raw_date
FROM parsed WHERE length(share_code) = 0 OR date IS NULL"""
)
DEDUP_WITHIN_FILE_SQL = EXPORT_STEPS_SQL + "SELECT * FROM per_file"
REBUILD_HISTORY_FULL_SQL = EXPORT_STEPS_SQL + "SELECT * FROM history"
HISTORY_YEARLY_SUMMARY_SQL = (
    EXPORT_STEPS_SQL
    + """SELECT CAST(year(date) AS INT) AS yr, count(DISTINCT date) AS trading_days,
  count(DISTINCT share_code) AS stocks, CAST(sum(total_shares_traded) AS DECIMAL(38,4)) AS volume,
  CAST(sum(total_value_traded) AS DECIMAL(38,4)) AS value
FROM history GROUP BY 1 ORDER BY 1"""
)
HISTORY_PROFILE_SQL = (
    EXPORT_STEPS_SQL
    + """SELECT (SELECT count(*) FROM per_file) AS new_rows,
  (SELECT count(*) FROM per_file) - count(*) AS dupes_removed, count(*) AS total_rows,
  min(date) AS first_date, max(date) AS last_date, count(DISTINCT share_code) AS stocks,
  count(DISTINCT date) AS dates
FROM history"""
)
ROWS_PER_FILE_SQL = (
    EXPORT_STEPS_SQL
    + """SELECT f.source_file, count(p.source_file) AS rows
FROM f LEFT JOIN per_file p USING (source_file) GROUP BY f.source_file"""
)

_BOUNDS = {c: ("1e16" if c in ("total_shares_traded", "total_value_traded") else "1e8") for c in _MEASURES}

CONSTRAINT_VIOLATIONS_SQL = (
    export_steps(bounded=False)
    + """SELECT DISTINCT * FROM (
  SELECT date, share_code, 'null_key' AS rule, NULL AS detail FROM history WHERE date IS NULL OR share_code IS NULL
  UNION ALL SELECT date, share_code, 'code_too_long', 'share_code' FROM history WHERE length(share_code) > 20
  UNION ALL SELECT date, share_code, 'source_too_long', 'source_file' FROM history WHERE length(source_file) > 100
  UNION ALL SELECT date, share_code, 'duplicate_key', NULL FROM history GROUP BY date, share_code HAVING count(*) > 1
  """
    + "\n  ".join(
        f"UNION ALL SELECT date, share_code, 'measure_out_of_range', '{c}' FROM history WHERE abs({c}) >= {_BOUNDS[c]}"
        for c in _MEASURES
    )
    + ")"
)
