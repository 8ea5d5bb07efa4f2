"""Export-line operators: map cells to canonical columns, clean, and keep the best row per key.

Keep-best is a top-1 per key (``row_number() == 1``), which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one row per key, so a key
repeated across thousands of files (or one hot key holding a large share of all lines) never sends
more than one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import (
    clean_export_code,
    grouped_number_text,
    normalize_code,
    parse_dayfirst_date,
    parse_grouped_number,
    parse_plain_number,
    parse_unbounded_number,
    trim_whitespace,
    unbounded_number,
)
from .catalog import accepted_layouts
from .joins import bounded_broadcast

CELL_COLUMNS = [column for _, column in S.CANONICAL_HEADERS]


def canonical_export_cells(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per line of an accepted export file, cells mapped to the 13 canonical columns by the
    file's own header (trimmed names, exact match). Absent names and short lines give NULL; cell text
    is unchanged."""
    layouts = bounded_broadcast(accepted_layouts(objects).drop("etag", "last_modified"))
    joined = lines.join(layouts, lines.file_key == layouts.source_file, "inner")
    # A position of 0 (name absent) reads index -1, which ``get`` answers with NULL.
    cells = [F.get(F.col("cells"), F.col(f"pos_{c}") - 1).alias(c) for c in CELL_COLUMNS]
    return joined.select("source_file", "line_no", *cells)


def _measure(c: str, bounded: bool) -> Column:
    # No missing-value token has the shape of a number, so the parser already reads them as NULL.
    number = parse_grouped_number(F.col(c), S.measure_type(c)) if bounded else parse_unbounded_number(F.col(c))
    return number.alias(c)


def parsed_export_cells(cells: DataFrame, bounded: bool = True, keep_raw: bool = False) -> DataFrame:
    """Canonical cells with the cleaned code and parsed date and measures, before any row is dropped.

    Keeps ``raw_code`` and ``raw_date`` (and each raw measure cell as ``_raw_<name>`` with
    ``keep_raw``). With ``bounded=False`` measures are parsed wide, so values that overflow the
    table types survive for constraint checks.
    """
    raw = [F.col(c).alias(f"_raw_{c}") for c in S.MEASURES] if keep_raw else []
    return cells.select(
        "source_file",
        "line_no",
        # As for measures, no missing-value token has the shape of a date.
        parse_dayfirst_date(F.col("daily_date")).alias("date"),
        clean_export_code(F.col("share_code")).alias("share_code"),
        *[_measure(c, bounded) for c in S.MEASURES],
        F.col("share_code").alias("raw_code"),
        F.col("daily_date").alias("raw_date"),
        *raw,
    )


def clean_export_rows(cells: DataFrame, bounded: bool = True) -> DataFrame:
    """Typed rows: normalized code, day-first date, parsed measures; rows without code or date dropped."""
    found = cells.select(
        "source_file",
        "line_no",
        parse_dayfirst_date(F.col("daily_date")).alias("date"),
        clean_export_code(F.col("share_code")).alias("share_code"),
        *[grouped_number_text(F.col(c)).alias(c) for c in S.MEASURES],
    )
    # Rows are dropped by an empty array instead of a filter. Spark would move a filter into the join that finds
    # the cells, and there read every date and code a second time, in code too long to be compiled.
    complete = (F.length("share_code") > 0) & F.col("date").isNotNull()
    key = F.inline(F.when(complete, F.array(F.struct("date", "share_code"))))
    kept = found.select("source_file", "line_no", key, *S.MEASURES)
    value = (lambda c: F.col(c).try_cast(S.measure_type(c))) if bounded else (lambda c: unbounded_number(F.col(c)))
    return kept.select("source_file", "line_no", "date", "share_code", *[value(c).alias(c) for c in S.MEASURES])


def bound_measures(rows: DataFrame) -> DataFrame:
    """Measures parsed without bounds, cast to the table types: NULL where a value does not fit.

    Equal to parsing with the bounds, since both round half-up to 4 decimals first.
    """
    return rows.select(
        *[F.col(c).try_cast(S.measure_type(c)).alias(c) if c in S.MEASURES else F.col(c) for c in rows.columns]
    )


def rejected_export_lines(cells: DataFrame) -> DataFrame:
    """Lines cleaning drops: 'blank_code' (checked first), else 'bad_date'; with the raw cell texts."""
    parsed = parsed_export_cells(cells)
    reason = F.when(F.length("share_code") == 0, F.lit("blank_code")).when(F.col("date").isNull(), F.lit("bad_date"))
    return (
        parsed.select("source_file", "line_no", reason.alias("reason"), "raw_code", "raw_date")
        .filter(F.col("reason").isNotNull())
    )


def _measures_desc(exclude: tuple[str, ...] = ()) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in S.MEASURES if c not in exclude]


def keep_first(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order`` (a top-1 that Spark limits on the map side)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedup_within_file(clean: DataFrame) -> DataFrame:
    """Per (source_file, date, share_code): highest traded value (NULL last), then higher measures in
    column order (NULL last), then the smaller line number."""
    order = [
        F.col("total_value_traded").desc_nulls_last(),
        *_measures_desc(exclude=("total_value_traded",)),
        F.col("line_no").asc(),
    ]
    return keep_first(clean, ["source_file", "date", "share_code"], order)


def across_files_order(extra: list[Column] | None = None) -> list[Column]:
    """Cross-file rule: highest traded value (NULL last), smaller source_file, higher measures."""
    return [
        F.col("total_value_traded").desc_nulls_last(),
        F.col("source_file").asc(),
        *_measures_desc(exclude=("total_value_traded",)),
        *(extra or []),
    ]


def best_row_per_key(rows: DataFrame, extra_order: list[Column] | None = None) -> DataFrame:
    """One history row per (date, share_code) under the cross-file rule; exact copies collapse."""
    return keep_first(rows, ["date", "share_code"], across_files_order(extra_order)).select(*S.HISTORY_COLUMNS)


def rebuild_history(clean: DataFrame) -> DataFrame:
    """History from empty state: the best row per (date, share_code) over every accepted file.

    Applying the per-file rule and then the cross-file rule picks the same row as one top-1 under
    the cross-file order extended by line number: the winner has the highest value, its file is the
    smallest among the files holding that value, and inside that file it is that file's own winner.
    So a single shuffle on (date, share_code) suffices.
    """
    return best_row_per_key(clean, [F.col("line_no").asc()])


def merge_into_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add per-file deduplicated rows to stored history; rows are never retracted.

    The cross-file rule decides; on an exact tie the incoming row wins over the stored one.
    """
    stored = history.select(*S.HISTORY_COLUMNS, F.lit(1).alias("_stored"))
    fresh = incoming.select(*S.HISTORY_COLUMNS, F.lit(0).alias("_stored"))
    return best_row_per_key(stored.unionByName(fresh), [F.col("_stored").asc()])


def history_revisions(per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Every row that history has held for a key, with the time from and until which it did.

    ``per_file`` holds the deduplicated rows of all files, ``files`` when each arrived (``last_modified``). A row enters
    history when no row that arrived before or with it comes first under the cross-file rule.
    """
    arrived = per_file.join(bounded_broadcast(files.select("source_file", "last_modified")), "source_file")
    key = ["date", "share_code"]
    ranked = arrived.withColumn("_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*across_files_order())))
    # All that arrived until then, files of the same moment included.
    until = Window.partitionBy(*key).orderBy("last_modified").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = ranked.withColumn("_best", F.min("_rank").over(until)).filter(F.col("_rank") == F.col("_best"))
    next_one = F.lead("last_modified").over(Window.partitionBy(*key).orderBy("last_modified"))
    return held.select(*key, F.col("last_modified").alias("valid_from"), next_one.alias("valid_to"), *S.MEASURES, "source_file")


def prepare_history(text: DataFrame) -> DataFrame:
    """Re-clean history read back from CSV text before loading: drop NULL or blank codes, normalize
    codes (dropping any left empty), read dates day first (dropping failures) and read measures as
    plain numbers ('nan' and other text give NULL). No sentinel rule and no deduplication."""
    code = normalize_code(F.col("share_code"))
    present = F.col("share_code").isNotNull() & (F.length(trim_whitespace(F.col("share_code"))) > 0)
    rows = text.filter(present).select(
        parse_dayfirst_date(F.col("date")).alias("date"),
        code.alias("share_code"),
        *[parse_plain_number(F.col(c), S.measure_type(c)).alias(c) for c in S.MEASURES],
        "source_file",
    )
    return rows.filter((F.length("share_code") > 0) & F.col("date").isNotNull())
