"""Data-quality operators: constraint checks, per-file quality, repetition, late rows and code census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import MISSING_TOKENS, clean_export_code, normalize_code
from .joins import bounded_broadcast

KEY = ["date", "share_code"]


def _rule(name: str, detail: str | None, broken: Column) -> Column:
    """A (rule, detail) struct where ``broken`` holds, else NULL."""
    return F.when(broken, F.struct(F.lit(name).alias("rule"), F.lit(detail).cast("string").alias("detail")))


def constraint_violations(candidates: DataFrame) -> DataFrame:
    """Every broken table rule of rows about to be loaded: one row per row, rule and column.

    Rules: 'null_key', 'duplicate_key', 'code_too_long' (> 20), 'source_too_long' (> 100) and
    'measure_out_of_range' (|price| >= 1e8, |volume or value| >= 1e16; detail names the column).
    ``candidates`` must carry measures parsed without the table's bounds.
    """
    checks: list[Column] = [
        _rule("null_key", None, F.col("date").isNull() | F.col("share_code").isNull()),
        _rule("code_too_long", "share_code", F.length("share_code") > S.MAX_CODE_LENGTH),
        _rule("source_too_long", "source_file", F.length("source_file") > S.MAX_SOURCE_LENGTH),
    ]
    for c in S.MEASURES:
        bound = S.VOLUME_BOUND if c in S.VOLUME_MEASURES else S.PRICE_BOUND
        checks.append(_rule("measure_out_of_range", c, F.abs(F.col(c)) >= F.lit(bound)))
    row_rules = candidates.select(*KEY, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    row_rules = row_rules.select(*KEY, "v.rule", "v.detail")
    duplicates = (
        candidates.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(*KEY, F.lit("duplicate_key").alias("rule"), F.lit(None).cast("string").alias("detail"))
    )
    return row_rules.unionByName(duplicates).distinct()


def _bad_number_count(parsed_cells: DataFrame) -> Column:
    """Measure cells that are present and not a missing token, yet parse to NULL."""
    total = F.lit(0)
    for c in S.MEASURES:
        raw = F.col(f"_raw_{c}")
        bad = raw.isNotNull() & ~raw.isin(MISSING_TOKENS) & F.col(c).isNull()
        total = total + bad.cast("int")
    return total


def data_quality_by_file(files: DataFrame, parsed: DataFrame, known: DataFrame) -> DataFrame:
    """Per accepted file: lines, rejected lines by reason, unparseable number cells among kept lines,
    duplicates removed by the per-file rule and kept lines with an unknown code (0 when none).

    ``parsed`` is ``parsed_export_cells`` with the raw measure cells as ``_raw_<name>``. One
    aggregation per file computes everything: the per-file rule keeps one row per distinct
    (date, code), so duplicates removed are kept lines minus their distinct keys.
    """
    codes = bounded_broadcast(known.select(F.col("share_code").alias("_known")).distinct())
    kept = (F.length("share_code") > 0) & F.col("date").isNotNull()
    with_known = parsed.join(codes, parsed.share_code == codes._known, "left")
    per_line = with_known.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.length("share_code") == 0).alias("blank_code"),
        F.count_if((F.length("share_code") > 0) & F.col("date").isNull()).alias("bad_date"),
        F.sum(F.when(kept, _bad_number_count(parsed)).otherwise(0)).cast("long").alias("bad_numbers"),
        F.count_if(kept).alias("kept"),
        F.count_distinct(F.when(kept, F.col("date")), F.col("share_code")).alias("deduped"),
        F.count_if(kept & F.col("_known").isNull()).alias("unknown"),
    )
    joined = files.join(per_line, "source_file", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "source_file",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("blank_code", zero).alias("blank_code"),
        F.coalesce("bad_date", zero).alias("bad_date"),
        F.coalesce("bad_numbers", zero).alias("bad_numbers"),
        (F.coalesce("kept", zero) - F.coalesce("deduped", zero)).alias("dupes_removed"),
        F.coalesce("unknown", zero).alias("unknown"),
    )


def duplicate_key_census(clean: DataFrame) -> DataFrame:
    """Per repeated (date, share_code): lines, files, distinct non-NULL values and NULL values.

    Distinct files and values are counted along sorted rows, which spill to disk, rather than in hash tables that
    hold every line several times.
    """
    key, value = Window.partitionBy(*KEY), F.col("total_value_traded")
    ranked = clean.select(*KEY, "source_file", value).withColumns(
        {"_file": F.dense_rank().over(key.orderBy("source_file")), "_value": F.dense_rank().over(key.orderBy(value.asc_nulls_last()))}
    )
    counts = ranked.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("_file").cast("long").alias("files"),
        F.coalesce(F.max(F.when(value.isNotNull(), F.col("_value"))), F.lit(0)).cast("long").alias("values"),
        F.count_if(value.isNull()).alias("null_values"),
    )
    return counts.filter(F.col("lines") > 1)


_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def file_month(key: Column) -> Column:
    """First day of the month a file is filed under: the year folder right after 'historical/' and
    the month abbreviation its name starts with (any case); NULL for other keys."""
    year = F.regexp_extract(key, r"^historical/([0-9]{4})/", 1)
    name = F.lower(F.substring_index(key, "/", -1))
    month = F.coalesce(*[F.when(name.startswith(m), F.lit(i)) for i, m in enumerate(_MONTHS, 1)])
    return F.when((year != "") & month.isNotNull(), F.make_date(year.cast("int"), month, F.lit(1)))


def late_export_rows(clean: DataFrame) -> DataFrame:
    """Rows filed under another month than their date's month; months_late = file month - date month."""
    filed = clean.withColumn("_filed", file_month(F.col("source_file"))).filter(F.col("_filed").isNotNull())
    months = (F.year("_filed") * 12 + F.month("_filed")) - (F.year("date") * 12 + F.month("date"))
    return filed.filter(months != 0).select("source_file", "line_no", *KEY, months.cast("int").alias("months_late"))


def history_gaps_by_file(files: DataFrame, clean: DataFrame) -> DataFrame:
    """Per file that is filed under a month, the market dates of that month on which it has no row.

    Market dates are the dates of all cleaned rows, whatever their file.
    """
    month = F.trunc("date", "month").alias("month")
    dates = clean.select("source_file", "date").distinct()
    calendar = dates.select(month, "date").distinct().groupBy("month").agg(F.sort_array(F.collect_list("date")).alias("market"))
    filed = files.select("source_file", file_month(F.col("source_file")).alias("month")).filter(F.col("month").isNotNull())
    own = dates.select("source_file", month, "date").groupBy("source_file", "month").agg(F.collect_list("date").alias("own"))
    none = F.array().cast("array<date>")
    joined = filed.join(bounded_broadcast(calendar), "month", "left").join(own, ["source_file", "month"], "left")
    market, has = F.coalesce("market", none), F.coalesce("own", none)
    missing = F.array_except(market, has)
    return joined.select(
        "source_file",
        "month",
        F.size(market).cast("long").alias("market_dates"),
        F.size(missing).cast("long").alias("missing"),
        missing.alias("missing_dates"),
        F.array_max(has).alias("last_date"),
    )


def ignored_downward_corrections(per_file: DataFrame, files: DataFrame, history: DataFrame) -> DataFrame:
    """Keys in two or more files whose newest file's row lost to another file's row in history."""
    dated = per_file.join(bounded_broadcast(files.select("source_file", "last_modified")), "source_file")
    newest = dated.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_files"),
        F.max_by(
            F.struct(F.col("source_file").alias("file"), F.col("total_value_traded").alias("value")),
            F.struct("last_modified", "source_file"),
        ).alias("_newest"),
    )
    kept = history.select(
        *KEY, F.col("source_file").alias("kept_file"), F.col("total_value_traded").alias("kept_value")
    )
    joined = newest.filter(F.col("_files") > 1).join(kept, KEY)
    return joined.filter(F.col("_newest.file") != F.col("kept_file")).select(
        *KEY,
        F.col("_newest.file").alias("newest_file"),
        F.col("_newest.value").alias("newest_value"),
        "kept_file",
        "kept_value",
    )


def unknown_codes(cells: DataFrame, mapped_quotes: DataFrame, known: DataFrame) -> DataFrame:
    """Cleaned codes missing from the known list, per source ('export', 'quote'), with occurrences."""
    export_codes = cells.select(
        F.lit("export").alias("source"), clean_export_code(F.col("share_code")).alias("share_code")
    )
    quote_codes = mapped_quotes.select(F.lit("quote").alias("source"), "share_code")
    codes = export_codes.unionByName(quote_codes).filter(F.length("share_code") > 0)
    counts = codes.groupBy("source", "share_code").agg(F.count(F.lit(1)).alias("rows"))
    listed = bounded_broadcast(known.select("share_code").distinct())
    return counts.join(listed, "share_code", "left_anti").select("source", "share_code", "rows").orderBy(
        "source", "share_code"
    )


def normalize_code_map(cells: DataFrame, parsed_quotes: DataFrame, table: DataFrame) -> DataFrame:
    """Every raw code spelling per source with its normal form and occurrences (raw NULL included)."""
    export = cells.select(
        F.lit("export").alias("source"),
        F.col("share_code").alias("raw_code"),
        clean_export_code(F.col("share_code")).alias("clean_code"),
    )
    quote = parsed_quotes.select(
        F.lit("quote").alias("source"), F.col("name").alias("raw_code"), normalize_code(F.col("name")).alias("clean_code")
    )
    stored = table.select(
        F.lit("table").alias("source"),
        F.col("share_code").alias("raw_code"),
        normalize_code(F.col("share_code")).alias("clean_code"),
    )
    return (
        export.unionByName(quote)
        .unionByName(stored)
        .groupBy("source", "raw_code", "clean_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def feed_vs_export_reconciliation(last_quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Feed quotes next to the export rows of the same key, with price and volume differences."""
    h = history.select(
        *KEY, F.col("closing_vwap").alias("export_price"), F.col("total_shares_traded").alias("export_volume")
    )
    q = last_quotes.select(
        *KEY, F.col("closing_vwap").alias("feed_price"), F.col("total_shares_traded").alias("feed_volume")
    )
    joined = q.join(h, KEY)
    return joined.select(
        *KEY,
        "feed_price",
        "export_price",
        (F.col("feed_price") - F.col("export_price")).cast("decimal(13,4)").alias("price_diff"),
        "feed_volume",
        "export_volume",
        (F.col("feed_volume") - F.col("export_volume")).cast("decimal(21,4)").alias("volume_diff"),
    )


def missing_trading_days(table: DataFrame) -> DataFrame:
    """Per stock: market dates between its first and last date on which it has no row.

    Market dates are the distinct dates of the table. Each gets its ordinal number once; a stock's
    span then covers ``last_no - first_no + 1`` market dates, found by two equi-joins, so no
    dates x stocks product is ever built. The numbering runs over the distinct dates only, a
    calendar-bounded set (about 250 a year).
    """
    numbered = table.select("date").distinct().withColumn(
        "day_no", F.row_number().over(Window.orderBy("date"))
    )
    spans = table.groupBy("share_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    first = numbered.select(F.col("date").alias("first_date"), F.col("day_no").alias("first_no"))
    last = numbered.select(F.col("date").alias("last_date"), F.col("day_no").alias("last_no"))
    joined = spans.join(bounded_broadcast(first), "first_date").join(bounded_broadcast(last), "last_date")
    market_days = (F.col("last_no") - F.col("first_no") + 1).cast("long")
    return joined.select(
        "share_code",
        "first_date",
        "last_date",
        market_days.alias("market_days"),
        "rows",
        (market_days - F.col("rows")).alias("missing_days"),
    )


def measure_consistency_checks(table: DataFrame) -> DataFrame:
    """Stored rows whose measures contradict each other, one row per row and broken rule.

    Rules: 'low_above_high' (year_low > year_high), 'bid_above_offer' (closing_bid > closing_offer),
    'negative_measure' (a price other than price_change, or a volume or value, below 0; detail names
    the column), 'value_without_volume' (value > 0 while volume is 0 or NULL) and
    'volume_without_value' (volume > 0 while value is 0 or NULL).
    """

    volume, value = F.col("total_shares_traded"), F.col("total_value_traded")
    checks = [
        _rule("low_above_high", None, F.col("year_low") > F.col("year_high")),
        _rule("bid_above_offer", None, F.col("closing_bid") > F.col("closing_offer")),
        _rule("value_without_volume", None, (value > 0) & F.coalesce(volume == 0, F.lit(True))),
        _rule("volume_without_value", None, (volume > 0) & F.coalesce(value == 0, F.lit(True))),
    ]
    checks += [_rule("negative_measure", c, F.col(c) < 0) for c in S.MEASURES if c != "price_change"]
    found = table.select(
        "id", *KEY, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v")
    )
    return found.select("id", *KEY, "v.rule", "v.detail")
