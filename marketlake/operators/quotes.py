"""Quote-feed operators: parse landed snapshots, map records to table rows, pick the record that counts.

A snapshot is one landed file: ``path``, the ``trade_date`` text of its folder, ``landed_at`` and a
JSON ``body``. Bodies are tokenised by Python's ``json`` in Arrow batches (``mapInPandas``), the one
step that needs Python: Spark's JSON reader rewrites number literals (``0.00`` -> ``0.0``), accepts
trailing garbage and reads a lone object as a one-element array, while every field here must keep
its text exactly as written. Everything after tokenising is native Spark.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import (
    normalize_code,
    parse_plain_number,
    parse_trade_date,
    traded_value,
)
from . import snapshot_tokens
from .exports import keep_first

# Executors receive the tokeniser by value, so they need no copy of this package to run it.
cloudpickle.register_pickle_by_value(snapshot_tokens)


def tokenised_snapshots(snapshots: DataFrame) -> DataFrame:
    """A summary row (``pos`` NULL, ``fault`` set for a body that is not a JSON array) and one row
    per array element for every snapshot, with ``landed_at`` restored as a timestamp."""
    slim = snapshots.select("path", "trade_date", F.unix_micros("landed_at").alias("landed_us"), "body")
    tokens = slim.mapInPandas(snapshot_tokens.tokenise_bodies, snapshot_tokens.TOKENISED_SCHEMA)
    return tokens.withColumn("landed_at", F.timestamp_micros("landed_us")).drop("landed_us")


def parse_quote_snapshots(tokens: DataFrame) -> DataFrame:
    """One row per array element of every body that parses as a JSON array; raw field texts."""
    return _records(tokens).select("path", "trade_date", "pos", *S.QUOTE_RECORD_FIELDS)


def _records(tokens: DataFrame) -> DataFrame:
    """Element rows only (bodies that are arrays have no fault; their elements have a position)."""
    return tokens.filter(F.col("pos").isNotNull())


def dated_snapshots(tokens: DataFrame) -> DataFrame:
    """Summary rows of snapshots under a valid trade date, whether or not their body can be read."""
    summary = tokens.filter(F.col("pos").isNull())
    return summary.withColumn("date", parse_trade_date(F.col("trade_date"))).filter(F.col("date").isNotNull())


def snapshot_quarantine(snapshots: DataFrame, tokens: DataFrame) -> DataFrame:
    """Snapshots that cannot be applied: bad trade-date folder first, else an invalid or non-array body."""
    bad_date = snapshots.filter(parse_trade_date(F.col("trade_date")).isNull()).select(
        "path", "trade_date", "landed_at", F.lit("bad_trade_date").alias("fault")
    )
    bad_body = tokens.filter(
        F.col("pos").isNull() & F.col("fault").isNotNull() & parse_trade_date(F.col("trade_date")).isNotNull()
    ).select("path", "trade_date", "landed_at", "fault")
    return bad_date.unionByName(bad_body)


def _table_values(provider: str) -> list[Column]:
    """A record's code, feed measures and source as the table holds them."""
    return [
        normalize_code(F.col("name")).alias("share_code"),
        parse_plain_number(F.col("price"), S.PRICE_TYPE).alias("closing_vwap"),
        parse_plain_number(F.col("change"), S.PRICE_TYPE).alias("price_change"),
        parse_plain_number(F.col("volume"), S.VOLUME_TYPE).alias("total_shares_traded"),
        traded_value(F.col("price"), F.col("volume"), S.VOLUME_TYPE).alias("total_value_traded"),
        F.concat(F.lit(f"{S.FEED_PREFIX}{provider}:"), F.col("trade_date")).alias("source_file"),
    ]


def map_quote_records(tokens: DataFrame, provider: str = S.FEED_PROVIDER) -> DataFrame:
    """Table rows from parsed records of snapshots with a valid trade date; nameless records skipped.

    Keeps ``landed_at`` for ordering. The traded value is price x volume from the unrounded fields.
    """
    valid = _records(tokens).withColumn("date", parse_trade_date(F.col("trade_date")))
    valid = valid.filter(F.col("date").isNotNull())
    mapped = valid.select("path", "pos", "date", *_table_values(provider), "landed_at")
    return mapped.filter(F.col("share_code").isNotNull() & (F.length("share_code") > 0))


def feed_events(tokens: DataFrame, provider: str = S.FEED_PROVIDER) -> DataFrame:
    """What snapshots bring, in one pass: each ``quote``, each ``skipped`` nameless record, and each snapshot's ``fault``.

    Quotes carry the columns of ``map_quote_records``; ``snapshot`` is the path where something could not be applied.
    """
    date = parse_trade_date(F.col("trade_date"))
    found = tokens.select("path", "trade_date", "landed_at", "pos", date.alias("date"), *_table_values(provider), "fault")
    fault = F.when(F.col("date").isNull(), F.lit("bad_trade_date")).otherwise(F.col("fault"))
    named = F.coalesce(F.length("share_code") > 0, F.lit(False))
    kind = F.when(F.col("pos").isNull(), F.when(fault.isNotNull(), F.lit("fault"))).when(
        F.col("date").isNotNull(), F.when(named, F.lit("quote")).otherwise(F.lit("skipped"))
    )
    found = found.withColumns({"kind": kind, "fault": fault}).filter(F.col("kind").isNotNull())
    return found.withColumn("snapshot", F.when(F.col("kind") != "quote", F.col("path")))


MAPPED_COLUMNS = ["path", "pos", "date", "share_code", *S.FEED_MEASURES, "source_file"]


def skipped_records(tokens: DataFrame) -> DataFrame:
    """Parsed records of valid trade dates whose name is missing or cleans to empty."""
    valid = _records(tokens).withColumn("date", parse_trade_date(F.col("trade_date")))
    code = normalize_code(F.col("name"))
    return valid.filter(F.col("date").isNotNull() & (code.isNull() | (F.length(code) == 0)))


def last_quote_per_code(mapped: DataFrame) -> DataFrame:
    """Per (date, share_code) the record delivered last: latest landed_at, then path, then position."""
    order = [F.col("landed_at").desc(), F.col("path").desc(), F.col("pos").desc()]
    return keep_first(mapped, ["date", "share_code"], order)


MARKET_CLOSE = "15:00:00"


def snapshot_arrival_delay(snapshots: DataFrame) -> DataFrame:
    """Hours from the market's close (UTC) to the first and last landed snapshot of each valid trade date.

    Every landed file counts, whatever its body; a file that landed before the close has a negative delay.
    """
    date = parse_trade_date(F.col("trade_date"))
    hour, minute, second = map(int, MARKET_CLOSE.split(":"))
    # Counted from the epoch, so that the session's time zone plays no part.
    close = F.unix_date("date") * F.lit(86_400_000_000) + (hour * 3600 + minute * 60 + second) * 1_000_000
    delay = (F.unix_micros("landed_at") - close) / F.lit(3.6e9)
    dated = snapshots.select(date.alias("date"), "landed_at").filter(F.col("date").isNotNull())
    return dated.groupBy(F.col("date").alias("trade_date")).agg(
        F.count("*").alias("snapshots"), F.min(delay).alias("first_delay_hours"), F.max(delay).alias("last_delay_hours")
    )


def preview_quotes(mapped: DataFrame, size: int = 3) -> DataFrame:
    """The first ``size`` kept records of each snapshot, ranked by position."""
    w = Window.partitionBy("path").orderBy("pos")
    ranked = mapped.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= size)
    return ranked.select("path", "rank", "share_code", "closing_vwap", "price_change", "total_shares_traded")
