"""History CSV and manifest JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions import format_dayfirst
from .storage import path_exists, publish_file

# --- history CSV --------------------------------------------------------------------------------


def write_history_csv(history: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header of the 14 history columns, dd/MM/yyyy dates, plain decimal text and
    empty fields for NULL. Rows are globally ordered by date then code: the sort range-partitions
    the rows, and part files follow the ranges in name order."""
    text = history.select(
        F.col("date").alias("_d"),
        format_dayfirst(F.col("date")).alias("date"),
        "share_code",
        *[F.col(c).cast("string").alias(c) for c in S.MEASURES],
        "source_file",
    )
    (
        text.orderBy("_d", "share_code")
        .drop("_d")
        .write.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )


def publish_history_csv(history: DataFrame, path: str) -> None:
    """The CSV of ``write_history_csv`` as one file named ``path``; its rows are put in order by one task."""
    columns = [format_dayfirst(F.col("date")).alias("date"), "share_code", *[F.col(c).cast("string").alias(c) for c in S.MEASURES], "source_file"]
    rows = history.select(F.lit(1).alias("part"), F.col("date").alias("day"), "share_code", F.to_csv(F.struct(*columns), {"escape": '"'}).alias("value"))
    header = history.sparkSession.createDataFrame([(0, ",".join(S.HISTORY_COLUMNS))], "part int, value string")
    lines = rows.unionByName(header, allowMissingColumns=True).repartition(1).sortWithinPartitions("part", "day", "share_code")
    publish_file(lines.select("value"), path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """The history CSV as text: every field a string, empty fields NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in S.HISTORY_COLUMNS])
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


# --- manifest document --------------------------------------------------------------------------

MANIFEST_ENTRY = "struct<etag: string, rows: bigint, processed_at: string>"
MANIFEST_SCHEMA = "key string, etag string, rows bigint, processed_at timestamp_ntz"
# How a document written here spells one entry: a line of its own, with a comma before all but the first.
_ENTRY_LINE = r'^,?("(?:[^"\\\\]|\\\\.)*":\{.*\})$'


def write_manifest_json(manifest: DataFrame, path: str) -> None:
    """Save the manifest as a folder that holds the document of ``publish_manifest_json`` as its only part."""
    _manifest_lines(manifest).write.text(path)


def publish_manifest_json(manifest: DataFrame, path: str) -> None:
    """Save ``(key, etag, rows, processed_at)`` as the file ``path``, one JSON object ``{"key": {"etag", "rows", "processed_at"}}``."""
    publish_file(_manifest_lines(manifest), path)


def _manifest_lines(manifest: DataFrame) -> DataFrame:
    """Lines of the manifest's document in order.

    processed_at is yyyy-MM-ddTHH:mm:ss (fractions dropped). Each entry is a line of its own, so that one task
    can write any number of them without holding them.
    """
    entry = F.struct("etag", F.col("rows").cast("long").alias("rows"), F.date_format("processed_at", "yyyy-MM-dd'T'HH:mm:ss").alias("processed_at"))
    member = F.regexp_extract(F.to_json(F.create_map("key", entry)), r"^\{(.*)\}$", 1)
    first = manifest.agg(F.min("key")).first()[0]
    comma = F.when(F.col("key") == F.lit(first), F.lit("")).otherwise(F.lit(","))
    entries = manifest.select(F.lit(1).alias("part"), "key", F.concat(comma, member).alias("value"))
    braces = manifest.sparkSession.createDataFrame([(0, None, "{"), (2, None, "}")], "part int, key string, value string")
    lines = entries.unionByName(braces).repartition(1).sortWithinPartitions("part", "key")
    return lines.select("value")


def manifest_entries(documents: DataFrame) -> DataFrame:
    """Entries of manifest documents held whole in ``value``, indented or not; a malformed or blank one fails.

    Rows without a document give no entries.
    """
    kind = f"map<string, {MANIFEST_ENTRY}>"
    unreadable = F.raise_error(F.lit("a manifest document holds no JSON object")).cast(kind)
    parsed = F.coalesce(F.from_json("value", kind, {"mode": "FAILFAST"}), unreadable)
    members = documents.select(F.when(F.col("value").isNotNull(), parsed).alias("members"))
    return members.select(F.explode("members").alias("key", "entry")).select(
        "key",
        "entry.etag",
        "entry.rows",
        F.col("entry.processed_at").cast("timestamp_ntz").alias("processed_at"),
    )


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """The manifest document as a table. A missing document is an empty table; a malformed one fails.

    A document with one entry per line is read in parallel, any other as a whole.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    lines = spark.read.text(path).filter(F.length(F.trim("value")) > 0)
    entry = F.regexp_extract("value", _ENTRY_LINE, 1)
    opened, closed, other = lines.agg(
        F.count_if(F.col("value") == "{"),
        F.count_if(F.col("value") == "}"),
        F.count_if(~F.col("value").isin("{", "}") & (entry == "")),
    ).first()
    if opened + closed + other == 0:
        raise ValueError(f"manifest {path} is empty")
    if (opened, closed, other) != (1, 1, 0):
        return manifest_entries(spark.read.text(path, wholetext=True).filter(F.length(F.trim("value")) > 0))
    members = lines.filter(entry != "").select(F.concat(F.lit("{"), entry, F.lit("}")).alias("value"))
    return manifest_entries(members)
