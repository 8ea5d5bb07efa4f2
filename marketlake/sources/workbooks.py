"""Export workbooks (.xlsx) read as export lines: the first sheet's rows as text cells.

Executors unzip each workbook in Python (``workbook_parts``, shipped by value); everything else is
Spark: ``from_xml`` parses the sheet, shared strings and styles, cells are exploded, shared strings
and date styles are joined in by key, and rows are put back together by column letter. Output
matches ``export_lines``: line 0 is the header row, cells are text, absent cells are NULL.

Cell text follows what a spreadsheet reader hands over as strings: shared and inline strings as
written, booleans as True/False, numbers as stored, and date-formatted numbers as
``yyyy-MM-dd HH:mm:ss`` (serial day numbers counted from 1899-12-30).
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import workbook_parts
from .files import _qualified, _relative, export_lines

cloudpickle.register_pickle_by_value(workbook_parts)

SHEET_SCHEMA = (
    "sheetData struct<row: array<struct<_r: long, c: array<struct<_r: string, _t: string, _s: int, "
    "v: string, is: struct<t: string>>>>>>"
)
SHARED_SCHEMA = "si array<struct<t: string, r: array<struct<t: string>>>>"
STYLES_SCHEMA = (
    "numFmts struct<numFmt: array<struct<_numFmtId: int, _formatCode: string>>>, "
    "cellXfs struct<xf: array<struct<_numFmtId: int>>>"
)

# Built-in number formats that show a date or a time: ids 14 to 22 and 45 to 47.
BUILTIN_DATE_FORMATS = [14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47]
# Day 0 of spreadsheet serial dates, as seconds since 1970-01-01: 1899-12-30.
SERIAL_EPOCH_DAYS = 25569


def _is_date_format(code):
    """A custom format shows a date when, outside quoted text and [...] sections, it has d, m, y, h or s."""
    bare = F.regexp_replace(F.regexp_replace(code, r'"[^"]*"', ""), r"\[[^\]]*\]", "")
    return bare.rlike("[dmyhsDMYHS]")


def workbook_lines(spark: SparkSession, root: str, prefix: str = "historical/") -> DataFrame:
    """Rows of the first sheet of every .xlsx file under ``root`` as (file_key, line_no, cells)."""
    root_uri = _qualified(spark, root)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .load(root)
        .select("path", "content")
    )
    parts = files.mapInPandas(workbook_parts.unzip_workbooks, workbook_parts.PARTS_SCHEMA).filter(
        F.col("sheet").isNotNull()
    )
    # Rows without any value are skipped before numbering, so a row's position is its line number.
    sheet_rows = F.from_xml("sheet", SHEET_SCHEMA)["sheetData"]["row"]
    filled = F.filter(
        sheet_rows, lambda row: F.exists(row["c"], lambda c: c["v"].isNotNull() | c["is"]["t"].isNotNull())
    )
    rows = parts.select("path", F.posexplode(filled).alias("line_no", "row"))
    cells = rows.select("path", "line_no", F.explode("row.c").alias("c")).select(
        "path",
        "line_no",
        F.aggregate(
            F.split(F.regexp_extract("c._r", "^([A-Z]+)", 1), ""),
            F.lit(0),
            lambda acc, ch: acc * 26 + F.ascii(ch) - 64,
        ).alias("col"),
        F.col("c._t").alias("t"),
        F.col("c._s").alias("s"),
        F.col("c.v").alias("v"),
        F.col("c.is.t").alias("inline"),
    )
    shared = parts.filter(F.col("shared").isNotNull()).select(
        "path", F.posexplode(F.from_xml("shared", SHARED_SCHEMA)["si"]).alias("idx", "si")
    ).select("path", "idx", F.coalesce("si.t", F.array_join("si.r.t", "")).alias("text"))
    styles = parts.filter(F.col("styles").isNotNull()).select(
        "path", F.from_xml("styles", STYLES_SCHEMA).alias("st")
    )
    formats = styles.select("path", F.explode("st.numFmts.numFmt").alias("f")).select(
        "path", F.col("f._numFmtId").alias("fmt"), F.col("f._formatCode").alias("code")
    )
    xfs = styles.select("path", F.posexplode("st.cellXfs.xf").alias("s", "xf")).select(
        "path", "s", F.col("xf._numFmtId").alias("fmt")
    )
    date_styles = xfs.join(formats, ["path", "fmt"], "left").select(
        "path",
        "s",
        (F.col("fmt").isin(BUILTIN_DATE_FORMATS) | F.coalesce(_is_date_format(F.col("code")), F.lit(False))).alias(
            "is_date"
        ),
    )
    shared_match = (cells.path == shared.path) & (cells.v.try_cast("int") == shared.idx) & (cells.t == "s")
    typed = cells.join(shared, shared_match, "left")
    typed = typed.select(cells["*"], shared.text).join(date_styles, ["path", "s"], "left")
    serial = F.col("v").try_cast("double")
    # Wall-clock text of the serial day number, built without the session time zone.
    seconds = F.round((serial - SERIAL_EPOCH_DAYS) * 86400).cast("long")
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    second_of_day = F.pmod(seconds, F.lit(86400))
    as_datetime = F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad((second_of_day / 3600).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((F.pmod(second_of_day, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(second_of_day, F.lit(60)).cast("string"), 2, "0"),
    )
    value = (
        F.when(F.col("t") == "s", F.col("text"))
        .when(F.col("t") == "inlineStr", F.col("inline"))
        .when(F.col("t") == "b", F.when(F.col("v") == "1", F.lit("True")).otherwise(F.lit("False")))
        .when(F.col("t").isin("str", "e"), F.col("v"))
        .when(F.coalesce(F.col("is_date"), F.lit(False)) & serial.isNotNull(), as_datetime)
        .otherwise(F.col("v"))
    )
    by_row = typed.select("path", "line_no", "col", value.alias("value")).groupBy("path", "line_no").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("m"), F.max("col").alias("width")
    )
    assembled = by_row.select(
        "path",
        "line_no",
        F.transform(F.sequence(F.lit(1), F.col("width")), lambda i: F.element_at("m", i)).alias("cells"),
    )
    return assembled.select(
        _relative("path", root_uri, prefix).alias("file_key"), F.col("line_no").cast("int"), "cells"
    )


def folder_lines(spark: SparkSession, root: str, prefix: str = "historical/") -> DataFrame:
    """Lines of every CSV file and workbook under ``root``, line 0 being each file's header."""
    return export_lines(spark, root, prefix).unionByName(workbook_lines(spark, root, prefix))
