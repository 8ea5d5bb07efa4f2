"""Records of one export file's bytes, CSV or .xlsx, run inside executors.

A file is read through once to find its faults and once more for its records, so that however long it is, no more
than a frame of records is held. It depends on the standard library and pyarrow only, so it can be shipped to
executors by value.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa

RECORDS_SCHEMA = "file_key string, line_no int, cells array<string>, fault string"
RECORDS_TYPE = pa.schema([("file_key", pa.string()), ("line_no", pa.int32()), ("cells", pa.list_(pa.string())), ("fault", pa.string())])
RECORDS_PER_FRAME = 20_000

# Built-in number formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), 45, 46, 47}
SERIAL_EPOCH = dt.datetime(1899, 12, 30)


class Unreadable(ValueError):
    """The file is no table of the kind its name says; the message is the reason."""


def _csv_rows(content: bytes | pa.Buffer) -> Iterator[list[str]]:
    """All records with a non-empty cell; none may be wider than the first, the header."""
    csv.field_size_limit(max(len(content), 1))
    width, too_wide = None, False
    try:
        for row in csv.reader(io.TextIOWrapper(pa.BufferReader(content), encoding="utf-8-sig", newline="")):
            if any(row):
                width = width or len(row)
                too_wide |= len(row) > width
                yield row
    except UnicodeDecodeError as error:
        raise Unreadable("not_utf8") from error
    except csv.Error as error:
        # Text that is no UTF-8 further on is the graver fault.
        for _ in io.TextIOWrapper(pa.BufferReader(content), encoding="utf-8-sig", errors="strict"):
            pass
        raise Unreadable("damaged") from error
    if too_wide:
        raise Unreadable("more_cells_than_header")


def csv_records(content: bytes) -> list[list[str]]:
    """The records of a short CSV file."""
    return list(_csv_rows(content))


def _children(element: ElementTree.Element | None, *names: str) -> list[ElementTree.Element]:
    """Descendants along a path of tag names, whatever their namespace."""
    found = [] if element is None else [element]
    for name in names:
        found = [c for e in found for c in e if c.tag.rpartition("}")[2] == name]
    return found


def _shows_date(code: str) -> bool:
    """Outside quoted text and [...] sections, a date's format has d, m, y, h or s."""
    return bool(re.search("[dmyhs]", re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code), re.IGNORECASE))


def _text(element: ElementTree.Element) -> str:
    """A string item's text, runs joined, without phonetic hints."""
    return "".join(t.text or "" for t in _children(element, "t") + _children(element, "r", "t"))


def _column(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]*", reference)[0]:
        number = number * 26 + ord(letter) - 64
    return number - 1


def _elements(part: io.IOBase, *path: str) -> Iterator[ElementTree.Element]:
    """The elements at a path of tag names below the root, each dropped once the next one is asked for."""
    above: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if len(above) == len(path) and tuple(e.tag.rpartition("}")[2] for e in [*above[1:], element]) == path:
            yield element
        if 0 < len(above) <= len(path):
            above[-1].remove(element)


def _workbook_rows(content: bytes | pa.Buffer) -> Iterator[list[str]]:
    """Rows of the first sheet with a non-empty cell: text as stored, numbers as plain decimals, dates as
    ``yyyy-MM-dd HH:mm:ss``."""
    try:
        with zipfile.ZipFile(pa.BufferReader(content)) as book:
            part = lambda name: ElementTree.fromstring(book.read(name)) if name in book.namelist() else None
            first = _children(part("xl/workbook.xml"), "sheets", "sheet")[0]
            relation = next(v for k, v in first.attrib.items() if k.endswith("}id"))
            links = {r.get("Id"): r.get("Target") for r in _children(part("xl/_rels/workbook.xml.rels"), "Relationship")}
            target = links[relation]
            sheet = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            shared = []
            if "xl/sharedStrings.xml" in book.namelist():
                with book.open("xl/sharedStrings.xml") as strings:
                    shared = [_text(item) for item in _elements(strings, "si")]
            styles = part("xl/styles.xml")
            codes = {int(f.get("numFmtId")): f.get("formatCode", "") for f in _children(styles, "numFmts", "numFmt")}
            formats = [int(x.get("numFmtId", 0)) for x in _children(styles, "cellXfs", "xf")]
            dates = {i for i, f in enumerate(formats) if f in DATE_FORMATS or _shows_date(codes.get(f, ""))}
            if sheet not in book.namelist():
                return
            with book.open(sheet) as rows:
                for row in _elements(rows, "sheetData", "row"):
                    cells: list[str] = []
                    for cell in _children(row, "c"):
                        at = _column(cell.get("r", "")) if cell.get("r") else len(cells)
                        cells += [""] * (at + 1 - len(cells))
                        cells[at] = _cell_text(cell, shared, int(cell.get("s", 0)) in dates)
                    if any(cells):
                        yield cells
    except (zipfile.BadZipFile, ElementTree.ParseError, LookupError, ValueError, ArithmeticError, StopIteration, OSError, EOFError) as error:
        raise Unreadable("damaged") from error


def _cell_text(cell: ElementTree.Element, shared: list[str], is_date: bool) -> str:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(map(_text, _children(cell, "is")))
    value = "".join(v.text or "" for v in _children(cell, "v"))
    if not value or kind in ("str", "e"):
        return value
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "True" if value == "1" else "False"
    if is_date:
        return str(SERIAL_EPOCH + dt.timedelta(seconds=round(float(value) * 86400)))
    plain = f"{Decimal(value):f}"
    return plain.rstrip("0").rstrip(".") if "." in plain else plain


def _rows(key: str, content: bytes | pa.Buffer) -> Iterator[list[str]]:
    if not len(content):
        raise Unreadable("empty")
    if key.lower().endswith(".csv"):
        return _csv_rows(content)
    if key.lower().endswith(".xlsx"):
        return _workbook_rows(content)
    raise Unreadable("unsupported_format")


def file_records(key: str, content: bytes) -> list[list[str]]:
    """The records of a short file."""
    return list(_rows(key, content))


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per file its records, line 0 being the header and empty cells NULL, or one row with the fault."""
    for batch in batches:
        for name, document in zip(batch["key"], batch["content"], strict=True):
            key, content = name.as_py(), document.as_buffer()
            try:
                for _ in _rows(key, content):
                    pass
            except Unreadable as error:
                yield pa.record_batch([[key], [None], [None], [str(error)]], schema=RECORDS_TYPE)
                continue
            rows, start = _rows(key, content), 0
            while cells := [[c or None for c in row] for row in islice(rows, RECORDS_PER_FRAME)]:
                size = len(cells)
                yield pa.record_batch([[key] * size, range(start, start + size), cells, [None] * size], schema=RECORDS_TYPE)
                start += size
