"""Unzipping of .xlsx workbooks inside executors: the XML parts of each workbook's first sheet.

It depends on the standard library and pandas only, so it can be shipped to executors by value.
The XML itself is parsed by Spark (``from_xml``), not here.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd

PARTS_SCHEMA = "path string, sheet string, shared string, styles string"

_ATTR = re.compile(r'([\w:]+)="([^"]*)"')


def _elements(xml: str, tag: str) -> list[dict[str, str]]:
    """Attributes of every ``<tag .../>`` element, in document order."""
    return [dict(_ATTR.findall(m.group(1))) for m in re.finditer(rf"<(?:\w+:)?{tag}\b([^>]*)>", xml)]


def first_sheet_path(workbook: str, rels: str) -> str:
    """Zip path of the workbook's first sheet, following its relationship id."""
    sheets = _elements(workbook, "sheet")
    rel_id = next(v for k, v in sheets[0].items() if k.endswith(":id"))
    target = next(r["Target"] for r in _elements(rels, "Relationship") if r.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def workbook_parts(content: bytes) -> tuple[str | None, str | None, str | None]:
    """(sheet, shared strings, styles) XML of the first sheet; (None, None, None) if unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            names = set(z.namelist())
            sheet = first_sheet_path(
                z.read("xl/workbook.xml").decode("utf-8"), z.read("xl/_rels/workbook.xml.rels").decode("utf-8")
            )

            def read(name: str) -> str | None:
                return z.read(name).decode("utf-8") if name in names else None

            return read(sheet), read("xl/sharedStrings.xml"), read("xl/styles.xml")
    except (zipfile.BadZipFile, KeyError, StopIteration, IndexError, UnicodeDecodeError):
        return None, None, None


def unzip_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [workbook_parts(content) for content in batch["content"]]
        yield pd.DataFrame(
            {
                "path": batch["path"],
                "sheet": [p[0] for p in parts],
                "shared": [p[1] for p in parts],
                "styles": [p[2] for p in parts],
            }
        )
