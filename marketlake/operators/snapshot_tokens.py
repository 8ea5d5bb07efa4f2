"""Tokeniser of quote snapshot bodies, run inside executors on Arrow batches.

It depends on the standard library and pandas only, so it can be shipped to executors by value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd

# Records are handed on in frames of about this many, however many snapshots a batch holds.
ROWS_PER_FRAME = 50_000

FIELDS = ("name", "price", "change", "volume")

TOKENISED_SCHEMA = (
    "path string, trade_date string, landed_us long, pos int, "
    "name string, price string, change string, volume string, fault string"
)


def _literal(text: str) -> str:
    return text


def field_text(value) -> str | None:
    """Text of a JSON value: string content, number literal as written, true/false; None for null."""
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, str):
        return value
    return json.dumps(value)


def tokenise(body) -> tuple[str | None, list[tuple]]:
    """(fault, records) of one body: fault 'invalid_json' or 'not_an_array', else the field texts of
    each array element in order. Numbers keep their literal text: the parser hands them over as text."""
    try:
        doc = json.loads(body, parse_float=_literal, parse_int=_literal, parse_constant=_literal)
    except (ValueError, TypeError, RecursionError):
        return "invalid_json", []
    if not isinstance(doc, list):
        return "not_an_array", []
    records = []
    for record in doc:
        fields = record if isinstance(record, dict) else {}
        records.append(tuple(field_text(fields.get(f)) for f in FIELDS))
    return None, records


def tokenise_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per snapshot, one summary row (pos NULL) carrying its fault or NULL, then one row per array
    element with its position and field texts."""
    columns = ("path", "trade_date", "landed_us", "pos", *FIELDS, "fault")
    for batch in batches:
        out: dict[str, list] = {k: [] for k in columns}
        for row in batch.itertuples(index=False):
            if len(out["path"]) >= ROWS_PER_FRAME:
                yield _frame(out)
                out = {k: [] for k in columns}
            fault, records = tokenise(row.body)
            rows = [(None, (None,) * len(FIELDS), fault)] + [(pos, fields, None) for pos, fields in enumerate(records)]
            for pos, fields, fault in rows:
                out["path"].append(row.path)
                out["trade_date"].append(row.trade_date)
                out["landed_us"].append(row.landed_us)
                out["pos"].append(pos)
                for name, value in zip(FIELDS, fields):
                    out[name].append(value)
                out["fault"].append(fault)
        if out["path"]:
            yield _frame(out)


def _frame(out: dict[str, list]) -> pd.DataFrame:
    frame = pd.DataFrame(out)
    frame["pos"] = frame["pos"].astype("Int32")
    frame["landed_us"] = frame["landed_us"].astype("Int64")
    return frame
