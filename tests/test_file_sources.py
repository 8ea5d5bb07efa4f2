"""Export and snapshot files read from a folder give the same results as the stored tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from builders import CANONICAL, JAN_LINES, LATE_HEADER, LATE_LINES, QUOTE_BODY

from marketlake.operators import catalog, exports, quotes
from marketlake.sources import files


def _write_csv(path: str, header: list[str], rows: list[list[str]]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(buf.getvalue())


def test_export_folder_round_trip(spark, work_dir):
    root = f"{work_dir}/historical"
    # Invented export files: the two fixture files, a note with a quoted line break, and a notes file.
    _write_csv(f"{root}/2024/jan.csv", CANONICAL, JAN_LINES)
    _write_csv(f"{root}/2023/late.CSV", LATE_HEADER, [LATE_LINES[0], LATE_LINES[1][:4] + ["two\nlines"]])
    with open(f"{root}/2024/notes.txt", "w") as fh:
        fh.write("not an export\n")
    lines = files.export_lines(spark, root)
    listing = files.export_listing(spark, root, lines=lines)
    keys = {r.key: r for r in listing.collect()}
    assert set(keys) == {"historical/2024/jan.csv", "historical/2023/late.CSV", "historical/2024/notes.txt"}
    assert keys["historical/2023/late.CSV"].header == LATE_HEADER
    assert keys["historical/2024/notes.txt"].header is None
    gate = {r.key: r.accepted for r in catalog.header_gate(catalog.list_export_files(listing)).collect()}
    assert gate == {"historical/2024/jan.csv": True, "historical/2023/late.CSV": True}

    data = files.data_lines(lines)
    late = {r.line_no: r.cells for r in data.filter("file_key = 'historical/2023/late.CSV'").collect()}
    assert late[2][4] == "two\nlines" and late[1][0] == "GCB"
    clean = exports.clean_export_rows(exports.canonical_export_cells(listing, data))
    history = {(r.date, r.share_code): r.source_file for r in exports.rebuild_history(clean).collect()}
    assert history[(dt.date(2024, 1, 3), "GCB")] == "historical/2023/late.CSV"
    assert len(history) == 5


def test_snapshot_folder(spark, work_dir):
    root = f"{work_dir}/quotes"
    # Invented snapshot files, one of them cut off mid-way.
    for folder, name, body in [("trade_date=2024-01-04", "0001.json", QUOTE_BODY),
                               ("trade_date=20240105", "0001.json", "[]"),
                               ("trade_date=2024-01-05", "0002.json", '[{"name": "A"')]:
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/{name}", "w") as fh:
            fh.write(body)
    snaps = files.snapshot_files(spark, root)
    rows = {r.path: r.trade_date for r in snaps.collect()}
    assert rows == {
        "quotes/trade_date=2024-01-04/0001.json": "2024-01-04",
        "quotes/trade_date=20240105/0001.json": "20240105",
        "quotes/trade_date=2024-01-05/0002.json": "2024-01-05",
    }
    tokens = quotes.tokenised_snapshots(snaps)
    assert quotes.map_quote_records(tokens).count() == 4
    faults = {r.fault for r in quotes.snapshot_quarantine(snaps, tokens).collect()}
    assert faults == {"bad_trade_date", "invalid_json"}
