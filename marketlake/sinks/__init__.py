"""Sinks: the year-partitioned trading table, the history CSV, the manifest document and JDBC publishing."""

from .documents import read_history_csv, read_manifest_json, write_history_csv, write_manifest_json

__all__ = [
    "read_history_csv",
    "read_manifest_json",
    "write_history_csv",
    "write_manifest_json",
]
