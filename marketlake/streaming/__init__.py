"""Structured Streaming jobs: quote snapshots into the table, export files into history."""
