"""Multi-step jobs that write: incremental combine, history load, quote ingest, key repair, refresh."""
