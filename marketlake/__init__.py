"""marketlake: end-of-day market data ingest, merge, repair and reporting on Spark.

Modules:
    functions  Column expressions: code normal form, number and date parsing
    sources    readers of the market tables and of landed files
    sinks      writers: history table and CSV, manifest document, year-partitioned trading table
    operators  DataFrame -> DataFrame steps: catalog, exports, quotes, merge, repair, quality, reports
    plans      multi-step jobs that write: incremental combine, load, quote ingest, repair, refresh
    streaming  Structured Streaming versions of the quote feed and of the export combine
    jobs       named jobs over a data folder, one function of (spark, base_dir) each
"""

__version__ = "0.1.0"
