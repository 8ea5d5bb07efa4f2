"""Quote snapshots applied continuously to the trading table with Structured Streaming.

Snapshot rows (``path, trade_date, landed_at, body``) arrive from a file source. The stream's state holds, for
each date and stock, the quote that landed last, without expiry. So snapshots may arrive in any order and over
any number of batches: a late, older one is read but changes nothing, and the table ends as if all had come at
once. Each micro-batch applies the quotes that became the latest with the provisional-upsert rule inside
``foreachBatch``, stamping each row with the ``landed_at`` of its snapshot.

Progress lives in the checkpoint. A batch that fails after writing the table is replayed with the same
snapshots, finds its quotes applied and writes nothing. Faulty snapshots are written, with their path, to a
quarantine folder per batch, and what happened to each quote to an outcome folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..operators import merge, quotes
from ..plans.table_jobs import apply_records
from ..sinks.storage import path_exists, stage
from ..sinks.trading_table import TradingTableStore

SNAPSHOT_SCHEMA = "path string, trade_date string, landed_at timestamp, body string"
OUTCOME_SCHEMA = "kind string, snapshot string, date date, share_code string, records long, outcome string"

# State of the streams: on the executors' disks, so that it may outgrow their memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshot rows (Parquet files under ``path``) as a stream, oldest files first."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def latest_quotes(source: DataFrame) -> DataFrame:
    """Per date and stock the quote that landed last, and per snapshot its fault and nameless records, with counts."""
    # One file may hold many snapshots; dealt out, they are not all parsed by the task that reads it.
    dealt = source.repartition(source.sparkSession.sparkContext.defaultParallelism)
    events = quotes.feed_events(quotes.tokenised_snapshots(dealt))
    values = ["landed_at", "path", "pos", *S.FEED_MEASURES, "source_file", "trade_date", "fault"]
    latest = events.groupBy("kind", "snapshot", "date", "share_code").agg(F.max(F.struct(*values)).alias("latest"), F.count("*").alias("records"))
    return latest.select("kind", "snapshot", "date", "share_code", "records", "latest.*")


def start_quote_stream(
    spark: SparkSession,
    source: DataFrame,
    store: TradingTableStore,
    checkpoint: str,
    work_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying ``source`` snapshots to ``store``; returns the running query."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        staged_at = f"{work_dir}/stage/batch-{batch_id}-{uuid.uuid4().hex}"
        found = stage(batch, f"{staged_at}-found")
        faults = found.filter("kind = 'fault'").select(F.col("snapshot").alias("path"), "trade_date", "landed_at", "fault")
        # One folder per batch, replaced when a batch is replayed, so each fault is reported once.
        faults.write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch={batch_id}")
        records = found.filter("kind = 'quote'").withColumn("loaded_at", F.col("landed_at"))
        fresh = stage(merge.not_yet_applied(store.read(), records), f"{staged_at}-fresh")
        outcomes = apply_records(store, fresh, staged_at)
        seen = found.select("kind", "snapshot", "date", "share_code", "records").join(outcomes, ["date", "share_code"], "left")
        seen.select("kind", "snapshot", "date", "share_code", "records", "outcome").write.mode("overwrite").parquet(f"{work_dir}/outcomes/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        writer = latest_quotes(source).writeStream.outputMode("update").foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def feed_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """``metric, value`` of a quote stream so far: records mapped and skipped, snapshots quarantined, and how many
    dates and stocks had a row inserted, a row updated, or a quote blocked."""
    path = f"{work_dir}/outcomes"
    seen = spark.read.schema(OUTCOME_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], OUTCOME_SCHEMA)
    # The stream counts a key's records from its beginning, so a key's highest count holds all of them.
    keys = seen.groupBy("kind", "snapshot", "date", "share_code").agg(
        F.max("records").alias("records"), *[F.max((F.col("outcome") == o).cast("long")).alias(o) for o in ("inserted", "updated", "blocked")]
    )
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("records")))
    metrics = {"mapped": total("quote"), "skipped": total("skipped"), "quarantined": F.count_if(F.col("kind") == "fault")}
    metrics |= {o: F.sum(o) for o in ("inserted", "updated", "blocked")}
    row = keys.agg(*[F.coalesce(c, F.lit(0)).alias(name) for name, c in metrics.items()])
    return row.select(F.explode(F.create_map(*[x for name in metrics for x in (F.lit(name), F.col(name))])).alias("metric", "value"))
