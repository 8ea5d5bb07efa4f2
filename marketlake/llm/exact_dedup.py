"""Exact deduplication of texts with a stateful stream.

The stream keeps one entry per distinct text on the executors' disks, without expiry: the text's digest,
the document that stays, where its content lies, and how many copies arrived. A corpus that keeps growing
is deduplicated by running the stream again from its checkpoint. Where the state reports a hit, the full
bytes of the documents involved are compared; texts that only share a digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .corpus import batches_of_task, read_table, shared_dir, unused_name, written

# Digests of 64 characters up to this number, about 20 MB, are broadcast; more are joined by a shuffle.
BROADCAST_DIGESTS = 200_000

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    # Otherwise each partition's store reserves 4 MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Executors close the stores of a finished stream when they next look after their stores.
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case; null counts as empty."""

    @F.arrow_udf("string")
    def lowered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(pc.ascii_lower, batches_of_task(batches))

    return lowered(F.coalesce(text, F.lit("")))


def text_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """``doc_id, digest, located_in``: the file of a document's row, empty if it is not read from files."""
    return docs.select(F.col(id_col).alias("doc_id"), digest(lower_ascii(F.col(text_col))).alias("digest"), F.input_file_name().alias("located_in"))


def run_dedup_stream(arrivals: DataFrame, checkpoint: str, classes_dir: str) -> None:
    """Take all that has arrived in the stream ``doc_id, digest, located_in`` into the state kept in ``checkpoint``.

    Each micro-batch writes the entries it changed to its own folder of ``classes_dir``, which a replay of
    the batch replaces. Entries only grow, so the largest values of a digest are its latest.
    """
    spark = arrivals.sparkSession
    entries = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "located_in")).alias("keeper"), F.count("*").alias("group_size"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{classes_dir}/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (
            entries.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_changes)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def repeated_texts(spark: SparkSession, classes_dir: str) -> DataFrame:
    """``digest, keep_id, group_size`` of the digests that more than one document has."""
    latest = spark.read.parquet(classes_dir).groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))
    return latest.where("group_size > 1").select("digest", F.col("keeper.doc_id").alias("keep_id"), "group_size")


def deduplicate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest identifier.

    Texts are equal when identical after lower-casing A-Z; a null text is an empty one. Returns ``doc_id,
    digest, keep_id, group_size, kept``, one row per input row. Rows that repeat an identifier and its text
    count as copies and are marked alike. An empty table gives no rows. Other columns of the input are not
    carried and may have any name.
    """
    spark = docs.sparkSession
    arrived, run = shared_dir(spark, "arrivals"), shared_dir(spark, "dedup")
    digests = text_digests(docs, id_col, text_col, digest)
    digests.write.parquet(arrived)
    reader = spark.readStream.schema(digests.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    run_dedup_stream(reader.parquet(arrived), f"{run}/checkpoint", f"{run}/classes")
    stored = spark.read.schema(digests.schema).parquet(arrived)
    if stored.isEmpty():
        return _decided(stored.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)}))
    repeated = written(repeated_texts(spark, f"{run}/classes"), "repeated")

    # Full bytes of the hits. Each task first merges its equal texts, so a text of many copies stays small.
    texts = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(F.col(text_col)).alias("text")).withColumn("digest", digest(F.col("text")))
    hits = texts.join(bounded_broadcast(repeated.select("digest"), BROADCAST_DIGESTS), "digest")
    exact = hits.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    shared = written(exact.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"), "shared-digests")

    found = stored.select("doc_id", "digest").join(repeated, "digest", "left")
    if not shared.isEmpty():
        apart = texts.join(shared, "digest").join(exact, ["digest", "text"]).select("digest", "doc_id", "keep_id", "group_size")
        found = found.join(shared, "digest", "left_anti").unionByName(apart)
    return _decided(found)


def _decided(found: DataFrame) -> DataFrame:
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id",
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text stays; each distinct text stays once."""
    decided = written(deduplicate(docs, id_col, text_col), "decided")
    name = unused_name(docs, "digest")
    marked = docs.withColumn(name, sha256(lower_ascii(F.col(text_col))))
    same = lambda other: docs[id_col].eqNullSafe(other["doc_id"]) & (marked[name] == other["digest"])
    dropped = decided.where("NOT kept").select("doc_id", "digest")
    rounds = -(-dropped.count() // BROADCAST_DIGESTS)
    left = marked
    # Many dropped rows are broadcast a part at a time, all met in one pass, since a shuffle would move every text.
    for i in range(rounds):
        part = dropped.where(F.pmod(F.xxhash64("digest"), F.lit(rounds)) == i)
        left = left.join(F.broadcast(part), same(part), "left_anti")
    # Rows that repeat both identifier and text are marked alike, so one of them is chosen here.
    twice = decided.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
    if not twice.isEmpty():
        once = left.join(twice, same(twice), "left_semi").dropDuplicates([id_col, name])
        left = left.join(twice, same(twice), "left_anti").unionByName(once)
    return left.drop(name)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that stays for every text of the corpus.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    return deduplicate(read_table(spark, base_dir, "documents")).withColumnRenamed("digest", "text_sha256")
