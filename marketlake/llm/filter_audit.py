"""How quality filters work together: what each removes in every order, what only it catches, and what it costs.

Each part of the corpus keeps, for each filter, the sorted list of the documents that fail it, cut into ranges
of document numbers. Every order of filters removes unions of these lists. So each range merges its lists to
the unions of all sets of filters, each from a smaller union and one more list; a search of the longer list
skips what lies between two numbers of the shorter one. Only sizes leave a range, and their sums answer for
all orders.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .corpus import read_table, utf8, written

FEWEST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
ROWS_PER_RANGE = 1 << 19
BROADCAST_ROWS = 500_000

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of characters that take several bytes
_SYMBOLS = re.compile(rb"[#$%&*|]")


def failed_rules(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, holds many capitals, or holds a symbol of markup."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _LATER_BYTES))
    return (
        len(words) < FEWEST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * characters,
        _SYMBOLS.search(text) is not None,
    )


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``row, doc_id, part, A, B, C, D, E``: which filters each text fails, a null text being empty.

    A: fewer than 50 words. B: fewer than 65 in a hundred words are distinct. C: more than 5 in a hundred characters are
    A-Z. D: holds one of ``#$%&*|``. E: equals the text of a smaller identifier. ``row`` numbers the rows.
    """

    @F.arrow_udf("struct<A:boolean,B:boolean,C:boolean,D:boolean,digest:binary>")
    def judged(texts: pa.Array) -> pa.Array:
        found = [(*failed_rules(text := t.as_py()), hashlib.blake2b(text, digest_size=16).digest()) for t in texts]
        columns = list(zip(*found)) or [()] * 5
        types = [pa.bool_()] * 4 + [pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["A", "B", "C", "D", "digest"])

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    made = docs.select(F.col(id_col).alias("doc_id"), part.alias("part"), judged(utf8(F.col(text_col))).alias("j"))
    made = written(made.select("doc_id", "part", "j.*").withColumn("row", F.monotonically_increasing_id()), "judged")
    copied = made.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    found = made.join(bounded_broadcast(copied.select("digest", "first"), BROADCAST_ROWS), "digest", "left")
    return found.select("row", "doc_id", "part", *"ABCD", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"))


def posting_lists(failures: DataFrame, names: Sequence[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """For each ``part`` and ``range`` of rows, their number ``documents`` and the sorted rows for which each of ``names`` holds."""
    lists = [F.sort_array(F.collect_list(F.when(F.col(n), F.col("row")))).alias(n) for n in names]
    placed = failures.withColumn("range", F.expr(f"row div {rows_per_range}"))
    return written(placed.groupBy("part", "range").agg(F.count("*").alias("documents"), *lists), "posting-lists")


def places_in(there: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the sorted ``wanted`` stands or would stand in the sorted list ``there``, and whether it is there.

    Each search starts from the place of the one before and leaps ahead in doubling steps, then halves the last.
    """
    at = np.searchsorted(there, wanted)
    held = np.zeros(len(wanted), dtype=bool)
    inside = at < len(there)
    held[inside] = there[at[inside]] == wanted[inside]
    return at, held


def union_sizes(lists: Sequence[np.ndarray], marks: Sequence[np.ndarray]) -> np.ndarray:
    """For each set of lists, by the sum of their bits: the size of their union, and how many of each mark it holds."""
    sizes = np.zeros((1 << len(lists), 1 + len(marks)), dtype=np.int64)
    unions = {0: np.zeros(0, dtype=np.int64)}
    for union in range(1, 1 << len(lists)):
        added = union.bit_length() - 1
        before = union ^ (1 << added)
        at, held = places_in(unions[before], lists[added])
        new = lists[added][~held]
        unions[union] = np.insert(unions[before], at[~held], new)
        sizes[union] = sizes[before] + [len(new), *(places_in(mark, new)[1].sum() for mark in marks)]
    return sizes


def orders_report(sizes: np.ndarray, documents: int, filters: Sequence[str]) -> pd.DataFrame:
    """What every step of every order removes, from the sizes of all unions."""
    rows = []
    everything = (1 << len(filters)) - 1
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            own, after = 1 << f, before | (1 << f)
            removed, good, toxic = (sizes[after] - sizes[before]).tolist()
            unique = int(sizes[everything][0] - sizes[everything ^ own][0])
            name = "".join(filters[i] for i in order)
            rows.append((name, step, f, documents - int(sizes[after][0]), removed, int(sizes[own][0]) - removed, unique, good, toxic))
            before = after
    report = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    report["shapley"] = report.groupby("filter")["removed"].transform("sum")
    return report.drop(columns="filter")


def audit_filters(failures: DataFrame, filters: Sequence[str], good: str, toxic: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Effect of every filter at every step of every order, for each part.

    ``failures`` holds a unique number ``row``, a ``part`` that is not null, and a boolean for each of ``filters`` (up to
    six or so, since all their orders are reported), named by one letter, and for the marks ``good`` and ``toxic``; null counts as
    false. Returns ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley``: documents left after the step, removed by it, failing its filter but removed earlier, failing no
    other filter, removed though good, removed and toxic, and removed by its filter summed over all orders. An
    empty table gives no rows.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lists = [np.asarray(batch[name][i].values, dtype=np.int64) for name in (*filters, good, toxic)]
                sizes = union_sizes(lists[:-2], lists[-2:])
                yield pa.record_batch([batch["part"].slice(i, 1), batch["documents"].slice(i, 1), pa.array([sizes.ravel().tolist()])], ["part", "documents", "sizes"])

    lists = posting_lists(failures, [*filters, good, toxic], rows_per_range)
    ranges = lists.mapInArrow(merged, "part string, documents long, sizes array<long>")
    width = 3 << len(filters)
    sums = F.array(*[F.sum(F.get("sizes", F.lit(i))) for i in range(width)])
    parts = ranges.groupBy("part").agg(F.sum("documents").alias("documents"), sums.alias("sizes"))

    def reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                report = orders_report(np.asarray(row.sizes).reshape(-1, 3), row.documents, filters)
                report.insert(0, "part", row.part)
                yield report

    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return parts.mapInPandas(reported, f"part string, filter_order string, step int, {counts}")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five text filters over all documents by source, with the labels of quality and toxicity."""
    labels = read_table(spark, base_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failures = text_failures(read_table(spark, base_dir, "documents")).join(labels, "doc_id", "left")
    return audit_filters(failures, "ABCDE", "good", "toxic")
