"""Shared ground of the corpus jobs: table readers, the word rule, and text as Arrow batches.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. On UTF-8 bytes, ``bytes.split()`` applies exactly that rule and ``bytes.lower()``
lower-cases exactly A-Z, so both are safe for any text.
"""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts are processed in groups of about this many bytes, so a batch of long texts never has all its
# words in memory at once.
GROUP_BYTES = 1 << 20


class WordMemory:
    """What a task has worked out about words, for those it met lately.

    Texts repeat most of their words. When ``limit`` words are held, they become the older half; words met
    again move to the newer one, the others go when it is full in turn. That costs time, but changes no value.
    """

    def __init__(self, work_out: Callable[[list[bytes]], Iterable[Any]], limit: int = 250_000):
        self.work_out, self.limit = work_out, limit
        self.newer: dict[bytes, Any] = {}
        self.older: dict[bytes, Any] = {}

    def of(self, texts: Iterable[list[bytes]]) -> dict[bytes, Any]:
        """A dictionary that holds at least the words of ``texts``."""
        if len(self.newer) >= self.limit:
            self.newer, self.older = {}, self.newer
        missing = set().union(*texts).difference(self.newer)
        self.newer.update((w, self.older[w]) for w in missing if w in self.older)
        new = list(missing.difference(self.older))
        self.newer.update(zip(new, self.work_out(new), strict=True))
        return self.newer


_prepared: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _prepared:
        package = Path(__file__).parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _prepared.add(context.applicationId)


def return_memory() -> None:
    """Give freed memory back to the system, since Python workers live on after a task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def batches_of_task(batches: Iterator[Any]) -> Iterator[Any]:
    """All batches of a task, whose memory is returned after the last one.

    What the worker's task before still held at that time, such as its words, is returned first.
    """
    return_memory()
    yield from batches
    return_memory()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The texts in runs of about ``group_bytes`` (at least one text), so that only a run is held twice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + group_bytes, side="right")))
        yield texts[start:stop].to_pylist()
        start = stop


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new path for one run under the folder that ``spark.checkpoint.dir`` names.

    Drivers and executors must all reach that folder. Only a local session without the setting gets a
    temporary folder, since it runs on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by driver and executors")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps, retries and lost
    executors start from the written rows instead of computing them again."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
