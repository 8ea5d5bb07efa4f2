"""File-system helpers over Spark's Hadoop layer (local, HDFS or object stores alike)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def copy_file(spark: SparkSession, path: str, to: str) -> None:
    """Copy one file, byte by byte, to a new path."""
    fs, source = _fs_and_path(spark, path)
    other, target = _fs_and_path(spark, to)
    util = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil
    util.copy(fs, source, other, target, False, spark._jsparkSession.sessionState().newHadoopConf())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def version_number(version: str) -> int:
    return int(version[2:].partition("-")[0])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote."""
    fs, folder = _fs_and_path(spark, path)
    fs.delete(folder, True)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names ``v=<n>`` or ``v=<n>-<kind>...`` of the versions that were written to the end, oldest first."""
    names = [n for n in list_dirs(spark, root) if n.startswith("v=") and path_exists(spark, f"{root}/{n}/_SUCCESS")]
    return sorted(names, key=version_number)


def next_version(spark: SparkSession, root: str) -> str:
    """Path for the next version. Half-written versions keep their numbers, so a new run never meets one."""
    taken = [version_number(n) for n in list_dirs(spark, root) if n.startswith("v=")]
    return f"{root}/v={max(taken, default=-1) + 1}"


def stage(df, path: str):
    """Write ``df`` to ``path`` as Parquet and read it back.

    Used where a result feeds several later steps: it is computed once, and its lineage is cut so a
    lost executor recomputes from the staged files, not from the raw inputs.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_file(lines: DataFrame, path: str) -> None:
    """Write the one text column of ``lines``, held in order by one partition, as the file ``path``.

    The file gets its name once it is whole, so a reader never sees half of it. A file of that name must not exist.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    parts = f"{path}-parts-{uuid.uuid4().hex}"
    lines.write.text(parts)
    fs, folder = _fs_and_path(spark, parts)
    part = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    if not fs.rename(part, _fs_and_path(spark, path)[1]):
        raise OSError(f"could not give {part} the name {path}")
    fs.delete(folder, True)
