"""File catalog operators: which objects are exports, which headers pass, what changed, what to sync.

All inputs are listings (one row per object), so every operator here is a narrow projection or a
join between two listings keyed by object key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import trim_whitespace


def file_name(key: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(key, "/", -1)


def _is_export_name(key: Column, case_sensitive_suffix: bool) -> Column:
    name = file_name(key)
    suffix_text = key if case_sensitive_suffix else F.lower(key)
    suffix_ok = suffix_text.rlike(r"\.(csv|xlsx|xls)$")
    return suffix_ok & ~name.startswith(".") & (name != S.COMBINED_OUTPUT_NAME)


def list_export_files(objects: DataFrame) -> DataFrame:
    """Export files of a bucket listing: suffix .csv/.xlsx/.xls in any case, at any depth, skipping
    dotfiles and the combined output ``complete_data.csv`` (whose name is matched exactly)."""
    return objects.filter(_is_export_name(F.col("key"), case_sensitive_suffix=False))


def trimmed_header(header: Column) -> Column:
    return F.transform(header, trim_whitespace)


def _accepted(header: Column) -> Column:
    names = trimmed_header(header)
    return F.coalesce(
        header.isNotNull()
        & F.array_contains(names, S.REQUIRED_HEADERS[0])
        & F.array_contains(names, S.REQUIRED_HEADERS[1]),
        F.lit(False),
    )


def header_gate(files: DataFrame) -> DataFrame:
    """Accept a file when its trimmed header holds both 'Daily Date' and 'Share Code'.

    ``files`` is a listing with ``key`` and ``header``. reason: NULL when accepted, 'unreadable'
    when there is no header (corrupt files, legacy .xls), else 'missing required column'.
    """
    accepted = _accepted(F.col("header"))
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(F.col("header").isNull(), F.lit("unreadable"))
        .otherwise(F.lit("missing required column"))
    )
    return files.select("key", accepted.alias("accepted"), reason.alias("reason"))


def accepted_layouts(objects: DataFrame) -> DataFrame:
    """One row per accepted export file with the 1-based position of each canonical header in it
    (0 when absent; the first occurrence when a name repeats)."""
    files = list_export_files(objects).filter(_accepted(F.col("header")))
    names = trimmed_header(F.col("header"))
    positions = [
        F.array_position(names, header).cast("int").alias(f"pos_{column}")
        for header, column in S.CANONICAL_HEADERS
    ]
    return files.select(F.col("key").alias("source_file"), "etag", "last_modified", *positions)


def header_variants(objects: DataFrame) -> DataFrame:
    """Census of distinct header layouts (exact arrays) among listed export files."""
    files = list_export_files(objects).filter(F.col("header").isNotNull())
    variants = files.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    names = trimmed_header(F.col("header"))
    canonical = F.array(*[F.lit(h) for h, _ in S.CANONICAL_HEADERS])
    missing = F.filter(canonical, lambda h: ~F.array_contains(names, h))
    extra = F.filter(names, lambda n: ~F.array_contains(canonical, n) | n.isNull())
    return variants.select(
        "header",
        "files",
        _accepted(F.col("header")).alias("accepted"),
        missing.alias("missing"),
        extra.alias("extra"),
    )


def detect_changed_files(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify listed export files as 'new', 'changed' or 'unchanged' by exact etag comparison."""
    files = list_export_files(objects).select("key", "etag")
    seen = manifest.select("key", F.col("etag").alias("seen_etag"))
    status = (
        F.when(F.col("seen_etag").isNull(), F.lit("new"))
        .when(F.col("seen_etag") == F.col("etag"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return files.join(seen, "key", "left").select("key", "etag", status.alias("status"))


def stale_manifest_entries(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest entries whose key is no longer a listed export file."""
    files = list_export_files(objects).select("key")
    return manifest.join(files, "key", "left_anti").select("key", "etag", "rows", "processed_at")


def plan_file_sync(local_files: DataFrame, objects: DataFrame, prefix: str = "historical/") -> DataFrame:
    """Upload local export files that the bucket lacks or holds at another size; skip the rest.

    The suffix check is case-sensitive here, as the local copier matches it; nothing is deleted.
    """
    candidates = local_files.filter(_is_export_name(F.col("rel_path"), case_sensitive_suffix=True))
    candidates = candidates.select("rel_path", F.concat(F.lit(prefix), "rel_path").alias("key"), "size")
    remote = objects.select("key", F.col("size").alias("remote_size"))
    same = F.coalesce(F.col("remote_size") == F.col("size"), F.lit(False))
    action = F.when(same, F.lit("skip")).otherwise(F.lit("upload"))
    return candidates.join(remote, "key", "left").select("rel_path", "key", action.alias("action"))


def sync_upload_bytes(local_files: DataFrame, objects: DataFrame) -> DataFrame:
    """Files and bytes that a sync would upload, per first folder of their path (NULL outside any folder)."""
    uploads = plan_file_sync(local_files, objects).filter(F.col("action") == "upload").select("rel_path")
    folder = F.when(F.contains("rel_path", F.lit("/")), F.substring_index("rel_path", "/", 1))
    return (
        local_files.join(uploads, "rel_path", "left_semi")
        .groupBy(folder.alias("year_folder"))
        .agg(F.count("*").alias("files"), F.sum("size").alias("upload_bytes"))
    )


def file_outcome_counts(objects: DataFrame, manifest: DataFrame, local_files: DataFrame) -> DataFrame:
    """Files found, unchanged, new or changed, and rejected for a combine; uploads and skips for a sync.

    Every (job, status) pair is reported, with 0 when nothing falls in it.
    """
    changes = detect_changed_files(objects, manifest)
    gate = header_gate(list_export_files(objects))
    combine = changes.join(gate, "key", "left").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("status") == "unchanged").alias("unchanged"),
        F.count_if(F.col("status") != "unchanged").alias("new_or_changed"),
        F.count_if((F.col("status") != "unchanged") & ~F.col("accepted")).alias("rejected"),
    )
    combine_rows = combine.select(
        F.lit("combine").alias("job"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("files"))
                    for s in ("found", "unchanged", "new_or_changed", "rejected")
                ]
            )
        ).alias("o"),
    )
    sync = plan_file_sync(local_files, objects).agg(
        F.count_if(F.col("action") == "upload").alias("upload"),
        F.count_if(F.col("action") == "skip").alias("skip"),
    )
    sync_rows = sync.select(
        F.lit("sync").alias("job"),
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("files")) for s in ("upload", "skip")]
            )
        ).alias("o"),
    )
    return combine_rows.unionByName(sync_rows).select("job", "o.status", "o.files")
