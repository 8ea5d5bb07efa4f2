"""Publishing trading-table rows to a relational table over JDBC.

Executors write the rows in parallel to a staging table (``batchsize`` rows per round trip); one
set-based statement then merges the staging table into the target under either upsert rule:

* ``authoritative``: a staged row replaces the target row of its key entirely (history loads);
* ``provisional``: a staged row inserts a new key, or updates the four feed measures, the source and
  the load time only where the target row itself came from the feed (quote ingest).

The merge is PostgreSQL ``INSERT ... ON CONFLICT`` and needs a unique constraint on
``(date, share_code)``. Rows must be unique per key before publishing (keep-best or last-record-wins
already guarantee it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S

KEY = ("date", "share_code")


def merge_statement(target: str, staging: str, policy: str) -> str:
    """The statement that merges ``staging`` into ``target`` under ``policy``."""
    columns = [*S.HISTORY_COLUMNS, "loaded_at"]
    if policy == "authoritative":
        updated = [c for c in columns if c not in KEY]
        guard = ""
    elif policy == "provisional":
        updated = [*S.FEED_MEASURES, "source_file", "loaded_at"]
        guard = f"\nWHERE {target}.source_file LIKE '{S.FEED_PREFIX}%'"
    else:
        raise ValueError(f"unknown upsert policy {policy!r}")
    names = ", ".join(columns)
    sets = ",\n    ".join(f"{c} = EXCLUDED.{c}" for c in updated)
    return (
        f"INSERT INTO {target} ({names})\nSELECT {names} FROM {staging}\n"
        f"ON CONFLICT ({', '.join(KEY)}) DO UPDATE SET\n    {sets}{guard}"
    )


def publish_jdbc(
    rows: DataFrame,
    url: str,
    target: str,
    policy: str,
    properties: dict[str, str],
    staging: str | None = None,
    batch_size: int = 500,
) -> None:
    """Write ``rows`` to a staging table in parallel, then merge it into ``target`` in one statement."""
    staging = staging or f"{target}_staging"
    statement = merge_statement(target, staging, policy)
    # Feed records carry four measures; the others are written as typed NULLs.
    columns = [
        F.col(c) if c in rows.columns else F.lit(None).cast(S.measure_type(c)).alias(c)
        for c in [*S.HISTORY_COLUMNS, "loaded_at"]
    ]
    (
        rows.select(*columns)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", True)
        .jdbc(url, staging, properties=properties)
    )
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()
