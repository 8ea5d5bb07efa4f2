"""Results do not depend on the session time zone."""

from __future__ import annotations

from marketlake import jobs

CHECKED = ["replay_incremental_combines", "manifest_json_roundtrip", "ingest_quote_snapshot", "yearly_summary"]


def test_jobs_ignore_session_time_zone(spark, small_dir):
    utc = {name: sorted(getattr(jobs, name)(spark, small_dir).collect()) for name in CHECKED}
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        for name in CHECKED:
            assert sorted(getattr(jobs, name)(spark, small_dir).collect()) == utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
