"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.functions import normalize_code
from marketlake.operators import reports
from marketlake.sources import MarketTables
from marketlake.streaming.quotes import latest_quotes


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_keep_best_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs._history(MarketTables(spark, small_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cleaning_stays_in_the_jvm(spark, small_dir):
    plan = _plan(jobs.clean_export_rows(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_node not in plan


def test_cleaning_reads_each_date_once(spark, small_dir):
    plan = _plan(jobs.clean_export_rows(spark, small_dir))
    assert plan.count("d/M/yyyy[ HH:mm:ss]") == 1


def test_census_holds_each_line_once(spark, small_dir):
    assert "Expand" not in _plan(jobs.duplicate_key_census(spark, small_dir))


def test_snapshots_of_one_file_are_dealt_out(spark, small_dir):
    assert "RoundRobinPartitioning" in _plan(latest_quotes(MarketTables(spark, small_dir).quote_snapshots().coalesce(1)))


def test_date_range_reaches_the_scan(spark, small_dir):
    table = MarketTables(spark, small_dir).eod_prices()
    df = reports.lookup_by_date_range(table, dt.date(2020, 1, 1), dt.date(2020, 3, 31))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01), LessThanOrEqual(date,2020-03-31)]" in plan


def test_spellings_of_a_stock_reach_the_scan(spark, small_dir):
    table = MarketTables(spark, small_dir).eod_prices()
    code = jobs.most_traded_code(reports.code_spellings(table))
    found = jobs.lookup_by_stock(spark, small_dir)
    pushed = [line for line in _plan(found).splitlines() if "PushedFilters" in line]
    assert len(pushed) == 1 and ("In(share_code" in pushed[0] or "EqualTo(share_code" in pushed[0])
    cleaned = table.filter(normalize_code(F.col("share_code")) == code)
    assert found.count() == cleaned.count() > 0


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.yearly_summary(spark, small_dir))
    assert "ReadSchema: struct<date:date,share_code:string,total_shares_traded:decimal(20,4),total_value_traded:decimal(20,4)>" in plan


def test_broadcast_only_within_the_row_limit(spark):
    from marketlake.operators.joins import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
    over = _plan(big.join(bounded_broadcast(small, max_rows=9), "k"))
    assert "SortMergeJoin" in over and "BroadcastHashJoin" not in over


def test_spread_leaves_parallel_scans_alone(spark):
    from marketlake.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 100, numPartitions=cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 100, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores
