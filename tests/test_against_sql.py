"""Each job equals its reference SQL (DuckDB over the same Parquet tables) as a multiset of rows."""

from __future__ import annotations

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from marketlake import jobs
from marketlake.operators import exports_reference, quotes_reference, table_reference

REFERENCES = {}
for module in (exports_reference, table_reference, quotes_reference):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_") and name not in ("EXPORT_STEPS_SQL", "QUOTE_STEPS_SQL",
                                                                              "DEFAULT_RUN_TIME_SQL"):
            REFERENCES[name.removesuffix("_SQL").lower()] = getattr(module, name)


def test_every_reference_names_a_job():
    assert REFERENCES and all(hasattr(jobs, name) for name in REFERENCES)


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_job_matches_reference(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    cols, expected = rows_of_duck(con, REFERENCES[name])
    assert df.columns == cols
    problem = diff(rows_of_spark(df), expected)
    assert not problem, problem


ODD_CHECKED = [
    "canonical_export_cells",
    "clean_export_rows",
    "rejected_export_lines",
    "rebuild_history_full",
    "header_variants",
    "data_quality_by_file",
    "load_history_upsert",
    "repair_share_codes",
    "retract_withdrawn_files",
    "find_code_collisions",
    "per_stock_report",
    "yearly_provenance_summary",
    "daily_market_summary",
    "map_quote_records",
    "feed_outcome_counts",
    "refresh_all",
]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_on_odd_rows(spark, data_root, name):
    """The same comparison on the copy of the tables with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-data folder next to the scale folders")
    df = getattr(jobs, name)(spark, odd)
    cols, expected = rows_of_duck(duck(odd), REFERENCES[name])
    assert df.columns == cols
    problem = diff(rows_of_spark(df), expected)
    assert not problem, problem
