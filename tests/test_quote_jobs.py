"""Quote, catalog and price-file jobs against their SQL statement."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import quote_jobs as qj
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

CASES = [
    (qj.clean_quote_panel, qj.CLEAN_QUOTE_PANEL_SQL, ["series", "date"]),
    (qj.quote_quality_report, qj.QUOTE_QUALITY_REPORT_SQL, ["venue"]),
    (qj.quote_corrections, qj.QUOTE_CORRECTIONS_SQL, ["series", "date"]),
    (qj.select_closes, qj.SELECT_CLOSES_SQL, ["series", "date"]),
    (qj.series_gaps, qj.SERIES_GAPS_SQL, ["series"]),
    (qj.price_history, qj.PRICE_HISTORY_SQL, ["series", "date"]),
    (qj.tag_cohorts, qj.TAG_COHORTS_SQL, ["series"]),
    (qj.series_manifest, qj.SERIES_MANIFEST_SQL, ["cohort", "series"]),
    (qj.cohort_comovement, qj.COHORT_COMOVEMENT_SQL, ["cohort", "series"]),
    (qj.write_price_files, qj.WRITE_PRICE_FILES_SQL, ["series"]),
    (qj.ingest_price_files, qj.INGEST_PRICE_FILES_SQL, ["file_name", "line_no"]),
    (qj.reconcile_price_files, qj.RECONCILE_PRICE_FILES_SQL, ["file_name"]),
    (qj.resolve_series_files, qj.RESOLVE_SERIES_FILES_SQL, ["entry_id"]),
    (qj.ingest_report, qj.INGEST_REPORT_SQL, ["entry_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    path = os.path.join(data_root(), folder)
    assert_same(job(spark, path), duckdb_result(path, sql), key)
