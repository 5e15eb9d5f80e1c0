"""Forecast reports against their SQL statement, on clean and dirty data."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import forecast_reports as fr
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

CASES = [
    (fr.model_mae, fr.MODEL_MAE_SQL, ["model_id"]),
    (fr.series_mae, fr.SERIES_MAE_SQL, ["model_id", "series"]),
    (fr.macro_mae, fr.MACRO_MAE_SQL, ["model_id"]),
    (fr.monthly_summary, fr.MONTHLY_SUMMARY_SQL, ["model_id", "series", "month"]),
    (fr.error_band, fr.ERROR_BAND_SQL, ["model_id", "series", "date"]),
    (fr.compare_models, fr.COMPARE_MODELS_SQL, ["series"]),
    (fr.gain_by_volatility, fr.GAIN_BY_VOLATILITY_SQL, ["volatility_group"]),
    (fr.naive_echo_report, fr.NAIVE_ECHO_REPORT_SQL, ["model_id", "series"]),
    (fr.collapse_report, fr.COLLAPSE_REPORT_SQL, ["model_id", "series"]),
    (fr.bias_coverage, fr.BIAS_COVERAGE_SQL, ["model_id", "series"]),
    (fr.forecast_trace, fr.FORECAST_TRACE_SQL, ["model_id", "series", "date"]),
    (fr.model_leaderboard, fr.MODEL_LEADERBOARD_SQL, ["model_id"]),
    (fr.cohort_error_summary, fr.COHORT_ERROR_SUMMARY_SQL, ["model_id", "cohort"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, key):
    path = os.path.join(data_root(), folder)
    assert_same(job(spark, path), duckdb_result(path, sql), key)
