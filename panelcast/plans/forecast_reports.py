"""Jobs over the stored forecasts of a data folder.

Each job takes ``(spark, folder)``, reads ``forecasts`` (and ``catalog`` where
needed) from the folder and returns the report as a DataFrame.  The SQL
constants state the same reports in portable SQL over the raw tables; the test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..operators import splits as sp
from ..sources.tables import load


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return ev.usable_forecasts(load(spark, folder, "forecasts"))


def model_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled MAE of each model's latest usable forecasts."""
    return ev.model_mae(_usable(spark, folder))


def series_mae(spark: SparkSession, folder: str) -> DataFrame:
    """MAE of each model on each series."""
    return ev.series_mae(_usable(spark, folder))


def macro_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of per-series MAEs for each model."""
    return ev.macro_mae(_usable(spark, folder))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, series and calendar month: means, error spread, 1.96-sd band."""
    return ev.monthly_summary(_usable(spark, folder))


def error_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable forecast with a one-sd error band of its model and series."""
    return ev.error_band(_usable(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-task against single-task trees on shared dates, per series."""
    return ev.compare_models(_usable(spark, folder), "trees_multi_v1", "trees_single_v1")


def gain_by_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-task against single-task trees over four groups of series, from calm to volatile."""
    return ev.gain_by_volatility(_usable(spark, folder), "trees_multi_v1", "trees_single_v1")


def naive_echo_report(spark: SparkSession, folder: str) -> DataFrame:
    """Model error against the naive forecast, and distance from it."""
    return ev.naive_echo_report(_usable(spark, folder))


def collapse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of predictions relative to spread of actuals."""
    return ev.collapse_report(_usable(spark, folder))


def bias_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Mean signed error and one-sd band coverage per model and series."""
    return ev.bias_coverage(_usable(spark, folder))


def forecast_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Last 261 forecasts per model and series with naive value and band."""
    return ev.forecast_trace(_usable(spark, folder), 261)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked by macro MAE."""
    return ev.model_leaderboard(_usable(spark, folder))


def cohort_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and request cohort: series forecast and their mean MAE."""
    per_series = ev.series_mae(_usable(spark, folder))
    return ev.cohort_error_summary(per_series, load(spark, folder, "catalog"))


def series_results(spark: SparkSession, folder: str, model_id: str = "trees_multi_v1", series: str | None = None,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """One series' forecasts of one model from ``start`` to ``end``, with errors.

    By default the first series by name, over the calendar year of its last
    forecast.  Raises ``ValueError`` for a model or a series without any usable
    forecast; a series that only other models forecast gives no rows.
    """
    usable = _usable(spark, folder)
    own = usable.where(F.col("model_id") == model_id)
    first = own.agg(F.min("series")).first()[0]
    if first is None:
        raise ValueError(f"no forecasts of model {model_id!r}")
    # Fails for a series that no model forecasts.
    rows = ev.select_series(usable, first if series is None else series,
                            ["model_id", "series", "date", "actual", "predicted", "error", "abs_error"])
    rows = rows.where(F.col("model_id") == model_id)
    last = end or rows.agg(F.max("date")).first()[0]
    if last is None:
        return rows
    return sp.slice_dates(rows, start or f"{str(last)[:4]}-01-01", last)



# Portable SQL of the same reports, over tables named as in the data folder.

USABLE_FORECASTS_SQL = r"""
WITH latest AS (
  SELECT model_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series,
         target_date AS date, actual, predicted, created_at, forecast_id
  FROM forecasts
  QUALIFY row_number() OVER (
    PARTITION BY model_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), target_date
    ORDER BY created_at DESC, forecast_id DESC) = 1),
usable AS (
  SELECT model_id, series, date, actual, predicted,
         actual - predicted AS error, abs(actual - predicted) AS abs_error
  FROM latest
  WHERE coalesce(isfinite(actual), false) AND coalesce(isfinite(predicted), false))
"""

MODEL_MAE_SQL = USABLE_FORECASTS_SQL + """
SELECT model_id, count(*) AS rows, avg(abs_error) AS mae FROM usable GROUP BY model_id
"""

SERIES_MAE_SQL = USABLE_FORECASTS_SQL + """
SELECT model_id, series, count(*) AS rows, avg(abs_error) AS mae
FROM usable GROUP BY model_id, series
"""

MACRO_MAE_SQL = USABLE_FORECASTS_SQL + """
SELECT model_id, count(*) AS series, avg(mae) AS macro_mae
FROM (SELECT model_id, series, avg(abs_error) AS mae FROM usable GROUP BY 1, 2)
GROUP BY model_id
"""

MONTHLY_SUMMARY_SQL = USABLE_FORECASTS_SQL + """
SELECT model_id, series, CAST(month(date) AS INTEGER) AS month, count(*) AS rows,
       avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
       CASE WHEN count(*) >= 2 THEN var_samp(error) END AS error_var,
       CASE WHEN count(*) >= 2 THEN stddev_samp(error) END AS error_sd,
       CASE WHEN count(*) >= 2 THEN avg(predicted) - 1.96 * stddev_samp(error) END AS lower,
       CASE WHEN count(*) >= 2 THEN avg(predicted) + 1.96 * stddev_samp(error) END AS upper
FROM usable GROUP BY 1, 2, 3
"""

ERROR_BAND_SQL = USABLE_FORECASTS_SQL + """
, sd AS (SELECT model_id, series,
               CASE WHEN count(*) >= 2 THEN stddev_samp(error) END AS sd
        FROM usable GROUP BY 1, 2)
SELECT u.model_id, u.series, u.date, u.actual, u.predicted, u.error, s.sd,
       u.predicted - s.sd AS lower, u.predicted + s.sd AS upper
FROM usable u JOIN sd s USING (model_id, series)
"""

COMPARE_MODELS_SQL = USABLE_FORECASTS_SQL + """
, both_ AS (
  SELECT a.series, a.error AS ea, b.error AS eb
  FROM usable a JOIN usable b ON a.series = b.series AND a.date = b.date
  WHERE a.model_id = 'trees_multi_v1' AND b.model_id = 'trees_single_v1')
SELECT series, count(*) AS rows, avg(abs(ea)) AS mae_a, avg(abs(eb)) AS mae_b,
       CASE WHEN count(*) >= 2 THEN var_samp(ea) END AS var_a,
       CASE WHEN count(*) >= 2 THEN var_samp(eb) END AS var_b,
       avg(abs(ea)) - avg(abs(eb)) AS mae_diff,
       CASE WHEN count(*) >= 2 THEN var_samp(ea) - var_samp(eb) END AS var_diff
FROM both_ GROUP BY series
"""

GAIN_BY_VOLATILITY_SQL = USABLE_FORECASTS_SQL + """
, both_ AS (
  SELECT a.series, a.date, a.error AS ea, b.error AS eb,
         a.actual - lag(a.actual) OVER (PARTITION BY a.series ORDER BY a.date) AS step
  FROM usable a JOIN usable b ON a.series = b.series AND a.date = b.date
  WHERE a.model_id = 'trees_multi_v1' AND b.model_id = 'trees_single_v1'),
s AS (SELECT series, avg(abs(ea)) AS mae_a, avg(abs(eb)) AS mae_b, var_samp(ea) AS var_a, var_samp(eb) AS var_b,
             stddev_samp(step) AS volatility
      FROM both_ GROUP BY series HAVING count(*) >= 3),
g AS (SELECT *, ntile(4) OVER (ORDER BY volatility, series COLLATE "C") AS volatility_group FROM s)
SELECT CAST(volatility_group AS INTEGER) AS volatility_group, count(*) AS series, min(volatility) AS min_volatility,
       max(volatility) AS max_volatility, avg(mae_a) AS mae_a, avg(mae_b) AS mae_b, avg(var_a) AS var_a, avg(var_b) AS var_b,
       CAST(sum(CASE WHEN mae_a < mae_b THEN 1 ELSE 0 END) AS BIGINT) AS helped
FROM g GROUP BY volatility_group
"""

NAIVE_ECHO_REPORT_SQL = USABLE_FORECASTS_SQL + """
, n AS (
  SELECT *, lag(actual) OVER (PARTITION BY model_id, series ORDER BY date) AS naive FROM usable)
SELECT model_id, series, count(*) AS rows, avg(abs_error) AS model_mae,
       avg(abs(actual - naive)) AS naive_mae,
       CASE WHEN avg(abs(actual - naive)) <> 0
            THEN avg(abs_error) / avg(abs(actual - naive)) END AS mae_ratio,
       avg(abs(predicted - naive)) AS echo_distance
FROM n WHERE naive IS NOT NULL GROUP BY 1, 2
"""

COLLAPSE_REPORT_SQL = USABLE_FORECASTS_SQL + """
, s AS (
  SELECT model_id, series, count(*) AS rows,
         CASE WHEN count(*) >= 2 THEN stddev_samp(predicted) END AS sd_predicted,
         CASE WHEN count(*) >= 2 THEN stddev_samp(actual) END AS sd_actual
  FROM usable GROUP BY 1, 2)
SELECT *, CASE WHEN sd_actual <> 0 THEN sd_predicted / sd_actual END AS flatness FROM s
"""

BIAS_COVERAGE_SQL = USABLE_FORECASTS_SQL + """
, sd AS (SELECT model_id, series, count(*) AS rows, avg(error) AS bias,
               CASE WHEN count(*) >= 2 THEN stddev_samp(error) END AS error_sd
        FROM usable GROUP BY 1, 2)
SELECT s.model_id, s.series, s.rows, s.bias, s.error_sd,
       CASE WHEN s.rows >= 2 THEN avg(CASE WHEN u.actual BETWEEN u.predicted - s.error_sd
                                          AND u.predicted + s.error_sd THEN 1 ELSE 0 END) END
         AS coverage
FROM usable u JOIN sd s USING (model_id, series)
GROUP BY s.model_id, s.series, s.rows, s.bias, s.error_sd
"""

FORECAST_TRACE_SQL = USABLE_FORECASTS_SQL + """
, sl AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, series ORDER BY date DESC) AS back,
           count(*) OVER (PARTITION BY model_id, series) AS cnt
    FROM usable) WHERE back <= 261),
st AS (
  SELECT *, CAST(least(cnt, 261) - back AS INTEGER) AS step,
         lag(actual) OVER (PARTITION BY model_id, series ORDER BY date) AS naive,
         CASE WHEN count(*) OVER (PARTITION BY model_id, series) >= 2
              THEN stddev_samp(error) OVER (PARTITION BY model_id, series) END AS sd
  FROM sl)
SELECT model_id, series, date, step, actual, predicted, naive, error,
       predicted - sd AS lower, predicted + sd AS upper
FROM st
"""

MODEL_LEADERBOARD_SQL = USABLE_FORECASTS_SQL + """
, ps AS (SELECT model_id, series, count(*) AS rows, avg(abs_error) AS mae
         FROM usable GROUP BY 1, 2),
n AS (SELECT *, lag(actual) OVER (PARTITION BY model_id, series ORDER BY date) AS naive
      FROM usable),
nm AS (SELECT model_id, series, avg(abs(actual - naive)) AS naive_mae
       FROM n WHERE naive IS NOT NULL GROUP BY 1, 2),
b AS (SELECT ps.model_id, count(*) AS series, sum(ps.rows) AS rows,
             avg(ps.mae) AS macro_mae, avg(nm.naive_mae) AS naive_macro_mae
      FROM ps LEFT JOIN nm USING (model_id, series) GROUP BY ps.model_id),
p AS (SELECT model_id, avg(abs_error) AS mae FROM usable GROUP BY 1)
SELECT b.model_id, b.series, b.rows, p.mae, b.macro_mae, b.naive_macro_mae,
       CAST(row_number() OVER (ORDER BY b.macro_mae NULLS LAST, b.model_id) AS INTEGER) AS rank
FROM b JOIN p USING (model_id)
"""

COHORT_ERROR_SUMMARY_SQL = USABLE_FORECASTS_SQL + """
, ps AS (SELECT model_id, series, avg(abs_error) AS mae FROM usable GROUP BY 1, 2),
c AS (SELECT upper(regexp_replace(requested, '^\\s+|\\s+$', '', 'g')) AS series,
             arg_min_null(cohort, entry_id) AS cohort
      FROM catalog GROUP BY 1)
SELECT ps.model_id, c.cohort, count(*) AS series, avg(ps.mae) AS mean_mae
FROM ps LEFT JOIN c USING (series) GROUP BY 1, 2
"""

SERIES_RESULTS_SQL = r"""
WITH l AS (
  SELECT model_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series, target_date AS date, actual, predicted
  FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY model_id, series, target_date ORDER BY created_at DESC, forecast_id DESC) = 1),
u AS (SELECT * FROM l WHERE model_id = 'trees_multi_v1' AND isfinite(actual) AND isfinite(predicted)),
s AS (SELECT * FROM u WHERE series = (SELECT min(series) FROM u))
SELECT model_id, series, date, actual, predicted, actual - predicted AS error, abs(actual - predicted) AS abs_error
FROM s WHERE year(date) = (SELECT max(year(date)) FROM s)
"""
