"""Jobs on the lag table, the training input built from the clean panel.

``build_lag_table`` is the shared first step: the quote panel, 60 lags per
row, incomplete rows dropped.  The date holdout, rolling folds and stand-in
search tables follow a backtest's order of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators import panel as pn
from ..operators import splits as sp
from ..operators import tuning as tu
from ..session import scratch_path
from ..sources import lag_files
from ..sources import price_files as pf
from ..sources.tables import load
from .kept import kept
from .quote_jobs import kept_panel

LAGS = 60
TRAIN_DAYS, VAL_DAYS, STEP_DAYS = 60, 5, 20
TEST_FRACTION = 0.2
#: Rows of the panel that one task brings into order.
TASK_ROWS = 1 << 20


def kept_history(spark: SparkSession, folder: str, lags: int = LAGS) -> DataFrame:
    """The panel with one row per series, from which the lag table is read; written once per version of the quotes."""
    def build() -> DataFrame:
        panel = kept_panel(spark, folder).select("series", "date", "y")
        # Tasks get so few series that they order their rows in memory.
        tasks = max(spark.sparkContext.defaultParallelism, panel.count() // TASK_ROWS)
        return ft.series_history(panel.repartition(tasks, "series"), lags)

    return kept(spark, "series_history", folder, ["quotes"], {"lags": lags}, build)


def build_lag_table(spark: SparkSession, folder: str, lags: int = LAGS, changes: bool = False) -> DataFrame:
    """The lag table of the folder's quote panel, with ``changes`` also the changes between its lags.

    Every backtest job starts from it, several times within one plan (for the
    folds and the feature rows).  It is read from the series' written histories
    without a shuffle; written out, it would hold every value 61 times.
    """
    return ft.lag_rows(kept_history(spark, folder, lags), lags, changes=changes)


def lag_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct dates of the lag table, written once per version of the quotes."""
    return kept(spark, "lag_dates", folder, ["quotes"], {"lags": LAGS},
                lambda: build_lag_table(spark, folder).select("date").distinct())


def train_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The dates before the held-out ones."""
    return sp.holdout_by_date(lag_dates(spark, folder), TEST_FRACTION).where("split = 'train'").select("date")


def split_rows(spark: SparkSession, folder: str, history: DataFrame | None = None, changes: bool = False) -> DataFrame:
    """The lag table with its split, also of a history with further columns."""
    lagged = build_lag_table(spark, folder, changes=changes) if history is None else ft.lag_rows(history, LAGS, changes=changes)
    return sp.holdout_by_date(lagged, TEST_FRACTION, dates=lag_dates(spark, folder))


def validation_rows(spark: SparkSession, folder: str, changes: bool = False) -> DataFrame:
    """Rows of the lag table that a rolling fold validates on, with their ``fold``; as in
    ``assign_folds``, the series also has a training row in it."""
    dates = train_dates(spark, folder)
    spans = sp.rolling_folds(dates, TRAIN_DAYS, VAL_DAYS, STEP_DAYS).select("fold", "train_start", "train_end")
    roles = sp.fold_roles(dates, TRAIN_DAYS, VAL_DAYS, STEP_DAYS).where("role = 'val'").join(spans, "fold").drop("role")
    # A fold's validation dates follow its training dates, so a series' last row before them is among its VAL_DAYS
    # rows before any of them; it tells whether the series has a training row.
    rows = ft.lag_rows(kept_history(spark, folder), LAGS, earlier=VAL_DAYS, changes=changes).join(F.broadcast(roles), "date")
    trained = F.exists("earlier", lambda day: day.between(F.col("train_start"), F.col("train_end")))
    return rows.where(trained).drop("earlier", "train_start", "train_end")


def _holdout(spark, folder):
    return split_rows(spark, folder)


def _train_rows(spark, folder):
    return _holdout(spark, folder).where(F.col("split") == "train")


def date_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lag-table dates with position and count."""
    return sp.date_calendar(lag_dates(spark, folder))


def holdout_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Lag-table rows labelled train or test by the shared date cut."""
    return _holdout(spark, folder).select("series", "date", "split")


def rolling_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 60/5 folds every 20 training dates."""
    return sp.rolling_folds(train_dates(spark, folder), TRAIN_DAYS, VAL_DAYS, STEP_DAYS)


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows placed in every fold they fall in, as train or val."""
    return (sp.assign_folds(_train_rows(spark, folder).select("series", "date"),
                            TRAIN_DAYS, VAL_DAYS, STEP_DAYS)
            .select("fold", "series", "date", "role"))


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Span and size of the train and test splits."""
    return sp.split_profile(_holdout(spark, folder))


def naive_holdout_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, test-period MAE of predicting the previous log close."""
    test = _holdout(spark, folder).where(F.col("split") == "test")
    return test.groupBy("series").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("y") - F.col("lag_1"))).alias("mae"))


def encode_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Series numbered 1.. in binary name order."""
    return sp.encode_tasks(build_lag_table(spark, folder))


def task_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' mean log close shrunk towards the overall mean."""
    return sp.task_scores(build_lag_table(spark, folder), alpha=1.0)


def baseline_cv_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in search table: mean-of-recent-lags error per configuration and fold."""
    return tu.baseline_cv_results(validation_rows(spark, folder), rolling_folds(spark, folder), tu.tree_param_grid(spark))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sd of fold error per configuration."""
    return tu.cv_summary(baseline_cv_results(spark, folder))


def param_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of configuration error per parameter value."""
    return tu.param_sensitivity(cv_summary(spark, folder))


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """The configuration with the lowest mean fold error."""
    return tu.best_params(cv_summary(spark, folder), k=1)


def validation_rules(spark: SparkSession, folder: str, min_extra: int = 10) -> DataFrame:
    """One row per rule the tree backtest needs: rows exist, enough dates, at
    least one fold, no revised quotes."""
    lagged = build_lag_table(spark, folder)
    folds = rolling_folds(spark, folder)
    repeats = pn.revised_quotes(load(spark, folder, "quotes"))
    need = TRAIN_DAYS + VAL_DAYS + min_extra

    def rule(name: str, df: DataFrame, value: F.Column, test) -> DataFrame:
        v = value.cast("bigint")
        return df.agg(v.alias("value")).select(F.lit(name).alias("rule"), "value",
                                               test(F.col("value")).alias("passed"))

    count = F.count(F.lit(1))
    return (rule("has_rows", lagged, count, lambda v: v > 0)
            .unionByName(rule("min_dates", lag_dates(spark, folder), count, lambda v: v >= need))
            .unionByName(rule("has_folds", folds, count, lambda v: v > 0))
            .unionByName(rule("no_repeats", repeats, count, lambda v: v == 0)))


def validate_panel(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rule table; in strict mode raise naming every failed rule."""
    rules = validation_rules(spark, folder)
    if strict:
        failed = [r.rule for r in rules.where(~F.col("passed")).collect()]
        if failed:
            raise ValueError("lag table cannot feed the tree backtest; failed rules: "
                             + ", ".join(failed))
    return rules


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered training table, written in ``row_no`` order and read back."""
    path = scratch_path(spark, "training_matrix")
    # The values of some 60 rows repeat across a block; a larger dictionary stores each of them once.
    (ft.training_matrix(kept_panel(spark, folder), build_lag_table(spark, folder), LAGS)
     .write.option("parquet.dictionary.page.size", 16 << 20).parquet(path))
    return spark.read.parquet(path)


def prepare_lag_files(spark: SparkSession, price_folder: str) -> DataFrame:
    """Turn a folder of downloaded price files into one lag file each, and stack
    what these hold for training.  Lines keep the order of their file."""
    rows = pf.ingest_price_lines(pf.read_price_lines(spark, price_folder))
    path = scratch_path(spark, "lag_files")
    lag_files.write_lag_files(ft.lag_table(rows, LAGS, "file_name", "line_no"), path, LAGS)
    return lag_files.read_lag_files(spark, path)


# Portable SQL of the same jobs.

LAG_TABLE_SQL = r"""
WITH panel AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series, trade_date AS date,
         arg_max_null(close, (loaded_at, quote_id)) AS close
  FROM quotes GROUP BY 1, 2),
p AS (SELECT series, date, CASE WHEN isfinite(close) AND close > 0 THEN ln(close) END AS y FROM panel),
l AS (SELECT series, date, y,
             list_reverse(list(y) OVER (PARTITION BY series ORDER BY date
                                        ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)) AS lags
      FROM p),
lag_table AS (
  SELECT series, date, y, lags FROM l
  WHERE y IS NOT NULL AND len(lags) = 60 AND list_count(lags) = 60)
"""

DATE_CALENDAR_SQL = LAG_TABLE_SQL + """
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS pos,
       CAST(count(*) OVER () AS INTEGER) AS n
FROM (SELECT DISTINCT date FROM lag_table)
"""

_HOLDOUT_CTE = """
, cal AS (SELECT date, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS n
          FROM (SELECT DISTINCT date FROM lag_table)),
ho AS (SELECT t.*, CASE WHEN c.pos > c.n - greatest(1, floor(c.n * 0.2)) THEN 'test' ELSE 'train' END AS split
       FROM lag_table t JOIN cal c USING (date)),
tcal AS (SELECT date, row_number() OVER (ORDER BY date) AS pos
         FROM (SELECT DISTINCT date FROM ho WHERE split = 'train')),
folds AS (
  SELECT CAST((a.pos - 1) // 20 + 1 AS INTEGER) AS fold, a.date AS train_start, b.date AS train_end,
         c.date AS val_start, d.date AS val_end, a.pos AS p0
  FROM tcal a JOIN tcal b ON b.pos = a.pos + 59 JOIN tcal c ON c.pos = a.pos + 60
       JOIN tcal d ON d.pos = a.pos + 64
  WHERE (a.pos - 1) % 20 = 0),
placed AS (
  SELECT f.fold, h.series, h.date,
         CASE WHEN h.date <= f.train_end THEN 'train' ELSE 'val' END AS role
  FROM ho h JOIN folds f ON h.date BETWEEN f.train_start AND f.val_end
  WHERE h.split = 'train'),
assigned AS (
  SELECT * FROM placed WHERE role = 'train'
  UNION ALL
  SELECT v.* FROM placed v WHERE v.role = 'val'
    AND EXISTS (SELECT 1 FROM placed t WHERE t.role = 'train' AND t.fold = v.fold AND t.series = v.series))
"""

HOLDOUT_BY_DATE_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + "SELECT series, date, split FROM ho"

ROLLING_FOLDS_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + \
    "SELECT fold, train_start, train_end, val_start, val_end FROM folds"

ASSIGN_FOLDS_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + "SELECT fold, series, date, role FROM assigned"

SPLIT_PROFILE_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + """
SELECT split, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       count(DISTINCT date) AS dates, count(DISTINCT series) AS series
FROM ho GROUP BY split
"""

NAIVE_HOLDOUT_MAE_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + """
SELECT series, count(*) AS test_rows, avg(abs(y - lags[1])) AS mae
FROM ho WHERE split = 'test' GROUP BY series
"""

ENCODE_TASKS_SQL = LAG_TABLE_SQL + """
SELECT series, CAST(row_number() OVER (ORDER BY series COLLATE "C") AS INTEGER) AS task_id
FROM (SELECT DISTINCT series FROM lag_table)
"""

TASK_SCORES_SQL = LAG_TABLE_SQL + """
, s AS (SELECT series, count(*) AS n, sum(y) AS sum_y FROM lag_table GROUP BY series)
SELECT series, n, sum_y, (sum_y + 1.0 * (SELECT avg(y) FROM lag_table)) / (n + 1.0) AS score FROM s
"""

_GRID_CTE = """
, grid AS (
  SELECT CAST(row_number() OVER (ORDER BY m, c, n) AS INTEGER) AS config_id,
         CAST(n AS INTEGER) AS nodesize, CAST(c AS INTEGER) AS num_random_cuts, CAST(m AS INTEGER) AS mtry
  FROM (SELECT unnest([3, 5, 10]) AS n) a, (SELECT unnest([2, 4, 8, 10]) AS c) b,
       (SELECT unnest([7, 20]) AS m) d),
val AS (SELECT a.fold, t.y, t.lags FROM assigned a JOIN lag_table t USING (series, date)
        WHERE a.role = 'val'),
scored AS (
  SELECT v.fold, k.n AS nodesize, count(*) AS rows,
         avg(abs(v.y - list_avg(v.lags[1:k.n]))) AS mae
  FROM val v, (SELECT unnest([3, 5, 10]) AS n) k GROUP BY 1, 2),
cv AS (
  SELECT g.config_id, f.fold, g.nodesize, g.num_random_cuts, g.mtry,
         CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, s.mae
  FROM folds f, grid g LEFT JOIN scored s ON s.fold = f.fold AND s.nodesize = g.nodesize),
summary AS (
  SELECT config_id, nodesize, num_random_cuts, mtry, count(mae) AS folds,
         avg(mae) AS mean_mae, stddev_samp(mae) AS sd_mae
  FROM cv GROUP BY 1, 2, 3, 4)
"""

BASELINE_CV_RESULTS_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + _GRID_CTE + "SELECT * FROM cv"

CV_SUMMARY_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + _GRID_CTE + "SELECT * FROM summary"

PARAM_SENSITIVITY_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + _GRID_CTE + """
, long AS (
  SELECT 'nodesize' AS param, nodesize AS value, mean_mae FROM summary WHERE mean_mae IS NOT NULL
  UNION ALL SELECT 'num_random_cuts', num_random_cuts, mean_mae FROM summary WHERE mean_mae IS NOT NULL
  UNION ALL SELECT 'mtry', mtry, mean_mae FROM summary WHERE mean_mae IS NOT NULL),
q AS (SELECT param, value, count(*) AS n, quantile_cont(mean_mae, 0.25) AS q1,
             quantile_cont(mean_mae, 0.5) AS median, quantile_cont(mean_mae, 0.75) AS q3
      FROM long GROUP BY 1, 2)
SELECT q.param, CAST(q.value AS INTEGER) AS value, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN l.mean_mae BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN l.mean_mae END) AS whisker_low,
       max(CASE WHEN l.mean_mae BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN l.mean_mae END) AS whisker_high,
       CAST(sum(CASE WHEN l.mean_mae BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN 0 ELSE 1 END) AS BIGINT) AS outliers
FROM q JOIN long l USING (param, value)
GROUP BY q.param, q.value, q.n, q.q1, q.median, q.q3
"""

BEST_PARAMS_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + _GRID_CTE + """
SELECT CAST(1 AS INTEGER) AS rank, config_id, nodesize, num_random_cuts, mtry, mean_mae, sd_mae
FROM summary ORDER BY mean_mae NULLS LAST, nodesize, num_random_cuts, mtry LIMIT 1
"""

VALIDATE_PANEL_SQL = LAG_TABLE_SQL + _HOLDOUT_CTE + r"""
, rev AS (
  SELECT count(*) AS c FROM (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS series, trade_date FROM quotes
    GROUP BY 1, 2 HAVING count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) >= 2))
SELECT 'has_rows' AS rule, (SELECT count(*) FROM lag_table) AS value,
       (SELECT count(*) FROM lag_table) > 0 AS passed
UNION ALL SELECT 'min_dates', (SELECT count(DISTINCT date) FROM lag_table),
       (SELECT count(DISTINCT date) FROM lag_table) >= 75
UNION ALL SELECT 'has_folds', (SELECT count(*) FROM folds), (SELECT count(*) FROM folds) > 0
UNION ALL SELECT 'no_repeats', (SELECT c FROM rev), (SELECT c FROM rev) = 0
"""
