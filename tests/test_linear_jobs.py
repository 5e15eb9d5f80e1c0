"""Linear search, backtest and forecasts against a direct computation on the rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import evaluate as ev
from panelcast.operators import features as ft
from panelcast.operators import linear as ln
from panelcast.operators import panel as pn
from panelcast.operators import splits as sp
from panelcast.plans import lag_jobs as lj
from panelcast.plans import linear_jobs as li
from panelcast.plans import quote_jobs as qj
from panelcast.sources.tables import load
from tests.conftest import data_root


def fit(rows: pd.DataFrame, penalty: float):
    """A forecast function fitted by least squares on stacked rows."""
    lags = rows[ft.lag_columns(60)].to_numpy(float)
    x, change = lags[:, :-1] - lags[:, 1:], rows.y.to_numpy() - lags[:, 0]
    middle, level = x.mean(0), change.mean()
    # The penalty as further rows of the least-squares problem.
    root = np.sqrt(penalty * len(x)) * np.eye(59)
    weights = np.linalg.lstsq(np.vstack([x - middle, root]), np.r_[change - level, np.zeros(59)], rcond=None)[0]
    return lambda lags: lags[:, 0] + level + (lags[:, :-1] - lags[:, 1:] - middle) @ weights


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark):
    folder = os.path.join(data_root(), request.param)
    lagged = lj.build_lag_table(spark, folder)
    return folder, lagged, sp.holdout_by_date(lagged).toPandas()


def test_search(spark, case):
    folder, lagged, split = case
    found = li.linear_search(spark, folder).toPandas()
    placed = sp.assign_folds(sp.holdout_by_date(lagged).where("split = 'train'")).toPandas()
    assert len(found) == 4 * placed.fold.nunique()
    for row in found.sort_values(["fold", "penalty"]).iloc[::17].itertuples():
        own = placed[placed.fold == row.fold]
        train, val = own[own.role == "train"], own[own.role == "val"]
        assert (row.train_rows, row.val_rows) == (len(train), len(val))
        if len(val):
            lags = val[ft.lag_columns(60)].to_numpy(float)
            assert np.isclose(row.mae, np.abs(val.y - fit(train, row.penalty)(lags)).mean(), rtol=1e-6)
            assert np.isclose(row.naive_mae, np.abs(val.y - val.lag_1).mean())


def test_backtest_gain_and_next_close(spark, case):
    folder, lagged, split = case
    found = li.linear_backtest(spark, folder).toPandas().sort_values(["series", "date"], ignore_index=True)
    means = li.linear_search(spark, folder).toPandas().groupby("penalty").mae.mean()
    penalty = means[::-1].idxmin()
    assert set(found.penalty) == {penalty}
    train = split[split.split == "train"]
    test = split[(split.split == "test") & split.series.isin(train.series)].sort_values(["series", "date"], ignore_index=True)
    assert found[["series", "date"]].equals(test[["series", "date"]])
    lags = test[ft.lag_columns(60)].to_numpy(float)
    assert np.allclose(found.pooled, fit(train, penalty)(lags), rtol=0, atol=1e-8)
    for series, rows in list(test.groupby("series"))[:5]:
        assert np.allclose(found.single[rows.index], fit(train[train.series == series], penalty)(lags[rows.index]), rtol=0, atol=1e-8)
    gain = li.linear_gain(spark, folder).toPandas()
    assert gain.rows.sum() == len(found)
    assert np.isclose((gain.mae_pooled * gain.rows).sum() / len(found), np.abs(found.actual - found.pooled).mean())

    coming = li.next_close_forecast(spark, folder).toPandas().set_index("series")
    panel = qj.kept_panel(spark, folder).toPandas().sort_values(["series", "date"])
    model = fit(lagged.toPandas(), penalty)
    expected = {s: model(r.y.to_numpy()[None, :-61:-1])[0] for s, r in panel.groupby("series")
                if len(r) >= 60 and r.y.iloc[-60:].notna().all()}
    assert set(coming.index) == set(expected)
    assert np.allclose([coming.forecast[s] for s in expected], list(expected.values()), rtol=0, atol=1e-8)


def test_training_matrix(spark, case):
    folder, lagged, _ = case
    found = lj.training_matrix(spark, folder).toPandas().sort_values("row_no", ignore_index=True)
    plain = lagged.toPandas().sort_values(["date", "series"], ignore_index=True)
    assert found.row_no.tolist() == list(range(1, len(plain) + 1))
    assert found[["date", "series", "y"]].equals(plain[["date", "series", "y"]])
    names = {s: i for i, s in enumerate(sorted(set(plain.series)), 1)}
    assert found.task_id.tolist() == [names[s] for s in found.series]
    assert np.array_equal(np.stack(found.features), plain[ft.lag_columns(60)].to_numpy())
    assert np.allclose(np.stack(found.features32), plain[ft.lag_columns(60)].to_numpy(), rtol=1e-6)


def test_in_time_backtest_knows_only_what_was_delivered(spark, case):
    """Against the clean panel of the quotes loaded before each date; every 29th row."""
    folder, *_ = case
    found = li.in_time_backtest(spark, folder).toPandas()
    backtest = li.linear_backtest(spark, folder).toPandas()
    assert len(found) == len(backtest)
    quotes = load(spark, folder, "quotes")
    intercept, weights = li._backtest_model(spark, folder, backtest.penalty[0])
    for day in sorted(found.date.unique())[::29]:
        panel = pn.clean_quote_panel(quotes.where(F.col("loaded_at") < F.lit(str(day)).cast("timestamp"))).where(
            F.col("date") < F.lit(str(day)).cast("date")).toPandas().sort_values("date")
        for row in found[found.date == day].itertuples():
            own = panel[panel.series == row.series]
            assert (row.known_date if len(own) else None) == (own.date.iloc[-1] if len(own) else None)
            lags = own.y.to_numpy(float)[::-1][:60]
            if len(lags) < 60 or np.isnan(lags).any():
                assert np.isnan(row.in_time)
            else:
                assert np.isclose(row.in_time, lags[0] + intercept + (lags[:-1] - lags[1:]) @ np.array(weights))


def test_published_backtest_replaces_its_models_only(spark, case, scratch_dir):
    folder, *_ = case
    first = li.publish_backtest(spark, folder, "trees_multi_v1", "new_model")
    backtest = li.linear_backtest(spark, folder)
    assert first.where("model_id in ('trees_multi_v1', 'new_model')").count() == 2 * backtest.count()
    stored = ev.latest_forecasts(load(spark, folder, "forecasts")).where("model_id != 'trees_multi_v1'")
    columns = ["model_id", "series", "date", "actual", "predicted"]
    others = first.where("model_id not in ('trees_multi_v1', 'new_model')")
    assert others.select(columns).exceptAll(stored.select(columns)).isEmpty() and others.count() == stored.count()
    # Published once more over its own result, nothing changes.
    new = backtest.select(F.lit("new_model").alias("model_id"), "series", "date", "actual", F.col("single").alias("predicted"))
    table = ev.replace_models(ev.replace_models(load(spark, folder, "forecasts"), new), new)
    assert table.columns == load(spark, folder, "forecasts").columns
    assert table.where("model_id = 'new_model'").count() == backtest.count()
    assert table.select("forecast_id").distinct().count() == table.count()


def made_up_quotes(spark):
    """One close a day of three series, made up for the test; the last one is too short for a lag table."""
    return spark.range(400).selectExpr(
        "id as quote_id", "case when id < 180 then 'A' when id < 360 then 'B' else 'C' end as symbol", "'X' as venue",
        "date_add(date'2015-01-01', cast(id % 180 as int)) as trade_date", "50 + 10 * sin(id * id) as close",
        "cast(date_add(date'2015-01-01', cast(id % 180 as int)) as timestamp) + interval 20 hours as loaded_at")


def test_sums_of_series_are_shuffled_once(spark):
    """A series' own model takes its tasks' sums as they are; the matrices are the bulk of what moves."""
    history = ft.series_history(pn.clean_quote_panel(made_up_quotes(spark))).localCheckpoint()
    rows = ln.change_rows(ft.lag_rows(history))
    models = ln.fit_groups(ln.task_sums(rows, "series"), "series", [0.01])
    assert models._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    once = models.toPandas().set_index("series").sort_index()
    twice = ln.fit_groups(ln.product_sums(rows, "series"), "series", [0.01]).toPandas().set_index("series").sort_index()
    assert once.rows.to_dict() == twice.rows.to_dict() == {"A": 120, "B": 120}
    assert np.allclose(once.intercept, twice.intercept, rtol=0, atol=1e-9)


def test_sums_hold_each_product_once(spark):
    """A product of two regressors and its mirror image are one number."""
    x = np.random.default_rng(0).normal(size=(50, 4))
    rows = spark.createDataFrame([("a", float(r[0]), 0.0, r[1:].tolist()) for r in x], "series string, y double, lag_1 double, x array<double>")
    sums = np.sum([r.sums for r in ln.task_sums(rows, "series").collect()], 0)
    whole = np.column_stack([np.ones(50), x[:, 1:], x[:, 0]])
    assert len(sums) == 5 * 6 // 2 and np.allclose(sums, (whole.T @ whole)[np.triu_indices(5)])
    count, intercept, weights = ln.solve(sums, 0.0)
    expected = np.linalg.lstsq(whole[:, :-1], whole[:, -1], rcond=None)[0]
    assert count == 50 and np.allclose([intercept, *weights], expected)


def test_forecasts_leave_the_known_closes_behind(spark):
    """Only one value per row goes on to meet the backtest, not the 60 closes that it comes from."""
    quotes = made_up_quotes(spark)
    asked = quotes.selectExpr("symbol as series", "trade_date as date").where("date = '2015-04-01' or date = '2015-01-09'")
    known = li.known_forecasts(quotes, asked, 1.0, [0.0] * 59)
    assert known.columns == ["series", "date", "known_date", "in_time"]
    found = {(r.series, str(r.date)): r for r in known.collect()}
    last = quotes.where("symbol = 'B' and trade_date = '2015-03-31'").first()
    assert np.isclose(found["B", "2015-04-01"].in_time, np.log(last.close) + 1)
    assert found["B", "2015-04-01"].known_date == last.trade_date and found["C", "2015-01-09"].in_time is None


def test_next_closes_need_no_shuffle(spark, case):
    plan = li.next_close_forecast(spark, case[0])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


def test_series_are_fitted_where_they_lie(spark):
    """The same models as from sums of the series' rows, without a shuffle; a series without rows has none."""
    history = ft.series_history(pn.clean_quote_panel(made_up_quotes(spark))).localCheckpoint()
    found = ln.fit_histories(history, 0.001)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    plain = ln.fit_groups(ln.task_sums(ln.change_rows(ft.lag_rows(history)), "series"), "series", [0.001])
    plain, found = ({r["series"]: r for r in df.collect()} for df in (plain, found))
    assert found.keys() == plain.keys() and plain
    for series, row in plain.items():
        assert found[series]["rows"] == row["rows"] and found[series]["intercept"] == pytest.approx(row["intercept"], abs=1e-9)
        assert found[series]["weights"] == pytest.approx(row["weights"], abs=1e-9)
    assert ln.fit_histories(history.withColumn("rows", F.slice("rows", 1, 0)), 0.001).count() == 0


def test_changes_are_taken_once_for_each_series(spark):
    """The same changes as from the single lags, by generated code that is short enough for the JVM to compile."""
    history = ft.series_history(pn.clean_quote_panel(made_up_quotes(spark))).localCheckpoint()
    rows = ln.change_rows(ft.lag_rows(history, changes=True))
    plain = ln.change_rows(ft.lag_rows(history))
    assert rows.columns == plain.columns and sorted(rows.collect()) == sorted(plain.collect()) and rows.count() == 240
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", rows._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) < 8000
