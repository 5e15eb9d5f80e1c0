"""Forecasts from related series against least squares on stacked samples."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import features as ft
from panelcast.operators import peers as pe
from panelcast.plans import peer_jobs as pj
from panelcast.plans.linear_jobs import PENALTIES
from panelcast.plans.quote_jobs import full_panel
from tests.conftest import data_root


def plain_fit(x: np.ndarray, change: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and weights by least squares, the penalty as further rows."""
    middle, level, size = x.mean(0), change.mean(), x.shape[1]
    stacked = np.vstack([x - middle, np.sqrt(penalty * len(x)) * np.eye(size)])
    weights = np.linalg.lstsq(stacked, np.r_[change - level, np.zeros(size)], rcond=None)[0]
    return level - middle @ weights, weights


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_equals_plain_least_squares(spark, name):
    folder = os.path.join(data_root(), name)
    found = pj.peer_backtest(spark, folder).toPandas()
    weights = pj.peer_weights(spark, folder).toPandas().set_index(["cohort", "series", "model"])
    errors = pj.peer_errors(spark, folder).toPandas().set_index(["cohort", "series"])
    panel, manifest = full_panel(spark, folder)
    samples = ft.panel_samples(ft.align_complete(panel, manifest), 60).toPandas().sort_values("date")
    manifest = manifest.toPandas().sort_values("pos")
    seen = 0
    for cohort, own in samples.groupby("cohort"):
        train, val, test = (own[own.split == part] for part in ("train", "val", "test"))
        if not len(train):
            continue
        names = manifest[manifest.cohort == cohort].series.tolist()
        x, y = {}, {}
        for part, rows in (("train", train), ("val", val), ("test", test)):
            x[part] = np.array([np.stack(w) for w in rows.x]).reshape(len(rows), 60, len(names))
            y[part] = np.array([list(v) for v in rows.y]).reshape(len(rows), len(names))
        for model in ("peers", "own"):
            def regressors(part: str, at: int) -> np.ndarray:
                changes = np.diff(x[part], axis=1)
                return changes.transpose(0, 2, 1).reshape(len(changes), -1) if model == "peers" else changes[:, :, at]

            forecasts, wrong, fitted = {}, {}, {}
            for penalty in PENALTIES:
                models = [plain_fit(regressors("train", i), y["train"][:, i] - x["train"][:, -1, i], penalty) for i in range(len(names))]
                guess = {part: np.stack([x[part][:, -1, i] + a + regressors(part, i) @ w for i, (a, w) in enumerate(models)], 1)
                         for part in ("val", "test")}
                forecasts[penalty], fitted[penalty] = guess["test"], models
                wrong[penalty] = np.abs(guess["val"] - y["val"]).mean() if len(val) else 0.0
            best = min(PENALTIES, key=lambda p: (wrong[p], -p))
            for i, series in enumerate(names):
                saved = weights.loc[(cohort, series, model)]
                assert saved.penalty == best
                assert np.isclose(saved.intercept, fitted[best][i][0], atol=1e-9)
                assert np.allclose(saved.weights, fitted[best][i][1], atol=1e-7)
                rows = found[(found.cohort == cohort) & (found.series == series)].sort_values("date")
                assert rows.date.tolist() == test.date.tolist()
                assert np.allclose(rows[model], forecasts[best][:, i], rtol=0, atol=1e-8)
                assert np.allclose(rows.actual, y["test"][:, i]) and np.allclose(rows.naive, x["test"][:, -1, i])
                assert np.isclose(errors.loc[(cohort, series)][f"mae_{model}"], np.abs(rows.actual - rows[model]).mean())
                seen += len(rows)
    assert seen == 2 * len(found) > 0


def test_short_and_single_cohorts_and_blocks(spark, monkeypatch):
    """A series alone has the same models twice; a cohort without a training sample drops; blocks change nothing."""
    rng = np.random.default_rng(4)
    made = [(cohort, f"s{pos}", pos, day, float(y)) for cohort, width, days in (("one", 1, 40), ("three", 3, 40), ("short", 2, 6))
            for pos in range(width) for day, y in enumerate(rng.normal(0, 0.1, days).cumsum())]
    rows = (spark.createDataFrame(made, "cohort string, series string, pos int, day int, y double")
            .select("cohort", "series", "pos", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")).alias("date"), "y"))

    def forecasts():
        fits = pe.fit_peers(rows, 5, [0.001, 0.1])
        chosen = fits.join(pe.choose_penalties(fits), ["cohort", "model", "penalty"])
        return pe.held_out_forecasts(chosen).orderBy("cohort", "series", "date").toPandas()

    whole = forecasts()
    assert set(whole.cohort) == {"one", "three"}
    assert whole[whole.cohort == "one"].peers.tolist() == whole[whole.cohort == "one"].own.tolist()
    monkeypatch.setattr(pe, "BLOCK", 2)
    cut = forecasts()
    assert np.allclose(whole[["peers", "own", "naive"]], cut[["peers", "own", "naive"]], rtol=0, atol=1e-12)
    assert pe.fit_peers(rows.where("false"), 5, [0.1]).count() == 0
