"""Do related series help?  Forecasts from the past of a whole cohort and of one series alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators import peers as pe
from ..session import ship_package
from .kept import kept
from .linear_jobs import PENALTIES
from .quote_jobs import full_panel
from .sequence_jobs import PANEL_LENGTH

TABLES = ["quotes", "catalog", "sector_quotes", "sector_catalog"]


def _kept(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    return kept(spark, name, folder, TABLES, {"length": PANEL_LENGTH, "penalties": PENALTIES}, build)


def _chosen(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The complete dates of every cohort, and both models of each series with their cohort's penalties."""
    ship_package(spark)
    manifest = _kept(spark, folder, "peer_manifest", lambda: full_panel(spark, folder)[1])
    rows = _kept(spark, folder, "peer_rows", lambda: ft.complete_rows(full_panel(spark, folder)[0], manifest))
    fits = _kept(spark, folder, "peer_fits", lambda: pe.fit_peers(rows, PANEL_LENGTH, list(PENALTIES)))
    return rows, fits.join(F.broadcast(pe.choose_penalties(fits)), ["cohort", "model", "penalty"])


def peer_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Penalty, intercept and weights of both models of every series, kept beside the manifest."""
    return _kept(spark, folder, "peer_weights", lambda: pe.explicit_weights(*_chosen(spark, folder), PANEL_LENGTH))


def peer_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and series, mean absolute test errors of the three forecasts."""
    return _kept(spark, folder, "peer_errors", lambda: pe.held_out_forecasts(_chosen(spark, folder)[1]).groupBy("cohort", "series").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(F.abs(F.col("actual") - F.col(c))).alias(f"mae_{c}") for c in ("peers", "own", "naive")]))


def peer_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every test date of every series with training samples: its value and the forecasts from
    the past of its whole cohort, from its own past, and of the last value.

    The samples are those of the multi-series panel, with the sectors as further cohorts.
    The weights and the table of errors are kept as well.
    """
    peer_weights(spark, folder)
    peer_errors(spark, folder)
    return pe.held_out_forecasts(_chosen(spark, folder)[1])
