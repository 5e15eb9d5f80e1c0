"""Error reports over one-step-ahead forecasts.

Input is a table of stored forecasts ``(forecast_id, model_id, symbol,
target_date, actual, predicted, created_at)`` in natural-log price units.
:func:`usable_forecasts` turns it into one row per (model, series, date) with
the latest write winning; every report starts from there.

Scale notes.  Per-model and per-venue keys can be very hot (a handful of models
share all rows), so reports group with partially aggregated functions only
(count, sum, avg, variance, max of a struct); a hot key is combined map-side
before the shuffle.  Whole-group statistics needed on every row (error bands)
are aggregated first and joined back instead of using an unordered window, so
no task ever buffers a whole group.  Windows ordered by date run per
(model, series) after deduplication, where a partition holds at most one row
per calendar date: their size is bounded by the length of the calendar, not by
the volume of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol, is_finite

KEY = ["model_id", "series"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (model_id, series, target_date): the latest write.

    ``series`` is the symbol trimmed and upper-cased.  The latest
    ``created_at`` wins, ties to the larger ``forecast_id``.  Rows are kept
    whatever their values (usable or not).
    """
    rows = forecasts.select(
        "model_id", clean_symbol("symbol").alias("series"), "target_date",
        F.struct("created_at", "forecast_id", "actual", "predicted").alias("w"))
    return (rows.groupBy("model_id", "series", "target_date")
            .agg(F.max("w").alias("w"))
            .select("model_id", "series", F.col("target_date").alias("date"),
                    F.col("w.actual").alias("actual"),
                    F.col("w.predicted").alias("predicted"),
                    F.col("w.created_at").alias("created_at"),
                    F.col("w.forecast_id").alias("forecast_id")))


def usable_forecasts(forecasts: DataFrame) -> DataFrame:
    """Latest forecasts whose actual and prediction are both finite, with
    ``error = actual - predicted`` and ``abs_error``."""
    latest = latest_forecasts(forecasts)
    return (latest.where(is_finite("actual") & is_finite("predicted"))
            .select("model_id", "series", "date", "actual", "predicted",
                    (F.col("actual") - F.col("predicted")).alias("error"))
            .withColumn("abs_error", F.abs("error")))


def model_mae(usable: DataFrame) -> DataFrame:
    """Pooled MAE per model: every row weighs the same."""
    return usable.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("abs_error").alias("mae"))


def series_mae(usable: DataFrame) -> DataFrame:
    """MAE per (model, series)."""
    return usable.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("abs_error").alias("mae"))


def macro_mae(usable: DataFrame) -> DataFrame:
    """Mean over series of each model's per-series MAE."""
    return series_mae(usable).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("series"), F.avg("mae").alias("macro_mae"))


def monthly_summary(usable: DataFrame, z: float = 1.96) -> DataFrame:
    """Per (model, series, calendar month pooled across years): means, sample
    error variance and sd, and a band of ``z`` sd around the mean prediction."""
    out = usable.groupBy(*KEY, F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
        F.var_samp("error").alias("error_var"),
        F.stddev_samp("error").alias("error_sd"))
    few = F.col("rows") < 2
    return out.select(
        *KEY, "month", "rows", "mean_actual", "mean_predicted",
        F.when(~few, F.col("error_var")).alias("error_var"),
        F.when(~few, F.col("error_sd")).alias("error_sd"),
        F.when(~few, F.col("mean_predicted") - z * F.col("error_sd")).alias("lower"),
        F.when(~few, F.col("mean_predicted") + z * F.col("error_sd")).alias("upper"))


def error_sd_by_series(usable: DataFrame) -> DataFrame:
    """Sample sd of error per (model, series); NULL for a one-row group."""
    return usable.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("error").alias("_sd")
    ).select(*KEY, F.when(F.col("_n") >= 2, F.col("_sd")).alias("sd"))


def error_band(usable: DataFrame, k: float = 1.0) -> DataFrame:
    """Each usable forecast with ``predicted -/+ k * sd``, sd taken over the whole
    (model, series) group, not rolling."""
    sd = error_sd_by_series(usable)
    return (usable.join(sd, KEY)
            .select(*KEY, "date", "actual", "predicted", "error", "sd",
                    (F.col("predicted") - k * F.col("sd")).alias("lower"),
                    (F.col("predicted") + k * F.col("sd")).alias("upper")))


def compare_models(usable: DataFrame, a: str = "trees_multi_v1",
                   b: str = "trees_single_v1") -> DataFrame:
    """Per series, MAE and error variance of models ``a`` and ``b`` on the dates
    both forecast, and the differences ``a - b``."""
    def side(model: str, tag: str) -> DataFrame:
        return usable.where(F.col("model_id") == model).select(
            "series", "date", F.col("error").alias(f"e_{tag}"))

    both = side(a, "a").join(side(b, "b"), ["series", "date"])
    agg = both.groupBy("series").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs("e_a")).alias("mae_a"), F.avg(F.abs("e_b")).alias("mae_b"),
        F.var_samp("e_a").alias("va"), F.var_samp("e_b").alias("vb"))
    few = F.col("rows") < 2
    return agg.select(
        "series", "rows", "mae_a", "mae_b",
        F.when(~few, F.col("va")).alias("var_a"),
        F.when(~few, F.col("vb")).alias("var_b"),
        (F.col("mae_a") - F.col("mae_b")).alias("mae_diff"),
        F.when(~few, F.col("va") - F.col("vb")).alias("var_diff"))


def gain_by_volatility(usable: DataFrame, a: str = "trees_multi_v1", b: str = "trees_single_v1",
                       groups: int = 4) -> DataFrame:
    """Errors of two models over groups of series, from calm (1) to volatile.

    A series' volatility is the sample sd of the changes of model ``a``'s actual between
    dates that both models forecast; it needs three such dates.  Groups differ in size by
    one series at most, the larger ones first.
    """
    def own(model: str) -> DataFrame:
        return usable.where(F.col("model_id") == model)

    steps = (own(a).join(own(b).select("series", "date"), ["series", "date"], "left_semi")
             .select("series", (F.col("actual") - F.lag("actual").over(Window.partitionBy("series").orderBy("date"))).alias("step")))
    spread = steps.groupBy("series").agg(F.count("step").alias("steps"), F.stddev_samp("step").alias("volatility")).where("steps >= 2")
    # One row per series, so they can be ranked in one place.
    ranked = (compare_models(usable, a, b).join(spread, "series")
              .withColumn("volatility_group", F.ntile(groups).over(Window.orderBy("volatility", "series"))))
    return ranked.groupBy("volatility_group").agg(
        F.count(F.lit(1)).alias("series"), F.min("volatility").alias("min_volatility"), F.max("volatility").alias("max_volatility"),
        *[F.avg(c).alias(c) for c in ("mae_a", "mae_b", "var_a", "var_b")], F.count_if(F.col("mae_a") < F.col("mae_b")).alias("helped"))


def replace_models(forecasts: DataFrame, new: DataFrame) -> DataFrame:
    """The current row of every stored forecast, with all rows of the models in ``new``
    replaced by it.  Columns are those of the forecasts table, with fresh ids."""
    kept = latest_forecasts(forecasts).join(new.select("model_id").distinct(), "model_id", "left_anti")
    both = kept.select("model_id", "series", "date", "actual", "predicted", "created_at").unionByName(
        new.select("model_id", "series", "date", "actual", "predicted", F.current_timestamp().alias("created_at")))
    return both.select(F.monotonically_increasing_id().alias("forecast_id"), "model_id", F.col("series").alias("symbol"),
                       F.col("date").alias("target_date"), "actual", "predicted", "created_at")


def with_naive(usable: DataFrame) -> DataFrame:
    """Adds ``naive``: the actual of the previous usable row of the same
    (model, series) in date order, NULL on the first."""
    w = Window.partitionBy(*KEY).orderBy("date")
    return usable.withColumn("naive", F.lag("actual").over(w))


def naive_echo_report(usable: DataFrame) -> DataFrame:
    """Models that merely repeat yesterday's value: model MAE against naive MAE
    on the same rows, their ratio, and the mean distance from the naive value."""
    n = with_naive(usable).where(F.col("naive").isNotNull())
    agg = n.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("abs_error").alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"),
        F.avg(F.abs(F.col("predicted") - F.col("naive"))).alias("echo_distance"))
    return agg.select(
        *KEY, "rows", "model_mae", "naive_mae",
        F.when(F.col("naive_mae") != 0, F.col("model_mae") / F.col("naive_mae")).alias("mae_ratio"),
        "echo_distance")


def collapse_report(usable: DataFrame) -> DataFrame:
    """Flat-line forecasts: sd of predictions relative to sd of actuals."""
    agg = usable.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.stddev_samp("predicted").alias("sp"), F.stddev_samp("actual").alias("sa"))
    few = F.col("rows") < 2
    sd_p = F.when(~few, F.col("sp"))
    sd_a = F.when(~few, F.col("sa"))
    return agg.select(
        *KEY, "rows", sd_p.alias("sd_predicted"), sd_a.alias("sd_actual"),
        F.when(sd_a != 0, sd_p / sd_a).alias("flatness"))


def bias_coverage(usable: DataFrame) -> DataFrame:
    """Mean signed error, error sd, and the share of actuals inside the
    one-sd band around the prediction."""
    banded = error_band(usable)
    inside = ((F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))).cast("int")
    agg = banded.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("error").alias("bias"),
        F.max("sd").alias("error_sd"), F.avg(inside).alias("cov"))
    return agg.select(*KEY, "rows", "bias", "error_sd",
                      F.when(F.col("rows") >= 2, F.col("cov")).alias("coverage"))


def last_n(df: DataFrame, keys: list[str], n: int, order: str = "date") -> DataFrame:
    """The last ``n`` rows of each group by ``order``, with ``step`` their
    0-based position (oldest first).  Spark plans the descending rank with a
    per-partition group limit, so only ``n`` rows per group reach the window."""
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = df.withColumn("_back", F.row_number().over(desc)).where(F.col("_back") <= n)
    cnt = Window.partitionBy(*keys)
    return (ranked.withColumn("step", (F.count(F.lit(1)).over(cnt) - F.col("_back")).cast("int"))
            .drop("_back"))


def forecast_trace(usable: DataFrame, n: int = 261) -> DataFrame:
    """The table behind the evaluation chart: the last ``n`` usable forecasts
    of each (model, series) with step, naive forecast, error and a one-sd band
    computed over that slice."""
    sliced = last_n(usable, KEY, n)
    w = Window.partitionBy(*KEY).orderBy("step")
    whole = Window.partitionBy(*KEY)
    traced = (sliced
              .withColumn("naive", F.lag("actual").over(w))
              .withColumn("_sd", F.stddev_samp("error").over(whole))
              .withColumn("_n", F.count(F.lit(1)).over(whole)))
    sd = F.when(F.col("_n") >= 2, F.col("_sd"))
    return traced.select(
        *KEY, "date", "step", "actual", "predicted", "naive", "error",
        (F.col("predicted") - sd).alias("lower"), (F.col("predicted") + sd).alias("upper"))


def model_leaderboard(usable: DataFrame) -> DataFrame:
    """Models ranked by macro MAE, with pooled MAE and the naive forecast's
    macro MAE on each model's series beside it."""
    per_series = series_mae(usable)
    macro = per_series.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("series"), F.sum("rows").alias("rows"),
        F.avg("mae").alias("macro_mae"))
    pooled = model_mae(usable).select("model_id", "mae")
    naive = naive_echo_report(usable).groupBy("model_id").agg(
        F.avg("naive_mae").alias("naive_macro_mae"))
    board = macro.join(pooled, "model_id").join(naive, "model_id", "left")
    # One row per model: a global rank over a table the size of the model list.
    rank = Window.orderBy(F.col("macro_mae").asc_nulls_last(), "model_id")
    return board.select("model_id", "series", "rows", "mae", "macro_mae", "naive_macro_mae",
                        F.row_number().over(rank).cast("int").alias("rank"))


def cohort_error_summary(per_series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (model, request cohort): series forecast and their mean MAE.  A
    series takes the cohort of its first catalog request; series never
    requested fall in a NULL cohort."""
    first = (catalog.select(clean_symbol("requested").alias("series"),
                            F.struct("entry_id", "cohort").alias("e"))
             .groupBy("series").agg(F.min("e").alias("e"))
             .select("series", F.col("e.cohort").alias("cohort")))
    return (per_series.join(first, "series", "left")
            .groupBy("model_id", "cohort")
            .agg(F.count(F.lit(1)).alias("series"), F.avg("mae").alias("mean_mae")))


def select_series(preds: DataFrame, series: str, cols: list[str] | None = None) -> DataFrame:
    """The rows of one series (matched trimmed and upper-cased) with the
    reporting columns; raises ``ValueError`` when the series has no row."""
    one = preds.where(F.col("series") == F.upper(F.trim(F.lit(series))))
    if cols:
        one = one.select(*cols)
    if not one.limit(1).count():
        raise ValueError(f"no rows for series {series!r}")
    return one
