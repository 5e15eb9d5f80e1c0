"""Does one pooled model beat a model per series and the naive forecast?

The jobs answer it with linear models on the lag table: a rolling search of the
penalty on the training dates, a backtest on the held-out dates with the chosen
penalty, the gain from pooling per series, and forecasts of the next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..operators import features as ft
from ..operators import linear as ln
from ..operators import panel as pn
from ..operators import splits as sp
from ..session import scratch_path, ship_package
from ..sources.tables import load, table_path
from .kept import kept
from .lag_jobs import LAGS, build_lag_table, kept_history, split_rows, train_dates, validation_rows

PENALTIES = (0.00001, 0.0001, 0.001, 0.01)


def _sums_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of products of every date of the lag table, kept per version of the quotes."""
    ship_package(spark)
    return kept(spark, "date_product_sums", folder, ["quotes"], {"lags": LAGS},
                lambda: ln.product_sums(ln.change_rows(build_lag_table(spark, folder, changes=True)), "date"))


def linear_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per penalty and rolling fold, the error of one model of all series on the
    fold's validation rows, beside that of the naive forecast.

    The table is kept per version of the quotes and set of penalties.
    """
    def search() -> DataFrame:
        roles = sp.fold_roles(train_dates(spark, folder))
        sums = _sums_by_date(spark, folder).join(F.broadcast(roles.where("role = 'train'")), "date")
        models = ln.fit_groups(sums, "fold", list(PENALTIES))
        rows = ln.change_rows(validation_rows(spark, folder, changes=True).withColumn("series", F.struct("series", "fold"))).select(
            F.col("series.fold").alias("fold"), "y", "lag_1", "x")
        # There are as many models as folds of the calendar, so they go to the rows.
        errors = (rows.join(F.broadcast(models), "fold")
                  .select("fold", "penalty", F.abs(F.col("y") - ln.forecast(F.col("intercept"), "weights")).alias("error"),
                          F.abs(F.col("y") - F.col("lag_1")).alias("naive"))
                  .groupBy("fold", "penalty").agg(F.count(F.lit(1)).alias("val_rows"), F.avg("error").alias("mae"),
                                                  F.avg("naive").alias("naive_mae")))
        return (models.select("penalty", "fold", F.col("rows").alias("train_rows")).join(errors, ["fold", "penalty"], "left")
                .select("penalty", "fold", "train_rows", F.coalesce("val_rows", F.lit(0)).cast("bigint").alias("val_rows"),
                        "mae", "naive_mae"))

    ship_package(spark)
    return kept(spark, "linear_search", folder, ["quotes"], {"lags": LAGS, "penalties": PENALTIES}, search)


def chosen_penalty(search: DataFrame) -> float:
    """The penalty with the lowest mean fold error; the largest of equals, or of all without any."""
    best = (search.groupBy("penalty").agg(F.avg("mae").alias("mae"))
            .orderBy(F.col("mae").asc_nulls_last(), F.desc("penalty")).first())
    return best["penalty"] if best else max(PENALTIES)


def _saved_pooled(spark: SparkSession, folder: str, name: str, penalty: float, sums: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights of one model of all series, kept as a one-row table."""
    row = kept(spark, name, folder, ["quotes"], {"lags": LAGS, "penalty": penalty},
               lambda: spark.createDataFrame([(penalty, *ln.fit_all(sums, penalty))], ln.WEIGHTS)).first()
    return row["intercept"], row["weights"]


def _backtest_model(spark: SparkSession, folder: str, penalty: float) -> tuple[float, list[float]]:
    """The pooled model of the training dates."""
    sums = sp.filter_by_dates(_sums_by_date(spark, folder), train_dates(spark, folder))
    return _saved_pooled(spark, folder, "linear_pooled", penalty, sums)


def linear_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every test row of a series with training rows: its value, the forecasts of
    the pooled model, of the series' own model and of the naive one.

    The search table, both kinds of weights and the forecasts are kept.
    """
    penalty = chosen_penalty(linear_search(spark, folder))

    def backtest() -> DataFrame:
        intercept, weights = _backtest_model(spark, folder, penalty)
        history = kept_history(spark, folder)
        last = F.lit(train_dates(spark, folder).agg(F.max("date")).first()[0]).cast("date")
        train = F.filter("rows", lambda row: F.get("dates", row) <= last)
        single = kept(spark, "linear_single", folder, ["quotes"], {"lags": LAGS, "penalty": penalty},
                      lambda: ln.fit_histories(history.withColumn("rows", train), penalty, LAGS))
        # The weights of a series join its history, not each of its rows, and only the part that the test rows need moves.
        own = ft.rows_after(history, last, LAGS).join(single.select("series", "intercept", "weights"), "series")
        test = split_rows(spark, folder, own, changes=True).where("split = 'test'")
        rows = ln.change_rows(test.withColumn("series", F.struct("series", "intercept", "weights")))
        return rows.select(
            "series.series", "date", F.col("y").alias("actual"),
            ln.forecast(F.lit(intercept), F.array(*map(F.lit, weights))).alias("pooled"),
            ln.forecast(F.col("series.intercept"), "series.weights").alias("single"), F.col("lag_1").alias("naive"),
            F.lit(penalty).alias("penalty"))

    return kept(spark, "linear_backtest", folder, ["quotes"], {"lags": LAGS, "penalty": penalty}, backtest)


def linear_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, errors of the three forecasts on the test rows, and what pooling gains."""
    def error(of: str) -> F.Column:
        return F.avg(F.abs(F.col("actual") - F.col(of))).alias(f"mae_{of}")

    return (linear_backtest(spark, folder).groupBy("series")
            .agg(F.count(F.lit(1)).alias("rows"), error("pooled"), error("single"), error("naive"))
            .withColumn("gain", F.col("mae_single") - F.col("mae_pooled")))


def known_forecasts(quotes: DataFrame, asked: DataFrame, intercept: float, weights: list[float]) -> DataFrame:
    """``(series, date, known_date, in_time)``: for each ``(series, date)`` asked, the model's forecast from
    the closes delivered before that date.  The closes themselves stay behind."""
    known = pn.known_values(quotes, asked, LAGS)
    x = F.zip_with(F.slice("lags", 1, LAGS - 1), F.slice("lags", 2, LAGS - 1), lambda a, b: a - b)
    known = known.withColumn("x", x).withColumn("lag_1", F.get("lags", F.lit(0)))
    value = ln.forecast(F.lit(intercept), F.array(*map(F.lit, weights)))
    return known.select("series", "date", "known_date", F.when(F.size("lags") == LAGS, value).alias("in_time"))


def in_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled backtest beside the same model's forecasts from what had been delivered
    before each forecast date: how far late and revised closes flatter a backtest.

    ``in_time`` is NULL where fewer than 60 closes were known or one of them has no value.
    The mean errors of both, over the rows that have both, are kept as ``in_time_errors``.
    """
    def backtest() -> DataFrame:
        rows = linear_backtest(spark, folder).select("series", "date", "actual", "pooled", "penalty")
        first = rows.first()
        if first is None:
            return rows.select("series", "date", "actual", "pooled", F.lit(None).cast("double").alias("in_time"),
                               F.lit(None).cast("date").alias("known_date"))
        intercept, weights = _backtest_model(spark, folder, first["penalty"])
        known = known_forecasts(load(spark, folder, "quotes"), rows.select("series", "date"), intercept, weights)
        return rows.join(known, ["series", "date"], "left").select("series", "date", "actual", "pooled", "in_time", "known_date")

    found = kept(spark, "in_time_backtest", folder, ["quotes"], {"lags": LAGS, "penalties": PENALTIES}, backtest)
    kept(spark, "in_time_errors", folder, ["quotes"], {"lags": LAGS, "penalties": PENALTIES}, lambda: found.where(
        "in_time is not null and pooled is not null").agg(F.count(F.lit(1)).alias("rows"), *[
            F.avg(F.abs(F.col("actual") - F.col(c))).alias(f"mae_{c}") for c in ("pooled", "in_time")]))
    return found


def publish_backtest(spark: SparkSession, folder: str, pooled: str = "linear_multi_v1", single: str = "linear_single_v1") -> DataFrame:
    """Stored forecasts with those of the linear backtest in place of all rows of the two models.

    The result is written as a ``forecasts`` table in a folder of its own, which every
    error report can read, and returned by model, series and date.
    """
    new = linear_backtest(spark, folder).select("series", "date", "actual", F.explode(F.create_map(
        F.lit(pooled), "pooled", F.lit(single), "single")).alias("model_id", "predicted"))
    path = scratch_path(spark, "published")
    ev.replace_models(load(spark, folder, "forecasts"), new).write.parquet(table_path(path, "forecasts"))
    return load(spark, path, "forecasts").select("model_id", F.col("symbol").alias("series"), F.col("target_date").alias("date"),
                                                 "actual", "predicted")


def next_close_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The next log close of every series whose latest 60 rows all have a value,
    by one model of the whole lag table.  The weights are kept with their penalty."""
    penalty = chosen_penalty(linear_search(spark, folder))
    intercept, weights = _saved_pooled(spark, folder, "linear_next", penalty, _sums_by_date(spark, folder))
    # The histories are in date order, so their ends give the newest lags without a shuffle.
    last = (kept_history(spark, folder).where(F.size("ys") >= LAGS)
            .select("series", F.element_at("dates", -1).alias("last_date"), F.reverse(F.slice("ys", -LAGS, LAGS)).alias("lags"))
            .where(F.forall("lags", lambda y: y.isNotNull())))
    x = F.zip_with(F.slice("lags", 1, LAGS - 1), F.slice("lags", 2, LAGS - 1), lambda a, b: a - b)
    rows = last.select("series", "last_date", F.col("lags")[0].alias("last_y"), x.alias("x"))
    # Without a single row to learn from there is no model, and so no forecast.
    return rows.where(F.lit(bool(weights))).select(
        "series", "last_date", "last_y",
        ln.forecast(F.lit(intercept), F.array(*map(F.lit, weights)).cast("array<double>"), last="last_y").alias("forecast"))
