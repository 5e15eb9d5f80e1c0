"""Streaming versions of the quote panel, the pooled forecast error and the
training-curve monitor.

Each job reads its source folder as a stream of Parquet files and keeps one
"latest wins" table current (see :mod:`panelcast.streaming.upsert`); its
result is read from that table and equals the batch job over everything that
has arrived, in whatever order and micro-batches the rows came.

* quotes: the panel keyed by (series, date), partitioned by the month of the
  date, since new deliveries touch the latest months (late ones up to two
  months back);
* forecasts: the latest forecast per (model, series, date), partitioned by the
  month of the date, with per (month, model) counts and error sums derived
  from the merged months;
* training log: the latest row per (run, kind, epoch, batch), partitioned by a
  bucket of runs, with the learning curves of every touched bucket derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol, finite_or_null, is_finite, log_price
from ..plans.kept import exists
from ..sources.tables import table_path
from .upsert import merge_latest, run_available, stream_folder

QUOTES_SCHEMA = ("quote_id bigint, symbol string, venue string, trade_date date, open double, "
                 "close double, adj_close double, volume bigint, currency string, "
                 "loaded_at timestamp, flags string")
FORECASTS_SCHEMA = ("forecast_id bigint, model_id string, symbol string, target_date date, "
                    "actual double, predicted double, created_at timestamp")
TRAIN_LOG_SCHEMA = ("log_id bigint, run_id bigint, model_kind string, sweep_axis string, layers int, "
                    "hidden int, lr double, epochs_planned int, epoch int, batch int, batch_rows int, "
                    "kind string, value double, logged_at timestamp")


#: Folders that the runs of the training log are dealt to.
RUN_BUCKETS = 64


def _month(c: str) -> F.Column:
    return (F.year(c) * 100 + F.month(c)).cast("int")


# --- quotes --------------------------------------------------------------------

def quote_panel_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Bring the streamed quote panel up to date with the files of ``source``;
    returns the folder holding its table ``panel``."""
    folder = stream_folder(spark, "quote_panel", source)

    def handle(batch: DataFrame, staging: str) -> None:
        rows = batch.select(clean_symbol("symbol").alias("series"), F.col("trade_date").alias("date"),
                            _month("trade_date").alias("month"),
                            F.struct("loaded_at", "quote_id", "close", "venue").alias("w"))
        merge_latest(rows, f"{folder}/panel", staging, ["series", "date"], "month")

    run_available(spark, source, QUOTES_SCHEMA, folder, handle, files_per_batch)
    return folder


def read_quote_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel ``(series, date, venue, price, y)`` of a streamed table."""
    if not exists(spark, f"{folder}/panel"):
        return spark.createDataFrame([], "series string, date date, venue string, price double, y double")
    t = spark.read.parquet(f"{folder}/panel")
    price = finite_or_null(F.col("w.close"))
    return t.select("series", "date", F.col("w.venue").alias("venue"), price.alias("price"),
                    log_price(price).alias("y"))


def stream_quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the clean daily panel from the quotes read as a stream: every
    micro-batch is upserted by (series, date), the latest delivery winning;
    a restart resumes from the stream checkpoint."""
    return read_quote_panel(spark, quote_panel_stream(spark, table_path(folder, "quotes")))


# --- forecasts -----------------------------------------------------------------

def forecast_error_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Bring the latest-forecast table and its per (month, model) error sums up
    to date with the files of ``source``; returns the job's folder."""
    folder = stream_folder(spark, "forecast_error", source)

    def sums(merged: DataFrame) -> list[tuple[str, DataFrame]]:
        usable = merged.where(is_finite("w.actual") & is_finite("w.predicted"))
        agg = usable.groupBy("month", "model_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.abs(F.col("w.actual") - F.col("w.predicted"))).alias("sum_abs_error"))
        # Months whose forecasts are all unusable still replace their old sums.
        months = merged.select("month").distinct()
        return [(f"{folder}/sums", months.join(agg, "month", "left"))]

    def handle(batch: DataFrame, staging: str) -> None:
        rows = batch.select("model_id", clean_symbol("symbol").alias("series"),
                            F.col("target_date").alias("date"), _month("target_date").alias("month"),
                            F.struct("created_at", "forecast_id", "actual", "predicted").alias("w"))
        merge_latest(rows, f"{folder}/latest", staging,
                     ["model_id", "series", "date"], "month", sums)

    run_available(spark, source, FORECASTS_SCHEMA, folder, handle, files_per_batch)
    return folder


def read_forecast_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled MAE per model from the per-month sums."""
    if not exists(spark, f"{folder}/sums"):
        return spark.createDataFrame([], "model_id string, rows bigint, mae double")
    s = spark.read.parquet(f"{folder}/sums").where(F.col("model_id").isNotNull())
    return (s.groupBy("model_id").agg(F.sum("rows").cast("bigint").alias("rows"),
                                      F.sum("sum_abs_error").alias("sum_abs_error"))
            .where(F.col("rows") > 0)
            .select("model_id", "rows", (F.col("sum_abs_error") / F.col("rows")).alias("mae")))


def stream_forecast_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each model's pooled error current while forecasts arrive as a
    stream; a re-written forecast replaces the earlier one for its key."""
    return read_forecast_mae(spark, forecast_error_stream(spark, table_path(folder, "forecasts")))


# --- training log --------------------------------------------------------------

def training_curve_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Bring the latest-log table and the learning curve of every run up to
    date with the files of ``source``; returns the job's folder."""
    folder = stream_folder(spark, "training_curve", source)

    def curve(merged: DataFrame) -> list[tuple[str, DataFrame]]:
        v = F.col("w.value")
        value = F.when(~F.isnan(v), v)
        is_train = F.col("kind") == "train"
        is_val = F.col("kind") == "val"
        c = merged.groupBy("bucket", "run_id", "epoch").agg(
            F.sum(is_train.cast("int")).cast("bigint").alias("batches"),
            F.avg(F.when(is_train, value)).alias("train_loss"),
            F.max(F.when(is_val, value)).alias("val_mae"))
        return [(f"{folder}/curve", c)]

    def handle(batch: DataFrame, staging: str) -> None:
        rows = batch.select("run_id", "kind", "epoch", "batch", F.pmod(F.hash("run_id"), F.lit(RUN_BUCKETS)).alias("bucket"),
                            F.struct("logged_at", "log_id", "value", "batch_rows").alias("w"))
        merge_latest(rows, f"{folder}/latest", staging,
                     ["run_id", "kind", "epoch", "batch"], "bucket", curve)

    run_available(spark, source, TRAIN_LOG_SCHEMA, folder, handle, files_per_batch)
    return folder


def read_training_curve(spark: SparkSession, folder: str) -> DataFrame:
    if not exists(spark, f"{folder}/curve"):
        return spark.createDataFrame([], "run_id bigint, epoch int, batches bigint, train_loss double, val_mae double")
    return spark.read.parquet(f"{folder}/curve").select("run_id", "epoch", "batches", "train_loss", "val_mae")


def stream_sweep_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Follow training runs from the log read as a stream: per run and epoch,
    counted batches, mean batch loss and validation error, re-logged epochs
    replacing earlier ones."""
    return read_training_curve(spark, training_curve_stream(spark, table_path(folder, "train_log")))
