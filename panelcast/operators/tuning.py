"""Tuning tables: parameter grids, cross-validation summaries, box-plot
statistics, the winning configuration and training-log curves.

Grids, fold tables and summaries have one row per configuration (and fold),
so the global orderings here run on tables of a few thousand rows at most.
Training logs group by run, where one run may hold a large share of the rows;
only partially aggregated functions meet that key.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Extra-trees search space: minimum leaf size, random cuts per feature and
# features drawn per node (about sqrt(60) and 60 / 3 of the 60 lags).
NODESIZE_VALUES = (3, 5, 10)
CUT_VALUES = (2, 4, 8, 10)
MTRY_VALUES = (7, 20)
PARAMS = ("nodesize", "num_random_cuts", "mtry")


def tree_param_grid(spark: SparkSession, nodesize=NODESIZE_VALUES, cuts=CUT_VALUES,
                    mtry=MTRY_VALUES) -> DataFrame:
    """Every combination, numbered from 1 with nodesize varying fastest, then
    cuts, then mtry."""
    rows = [(i + 1, n, c, m) for i, (m, c, n) in enumerate(product(mtry, cuts, nodesize))]
    return spark.createDataFrame(
        rows, "config_id int, nodesize int, num_random_cuts int, mtry int")


def fold_config_pairs(folds: DataFrame, grid: DataFrame) -> DataFrame:
    """Every (config, fold) pair of the search, with the configuration's
    parameters.  The grid is a parameter table of a few dozen rows: its ids are
    exploded onto the fold table and the parameters joined by id, so no cross
    product is planned."""
    ids = sorted(r[0] for r in grid.select("config_id").collect())
    return (folds.select("fold", F.explode(F.array(*[F.lit(i) for i in ids])).alias("config_id"))
            .join(F.broadcast(grid), "config_id"))


def mean_of_lags(k: F.Column, max_lag: int) -> F.Column:
    """Mean of ``lag_1..lag_k`` for a per-row ``k`` between 1 and ``max_lag``."""
    total = F.lit(0.0)
    for i in range(1, max_lag + 1):
        total = total + F.when(F.lit(i) <= k, F.col(f"lag_{i}")).otherwise(F.lit(0.0))
    return total / k


def baseline_cv_results(rows: DataFrame, folds: DataFrame, grid: DataFrame) -> DataFrame:
    """Stand-in search result: for each configuration and fold, the MAE on the
    fold's validation rows (``rows`` of a lag table with their ``fold``) of
    predicting the mean of the first ``nodesize`` lags.  Every (config, fold) pair is present; ``mae`` is NULL without rows."""
    ks = sorted({r[0] for r in grid.select("nodesize").distinct().collect()})
    # One pass over the validation rows: the error of every window length at once.
    per_k = F.array(*[F.struct(F.lit(k).alias("nodesize"),
                               F.abs(F.col("y") - mean_of_lags(F.lit(k), k)).alias("ae")) for k in ks])
    scored = rows.select("fold", F.explode(per_k).alias("e")).select("fold", "e.nodesize", "e.ae")
    agg = scored.groupBy("fold", "nodesize").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.avg("ae").alias("mae"))
    pairs = fold_config_pairs(folds, grid)
    return (pairs.join(agg, ["fold", "nodesize"], "left")
            .select("config_id", "fold", *PARAMS,
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "mae"))


def cv_summary(cv: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per configuration (and group of ``by``): folds with a non-NULL MAE,
    their mean and sample sd."""
    return cv.groupBy(*(by or []), "config_id", *PARAMS).agg(
        F.count("mae").alias("folds"), F.avg("mae").alias("mean_mae"),
        F.stddev_samp("mae").alias("sd_mae"))


def param_sensitivity(summary: DataFrame, params=PARAMS) -> DataFrame:
    """Box-plot statistics of configuration mean MAE per value of each
    parameter: quartiles by linear interpolation, whiskers at the most extreme
    values within 1.5 IQR of the quartiles, and the count outside them."""
    long = summary.where(F.col("mean_mae").isNotNull()).unpivot(
        ["mean_mae"], list(params), "param", "value").select("param", F.col("value").cast("int"), "mean_mae")
    # Quartiles as window aggregates, so the summary is read once and not
    # joined back to itself.
    w = Window.partitionBy("param", "value")
    qs = F.percentile("mean_mae", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    j = long.select("param", "value", "mean_mae", F.count(F.lit(1)).over(w).alias("n"), qs.alias("qs"))
    j = j.select("param", "value", "mean_mae", "n", F.col("qs")[0].alias("q1"),
                 F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    fence_lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    fence_hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("mean_mae") >= fence_lo) & (F.col("mean_mae") <= fence_hi)
    return j.groupBy("param", "value", "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("mean_mae"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("mean_mae"))).alias("whisker_high"),
        F.sum((~inside).cast("int")).cast("bigint").alias("outliers"))


def best_params(summary: DataFrame, k: int = 1, by: list[str] | None = None) -> DataFrame:
    """The ``k`` configurations with the lowest mean MAE (NULL last, ties by
    parameters ascending), ranked 1..k; per group of ``by`` when given."""
    by = by or []
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(
        F.col("mean_mae").asc_nulls_last(), *PARAMS)
    ranked = summary.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        *by, "rank", "config_id", *PARAMS, "mean_mae", "sd_mae")


def latest_log_rows(log: DataFrame) -> DataFrame:
    """One row per (run, kind, epoch, batch): the latest logged, ties to the
    larger log id, so re-logged epochs of a restarted run replace the old
    ones.  NaN values become NULL."""
    w = F.struct("logged_at", "log_id", "value", "batch_rows")
    latest = log.groupBy("run_id", "kind", "epoch", "batch").agg(F.max(w).alias("w"))
    v = F.col("w.value")
    return latest.select("run_id", "kind", "epoch", "batch",
                         F.when(~F.isnan(v), v).alias("value"))


def learning_curve(log: DataFrame) -> DataFrame:
    """Per run and epoch: counted training batches, the plain mean of their
    losses (a short last batch weighs the same) and the validation error."""
    rows = latest_log_rows(log)
    is_train = F.col("kind") == "train"
    is_val = F.col("kind") == "val"
    return rows.groupBy("run_id", "epoch").agg(
        F.sum(is_train.cast("int")).cast("bigint").alias("batches"),
        F.avg(F.when(is_train, F.col("value"))).alias("train_loss"),
        F.max(F.when(is_val, F.col("value"))).alias("val_mae"))


def run_settings(log: DataFrame) -> DataFrame:
    """Settings of each run as logged."""
    return log.groupBy("run_id").agg(
        F.max("sweep_axis").alias("sweep_axis"), F.max("layers").alias("layers"),
        F.max("hidden").alias("hidden"), F.max("lr").alias("lr"),
        F.max("epochs_planned").alias("epochs"))


def sweep_summary(log: DataFrame) -> DataFrame:
    """Last-epoch training loss and validation error of every finished sweep
    run (its curve reaches the planned epoch count), with its settings."""
    settings = run_settings(log).where(F.col("sweep_axis").isNotNull())
    curve = learning_curve(log)
    last = curve.join(settings, "run_id").where(F.col("epoch") == F.col("epochs"))
    return last.select("run_id", "sweep_axis", "layers", "hidden", "lr", "epochs",
                       F.col("train_loss").alias("final_train_loss"),
                       F.col("val_mae").alias("final_val_mae"))
