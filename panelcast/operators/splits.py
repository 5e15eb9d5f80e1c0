"""Chronological splits, rolling cross-validation folds and task numbering.

Global order is taken on the calendar (one row per distinct date) and then
joined back on ``date``; the fact table is never ranked globally.  The
calendar and the folds of its dates are bounded by the number of trading days and
go to every task, so the rows of the fact table are not shuffled to meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_calendar(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct dates with 1-based ``pos`` and the total count ``n``, over all
    rows or per group of ``by`` (a per-series calendar, for instance)."""
    by = list(by or [])
    cal = df.select(*by, "date").distinct()
    return (cal.withColumn("pos", F.row_number().over(Window.partitionBy(*by).orderBy("date")).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*by)).cast("int")))


def _at_hand(calendar: DataFrame, by: list[str]) -> DataFrame:
    """A table of all trading days goes to every task, so the rows it meets stay where they are; calendars of groups may be long."""
    return calendar if by else F.broadcast(calendar)


def holdout_by_date(df: DataFrame, test_fraction: float = 0.2, by: list[str] | None = None,
                    dates: DataFrame | None = None) -> DataFrame:
    """Adds ``split``: the last ``max(1, floor(test_fraction * n))`` of the n
    distinct dates are ``test``, the rest ``train``; all series share the cut,
    or each group of ``by`` has its own.  ``dates`` spares a pass over ``df``
    where a table of its dates is at hand."""
    by = list(by or [])
    cal = date_calendar(df if dates is None else dates, by)
    n_test = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(test_fraction)))
    labels = cal.select(*by, "date", F.when(F.col("pos") > F.col("n") - n_test, "test")
                        .otherwise("train").alias("split"))
    return df.join(_at_hand(labels, by), [*by, "date"])


def rolling_folds(train_dates: DataFrame, train: int = 60, val: int = 5, step: int = 20,
                  by: list[str] | None = None) -> DataFrame:
    """Fixed-width sliding folds over the ordered distinct training dates.

    Fold k trains on positions ``(k-1)*step + 1`` to ``(k-1)*step + train`` and
    validates on the next ``val``; a partial last fold is dropped, so m dates
    give ``floor((m - train - val) / step) + 1`` folds, or none when
    ``m < train + val``.
    """
    by = list(by or [])
    cal = date_calendar(train_dates, by).select(*by, "date", "pos")
    w = Window.partitionBy(*by).orderBy("pos")
    ends = cal.select(
        *by, "pos", F.col("date").alias("train_start"),
        F.lead("date", train - 1).over(w).alias("train_end"),
        F.lead("date", train).over(w).alias("val_start"),
        F.lead("date", train + val - 1).over(w).alias("val_end"))
    return (ends.where((((F.col("pos") - 1) % step) == 0) & F.col("val_end").isNotNull())
            .select(*by, (F.floor((F.col("pos") - 1) / step) + 1).cast("int").alias("fold"),
                    "train_start", "train_end", "val_start", "val_end"))


def fold_roles(train_dates: DataFrame, train: int = 60, val: int = 5, step: int = 20,
               by: list[str] | None = None) -> DataFrame:
    """``(date, fold, role)`` for every fold a training date falls in.

    Computed with arithmetic on calendar positions instead of a range join:
    position p lies in fold k when ``(k-1)*step < p <= (k-1)*step + train + val``.
    """
    by = list(by or [])
    cal = date_calendar(train_dates, by)
    span = train + val
    n_folds = F.when(F.col("n") >= span, F.floor((F.col("n") - span) / step) + 1).otherwise(0)
    k_lo = F.greatest(F.lit(1), F.ceil((F.col("pos") - span) / step) + 1)
    k_hi = F.least(n_folds, F.floor((F.col("pos") - 1) / step) + 1)
    folds = cal.select(*by, "date", "pos", k_lo.cast("int").alias("k_lo"), k_hi.cast("int").alias("k_hi"))
    folds = folds.where(F.col("k_lo") <= F.col("k_hi"))
    exploded = folds.select(*by, "date", "pos", F.explode(F.sequence("k_lo", "k_hi")).alias("fold"))
    role = F.when(F.col("pos") <= (F.col("fold") - 1) * step + train, "train").otherwise("val")
    return exploded.select(*by, "date", F.col("fold").cast("int").alias("fold"), role.alias("role"))


def assign_folds(train_rows: DataFrame, train: int = 60, val: int = 5, step: int = 20,
                 key: str = "series", by: list[str] | None = None) -> DataFrame:
    """Every (fold, row) with the row's role; validation rows whose ``key`` has
    no training row in the same fold are left out.  With ``by``, each group
    has its own calendar and folds."""
    by = list(by or [])
    roles = fold_roles(train_rows.select(*by, "date"), train, val, step, by)
    placed = train_rows.join(_at_hand(roles, by), [*by, "date"])
    seen = placed.where(F.col("role") == "train").select(*by, "fold", key).distinct()
    kept_val = placed.where(F.col("role") == "val").join(seen, [*by, "fold", key], "left_semi")
    return placed.where(F.col("role") == "train").unionByName(kept_val)


def split_profile(split_rows: DataFrame) -> DataFrame:
    """First date, last date, rows, distinct dates and series of each split."""
    return split_rows.groupBy("split").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("dates"),
        F.count_distinct("series").alias("series"))


def encode_tasks(df: DataFrame) -> DataFrame:
    """``(series, task_id)``: 1-based rank of each distinct series name in
    binary (code point) order; case matters.

    Names are ranked among those that share their first two characters; only the
    counts of these groups are added up in one place.
    """
    names = df.select("series", F.substring("series", 1, 2).alias("head")).distinct()
    sizes = names.groupBy("head").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("head", (F.sum("n").over(Window.orderBy("head")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("head").orderBy("series"))
    return names.join(before, "head").select("series", (F.col("before") + own).cast("int").alias("task_id"))


def task_scores(df: DataFrame, alpha: float = 1.0, by: list[str] | None = None,
                task: str = "series", value: str = "y") -> DataFrame:
    """Each task's mean shrunk towards the mean of its group:
    ``(sum_k + alpha * mean) / (n_k + alpha)``.  ``by`` names the grouping
    columns (none: one group of all rows)."""
    by = by or []
    per = df.groupBy(*by, task).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("sum_y"))
    if by:
        means = df.groupBy(*by).agg(F.avg(value).alias("mean"))
        per = per.join(means, by)
    else:
        per = per.withColumn("mean", F.lit(df.agg(F.avg(value)).first()[0]).cast("double"))
    return per.select(*by, task, "n", "sum_y",
                      ((F.col("sum_y") + F.lit(alpha) * F.col("mean")) / (F.col("n") + F.lit(alpha))).alias("score"))


def slice_dates(df: DataFrame, start, end) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included.  A plain filter on
    ``date``, so it reaches the Parquet scan as a pushed predicate (and prunes
    date partitions)."""
    return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_by_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows whose date is in ``dates`` (a calendar or any table with a
    ``date`` column): a left semi join, so no row is duplicated and no column
    is added.  A calendar holds one row per trading day; the adaptive planner
    broadcasts it after measuring it."""
    return df.join(dates.select("date").distinct(), "date", "left_semi").select(*df.columns)


def keep_seen_tasks(rows: DataFrame, train_rows: DataFrame, key: str = "series",
                    by: list[str] | None = None) -> DataFrame:
    """Validation or test rows whose ``key`` (per group of ``by``, a fold for
    instance) has at least one training row.  The row keeps its own key, so a
    prediction is never attached to another series."""
    by = list(by or [])
    return rows.join(train_rows.select(*by, key).distinct(), [*by, key], "left_semi").select(*rows.columns)
