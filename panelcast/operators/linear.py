"""Linear forecasts of the next change of a series, fitted from sums of products.

The model: ``y - lag_1`` is a linear function with intercept of the changes
between successive lags.  Its weights minimise the mean squared error plus
``penalty`` times the sum of squared weights; the intercept is free.

All a fit needs is the sum over its rows of the products of every two
regressors.  These sums are taken once per date (or per series) where the rows
are; any set of dates is then fitted by adding up small matrices, never by
reading the rows again.  Rows stream through a task, so their number is
not limited by memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Rows that a task adds up together, and matrices that it holds before it passes them on.
ROWS, HELD = 1 << 16, 4096
WEIGHTS = "penalty double, rows bigint, intercept double, weights array<double>"


def change_rows(lagged: DataFrame, lags: int = 60) -> DataFrame:
    """``(series, date, y, lag_1, x)`` of a lag table: ``x`` holds the changes
    ``lag_k - lag_(k+1)``, newest first.

    A lag table that has ``x`` already is far cheaper: an expression for each of its values
    makes Spark's generated methods longer than the 8,000 bytes up to which the JVM compiles them.
    """
    x = F.array(*[F.col(f"lag_{k}") - F.col(f"lag_{k + 1}") for k in range(1, lags)])
    return lagged.select("series", "date", "y", "lag_1", "x" if "x" in lagged.columns else x.alias("x"))


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of some ``ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def task_sums(rows: DataFrame, by: str) -> DataFrame:
    """``(by, sums)``: per value of ``by``, the sums of products of every two of
    (1, the changes, ``y - lag_1``): the upper half of a symmetric matrix, line by line.

    Each task adds up its own rows, so a value can have several matrices.  Nothing is shuffled.
    """
    kind = rows.schema[by].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for table in _together(batches):
            keys = table.column(0).combine_chunks().dictionary_encode()
            x = table.column(1).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            values = np.column_stack([np.ones(len(table)), x, table.column(2).to_numpy()])
            order = np.argsort(keys.indices.to_numpy(), kind="stable")
            ends = np.cumsum(np.bincount(keys.indices.to_numpy()))
            for key, part in zip(keys.dictionary.to_pylist(), np.split(order, ends[:-1]), strict=True):
                own = values[part]
                sums[key] = sums.get(key, 0) + own.T @ own
                if len(sums) >= HELD:
                    yield packed(sums)
                    sums = {}
        if sums:
            yield packed(sums)

    def packed(sums: dict) -> pa.RecordBatch:
        halves = [s[np.triu_indices(len(s))] for s in sums.values()]
        return pa.record_batch({by: pa.array(list(sums), key_type), "sums": pa.array(halves, pa.list_(pa.float64()))})

    key_type = to_arrow_type(rows.schema[by].dataType)
    return rows.select(by, "x", (F.col("y") - F.col("lag_1")).alias("change")).mapInArrow(add, f"{by} {kind}, sums array<double>")


def product_sums(rows: DataFrame, by: str) -> DataFrame:
    """The ``task_sums`` added up: one matrix per value of ``by``."""
    def merge(table: pa.Table) -> pa.Table:
        total = sum(part.flatten().to_numpy().reshape(len(part), -1).sum(0) for part in table.column("sums").chunks if len(part))
        return pa.table({by: table.column(by)[:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    found = task_sums(rows, by)
    return found.groupBy(by).applyInArrow(merge, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema))


def solve(sums: np.ndarray, penalty: float) -> tuple[int, float, np.ndarray]:
    """Rows, intercept and weights of the model that the sums of products give."""
    size = int((2 * len(sums)) ** 0.5)
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = sums
    products = np.triu(products) + np.triu(products, 1).T
    rows = products[0, 0]
    mean = products[0] / rows
    spread = products / rows - np.outer(mean, mean)
    weights = np.linalg.solve(spread[1:-1, 1:-1] + penalty * np.eye(size - 2), spread[1:-1, -1])
    return round(rows), float(mean[-1] - mean[1:-1] @ weights), weights


def fit_groups(sums: DataFrame, by: str, penalties: list[float]) -> DataFrame:
    """``(by, penalty, rows, intercept, weights)``: for each value of ``by``, whose
    sums of products are added up, one model per penalty."""
    kind = sums.schema[by].dataType.simpleString()

    def fit(table: pa.Table) -> pa.Table:
        total = sum(np.asarray(row.as_py()) for row in table.column("sums"))
        models = [(penalty, *solve(total, penalty)) for penalty in penalties]
        return pa.table({by: pa.array([table.column(by)[0].as_py()] * len(models), table.schema.field(by).type),
                         **{name: [m[i] for m in models] for i, name in enumerate(("penalty", "rows", "intercept", "weights"))}})

    return sums.select(by, "sums").groupBy(by).applyInArrow(fit, f"{by} {kind}, {WEIGHTS}")


def fit_histories(history: DataFrame, penalty: float, lags: int = 60) -> DataFrame:
    """``(series, penalty, rows, intercept, weights)``: one model for each series of a ``series_history``,
    of the lag-table rows that ``rows`` names.  Series without any are left out.

    A series lies in one row, so its model is fitted there and nothing is shuffled.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = []
            for series, ys, rows in zip(*batch.columns, strict=True):
                places = rows.values.to_numpy(zero_copy_only=False)
                # The value of each row, then its lags, newest first.
                recent = ys.values.to_numpy(zero_copy_only=False)[places[:, None] - np.arange(lags + 1)]
                values = np.column_stack([np.ones(len(places)), recent[:, 1:-1] - recent[:, 2:], recent[:, 0] - recent[:, 1]])
                sums = values.T @ values
                models.append((series.as_py(), penalty, *solve(sums[np.triu_indices(len(sums))], penalty)))
            if models:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*models), kinds, strict=True)],
                                      names=["series", "penalty", "rows", "intercept", "weights"])

    kinds = [pa.string(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.float64())]
    return history.where(F.size("rows") > 0).select("series", "ys", "rows").mapInArrow(fit, f"series string, {WEIGHTS}")


def fit_all(sums_by_date: DataFrame, penalty: float) -> tuple[int, float, list[float]]:
    """One model of all dates given: their sums are added up by month first, so
    the driver gets one small matrix per month of the calendar."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.asarray(row.as_py()) for row in table.column("sums"))
        return pa.table({"sums": pa.array([total], pa.list_(pa.float64()))})

    months = (sums_by_date.select(F.trunc("date", "month").alias("month"), "sums").groupBy("month")
              .applyInArrow(add, "sums array<double>").collect())
    if not months:
        return 0, 0.0, []
    rows, intercept, weights = solve(sum(np.asarray(r["sums"]) for r in months), penalty)
    return rows, intercept, weights.tolist()


def forecast(intercept: Column | str, weights: Column | str, x: str = "x", last: str = "lag_1") -> Column:
    """The last value plus the modelled change."""
    products = F.zip_with(x, weights, lambda a, b: a * b)
    return F.col(last) + intercept + F.aggregate(products, F.lit(0.0), lambda total, v: total + v)
