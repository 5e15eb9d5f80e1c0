"""Linear forecasts of a series from the past changes of all series of its cohort.

The model: the next change of a series is a linear function with intercept of the
latest changes of every series of the cohort (``peers``) or of its own (``own``).  Its
weights minimise the mean squared error plus ``penalty`` times the sum of squared
weights; the intercept is free.

A cohort has more such changes than dates to learn from, so a fit works with the
products of every two samples, not of every two regressors: a matrix as large as the
calendar, however many series there are.  A cohort's matrix is the sum of those of its
series, taken a block of series at a time, and serves the models of all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Series of a cohort that one task takes together.
BLOCK = 64
FITS = ("cohort string, series string, pos int, model string, penalty double, error double, level double, "
        "coefficients array<double>, dates array<date>, actual array<double>, naive array<double>, forecast array<double>")


def _sizes(dates: int, length: int) -> tuple[int, int, int]:
    """Samples, and how many of them come before validation and before the test."""
    samples = max(0, dates - length)
    return samples, int(0.6 * samples), int(0.8 * samples)


def _series(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """First row of each series of a block, with all dates, and their values by date."""
    block = block.sort_by([("pos", "ascending"), ("date", "ascending")])
    count = len(block.column("pos").unique())
    values = block.column("y").to_numpy().reshape(count, -1)
    return block.take(np.arange(count) * values.shape[1]), values


def _changes(values: np.ndarray, length: int, train: int) -> tuple[np.ndarray, np.ndarray]:
    """Latest changes before each sample, oldest first, less their training means; and these means."""
    changes = np.lib.stride_tricks.sliding_window_view(np.diff(values), length - 1)[:-1]
    mean = changes[:train].mean(0)
    return changes - mean, mean


def _products(values: np.ndarray, length: int, train: int) -> np.ndarray:
    """Products of all samples with the training samples, over the changes of one series."""
    x, _ = _changes(values, length, train)
    return x @ x[:train].T


def _models(products: np.ndarray, target: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """For each series a coefficient per training sample, and the modelled changes after training."""
    train = products.shape[1]
    level = target[:, :train].mean(1, keepdims=True)
    coefficients = np.linalg.solve(products[:train] + train * penalty * np.eye(train), (target[:, :train] - level).T).T
    return coefficients, level + coefficients @ products[train:].T


def fit_peers(rows: DataFrame, length: int, penalties: list[float]) -> DataFrame:
    """Both models of every series for each penalty: mean absolute validation error and test forecasts.

    ``rows`` has ``cohort, series, pos, date, y`` with a value for every series of a
    cohort on each of its dates.  A sample is a date after ``length`` others; the first
    60 % train and the next 20 % validate.  Cohorts without a training sample drop.
    """
    def add_block(block: pa.Table) -> pa.Table:
        _, values = _series(block)
        _, train, _ = _sizes(values.shape[1], length)
        total = sum(_products(own, length, train) for own in values) if train else None
        return pa.table({"cohort": block.column("cohort")[:1], "products": pa.array([None if total is None else total.tobytes()], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in parts.column("products"))
        return pa.table({"cohort": parts.column("cohort")[:1], "products": pa.array([total.tobytes()], pa.binary())})

    def fit(block: pa.Table, shared: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(shared):
            first, values = _series(block)
            samples, train, val = _sizes(values.shape[1], length)
            target = np.diff(values)[:, length - 1:]
            actual, naive = values[:, length:], values[:, length - 1:-1]
            dates = block.column("date").unique().sort()[length + val:].to_pylist()
            peers = np.frombuffer(shared.column("products")[0].as_py()).reshape(samples, train)
            own = [_products(v, length, train) for v in values]
            for penalty in penalties:
                models = [("peers", range(len(values)), *_models(peers, target, penalty))]
                models += [("own", [i], *_models(products, target[i:i + 1], penalty)) for i, products in enumerate(own)]
                for name, members, coefficients, change in models:
                    for i, weights, moved in zip(members, coefficients, change, strict=True):
                        forecast = naive[i, train:] + moved
                        wrong = np.abs(actual[i, train:val] - forecast[:val - train])
                        found.append({
                            **{c: first.column(c)[i].as_py() for c in ("cohort", "series", "pos")}, "model": name, "penalty": penalty,
                            "error": float(wrong.mean()) if val > train else None, "level": float(target[i, :train].mean()),
                            "coefficients": weights, "dates": dates, "actual": actual[i, val:], "naive": naive[i, val:],
                            "forecast": forecast[val - train:]})
        return pa.Table.from_pylist(found, schema=kinds)

    kinds = pa.schema([("cohort", pa.string()), ("series", pa.string()), ("pos", pa.int32()), ("model", pa.string()),
                       *[(c, pa.float64()) for c in ("penalty", "error", "level")], ("coefficients", pa.list_(pa.float64())),
                       ("dates", pa.list_(pa.date32())), *[(c, pa.list_(pa.float64())) for c in ("actual", "naive", "forecast")]])
    blocks = in_blocks(rows)
    products = (blocks.groupBy("cohort", "block").applyInArrow(add_block, "cohort string, products binary")
                .where("products is not null").groupBy("cohort").applyInArrow(add, "cohort string, products binary"))
    shared = for_each_block(products, blocks)
    return blocks.groupBy("cohort", "block").cogroup(shared.groupBy("cohort", "block")).applyInArrow(fit, FITS)


def in_blocks(rows: DataFrame) -> DataFrame:
    """Rows with the block of series that they belong to."""
    return rows.select("cohort", F.floor(F.col("pos") / BLOCK).alias("block"), "series", "pos", "date", "y")


def for_each_block(table: DataFrame, blocks: DataFrame) -> DataFrame:
    """A copy of a cohort's rows of ``table`` for each of its blocks."""
    # New names for the columns, so that Spark can tell them from those of the blocks themselves.
    names = blocks.select(F.col("cohort").alias("cohort"), F.col("block").alias("block")).distinct()
    return names.join(table, "cohort")


def choose_penalties(fits: DataFrame) -> DataFrame:
    """Per cohort and model, the penalty with the lowest validation error over all series; the largest of equals or without any."""
    errors = fits.groupBy("cohort", "model", "penalty").agg(F.coalesce(F.avg("error"), F.lit(0.0)).alias("error"))
    return errors.groupBy("cohort", "model").agg((-F.min(F.struct("error", (-F.col("penalty")).alias("less")))["less"]).alias("penalty"))


def held_out_forecasts(chosen: DataFrame) -> DataFrame:
    """A row per series and test date, with the forecasts of both chosen models and the naive one."""
    def of(model: str) -> F.Column:
        return F.max(F.when(F.col("model") == model, F.col("forecast"))).alias(model)

    columns = ("dates", "actual", "peers", "own", "naive")
    return (chosen.groupBy("cohort", "series").agg(*[F.max(c).alias(c) for c in ("dates", "actual", "naive")], of("peers"), of("own"))
            .select("cohort", "series", F.explode(F.arrays_zip(*columns)).alias("row"))
            .select("cohort", "series", F.col("row.dates").alias("date"), *[f"row.{c}" for c in columns[1:]]))


def explicit_weights(rows: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """``(cohort, series, model, penalty, intercept, weights)`` of the chosen models.

    ``weights`` has ``length - 1`` numbers for each series that the model reads, by its
    place in the cohort: those of its changes, oldest first.
    """
    kind = "cohort string, series string, model string, pos int, weights array<double>, offset double"

    def weigh(block: pa.Table, models: pa.Table) -> pa.Table:
        tables = [pa.table({"cohort": pa.array([], pa.string()), "series": pa.array([], pa.string()), "model": pa.array([], pa.string()),
                            "pos": pa.array([], pa.int32()), "weights": pa.array([], pa.list_(pa.float64())), "offset": pa.array([], pa.float64())})]
        if len(block) and len(models):
            first, values = _series(block)
            coefficients = np.stack(models.column("coefficients").to_numpy())
            of, shared = models.column("pos").to_numpy(), np.array(models.column("model").to_pylist()) == "peers"
            for pos, own in zip(first.column("pos").to_pylist(), values, strict=True):
                x, mean = _changes(own, length, coefficients.shape[1])
                reads = np.flatnonzero(shared | (of == pos))
                weights = coefficients[reads] @ x[:coefficients.shape[1]]
                tables.append(pa.table({**{c: models.column(c).take(reads) for c in ("cohort", "series", "model")},
                                        "pos": pa.array([pos] * len(reads), pa.int32()),
                                        "weights": pa.array(list(weights), pa.list_(pa.float64())), "offset": weights @ mean}))
        return pa.concat_tables(tables)

    blocks = in_blocks(rows)
    models = for_each_block(chosen.select("cohort", "series", "pos", "model", "coefficients"), blocks)
    parts = (blocks.groupBy("cohort", "block").cogroup(models.groupBy("cohort", "block")).applyInArrow(weigh, kind)
             .groupBy("cohort", "series", "model").agg(F.sum("offset").alias("offset"), F.array_sort(F.collect_list(F.struct("pos", "weights"))).alias("parts")))
    return (parts.join(chosen.select("cohort", "series", "model", "penalty", "level"), ["cohort", "series", "model"])
            .select("cohort", "series", "model", "penalty", (F.col("level") - F.col("offset")).alias("intercept"),
                    F.flatten(F.transform("parts", lambda p: p["weights"])).alias("weights")))
