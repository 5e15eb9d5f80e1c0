"""From vendor quote deliveries to a clean daily panel, and reports on it.

The panel is the long table ``(series, date, venue, price, y)`` with one row per
series and trading day; ``y`` is the natural log of the close and the modelling
target.  Series names are data, never column names, so any number of series
fits.

Scale notes.  Deduplication groups by (series, trade_date) and keeps the
maximum of a (loaded_at, quote_id, ...) struct: Spark combines repeated
deliveries map-side, so even a key delivered millions of times is reduced
before the shuffle.  Venue and cohort keys are hot (one venue carries a tenth
of the feed); they only meet partially aggregated functions.  Calendars (the
distinct dates) are a few thousand rows however large the data; the adaptive
planner broadcasts them after measuring their size at run time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_symbol, finite_or_null, log_price, month_label


def clean_quote_panel(quotes: DataFrame) -> DataFrame:
    """One row per (series, date): the latest delivery wins.

    ``series`` is the symbol trimmed and upper-cased.  The delivery with the
    latest ``loaded_at`` wins, ties to the larger ``quote_id``.  ``price`` is its
    close when finite, else NULL; zero and negative closes stay.  ``y`` is the
    natural log of a positive price, else NULL.  Rows with a NULL price are
    kept, so a gap (no row) and a bad value (NULL) stay distinguishable.
    """
    latest = (quotes
              .select(clean_symbol("symbol").alias("series"), "trade_date",
                      F.struct("loaded_at", "quote_id", "close", "venue").alias("w"))
              .groupBy("series", "trade_date").agg(F.max("w").alias("w")))
    price = finite_or_null(F.col("w.close"))
    return latest.select(
        "series", F.col("trade_date").alias("date"), F.col("w.venue").alias("venue"),
        price.alias("price"), log_price(price).alias("y"))


def known_values(quotes: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """For each ``(series, date)`` asked, what the panel of the day before held: the date of
    the series' latest earlier row and up to ``length`` values of y, newest first (``lags``).

    Only deliveries loaded before the date, 00:00 UTC, count.  ``lags`` is shorter where fewer
    rows are known or one of them has no value.  A series' deliveries meet in one task; there
    are a few for each trading day.
    """
    deliveries = quotes.select(
        clean_symbol("symbol").alias("series"), F.unix_date("trade_date").alias("day"),
        F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("loaded"), "quote_id", log_price("close").alias("y"))

    def find(dates: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("day", "ascending"), ("loaded", "ascending"), ("quote_id", "ascending")])
        day, loaded = rows.column("day").to_numpy(), rows.column("loaded").to_numpy()
        value = rows.column("y").to_numpy()
        lags, known = [], []
        for date in dates.column("day").to_pylist():
            # The last delivery in time of each earlier day, newest day first.
            ready = np.flatnonzero(loaded[:np.searchsorted(day, date)] < date * 86_400_000_000)
            newest = ready[np.diff(day[ready], append=date) > 0][::-1][:length]
            known.append(int(day[newest[0]]) if len(newest) else None)
            values = value[newest]
            lags.append(values[:len(values) if np.isfinite(values).all() else 0].tolist())
        return pa.table({"series": dates.column("series"), "day": dates.column("day"),
                         "known": pa.array(known, pa.int32()), "lags": pa.array(lags, pa.list_(pa.float64()))})

    wanted = asked.select("series", F.unix_date("date").alias("day"))
    found = wanted.groupBy("series").cogroup(deliveries.groupBy("series")).applyInArrow(
        find, "series string, day int, known int, lags array<double>")
    return found.select("series", F.date_from_unix_date("day").alias("date"), F.date_from_unix_date("known").alias("known_date"), "lags")


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel as Parquet partitioned by series, dates ascending within
    each file.  Rows of one series go to one task (a series holds at most one
    row per trading day), so each series directory gets one file.  ``path`` must be new.

    Each task moves its own files into place, not the driver those of all series.
    """
    (panel.repartition("series").sortWithinPartitions("series", "date")
     .write.option("mapreduce.fileoutputcommitter.algorithm.version", 2).partitionBy("series").parquet(path))


def read_panel(spark, path: str) -> DataFrame:
    """Read a panel written by :func:`write_panel`.  A folder cannot carry an
    empty name and gives NULL for it, which no symbol is."""
    return (spark.read.schema("date date, venue string, price double, y double, series string")
            .parquet(path).select(F.coalesce("series", F.lit("")).alias("series"), "date", "venue", "price", "y"))


def _distinct_values_ge2(c: str) -> F.Column:
    """True when a group's values of ``c`` hold at least two different values,
    NULL and NaN counting as values.  Spark orders NaN above every number and
    treats NaN = NaN, so min and max tell numbers (and NaN) apart."""
    col = F.col(c)
    has_null = F.max(col.isNull().cast("int")) == 1
    has_value = F.count(col) > 0
    return (has_null & has_value) | (F.min(col) != F.max(col))


def quote_quality_report(quotes: DataFrame) -> DataFrame:
    """Per venue: rows, distinct series, missing and non-positive closes,
    repeated deliveries (identical apart from quote_id) and revised keys."""
    close = F.col("close")
    missing = close.isNull() | F.isnan(close) | (F.abs(close) == float("inf"))
    base = quotes.select(
        "venue", "symbol", clean_symbol("symbol").alias("series"), "trade_date",
        "open", "close", "adj_close", "volume", "currency", "loaded_at", "flags",
        missing.cast("int").alias("is_missing"),
        (~missing & (close <= 0)).cast("int").alias("is_nonpositive"))

    # As text, a time stamp would lose its microseconds and zero keep its sign.
    content = ["symbol", "venue", "trade_date", *[(F.col(c) + 0.0).alias(c) for c in ("open", "close", "adj_close")],
               "volume", "currency", F.unix_micros("loaded_at").alias("loaded_at"), "flags"]
    # The digest stands for the content, whose flags can be long.
    copies = (base.groupBy("venue", F.md5(F.to_json(F.struct(*content))).alias("digest")).agg(F.count(F.lit(1)).alias("c"))
              .groupBy("venue").agg(F.sum(F.col("c") - 1).alias("repeated_rows")))
    revised = (base.groupBy("venue", "series", "trade_date")
               .agg(_distinct_values_ge2("close").alias("revised"))
               .groupBy("venue").agg(F.sum(F.col("revised").cast("int")).alias("revised_keys")))
    per_venue = base.groupBy("venue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("series").alias("series"),
        F.sum("is_missing").alias("missing_close"),
        F.sum("is_nonpositive").alias("nonpositive_close"))
    return (per_venue.join(copies, "venue").join(revised, "venue")
            .select("venue", "rows", "series", F.col("missing_close").cast("bigint"),
                    F.col("nonpositive_close").cast("bigint"),
                    F.col("repeated_rows").cast("bigint"),
                    F.col("revised_keys").cast("bigint")))


def revised_quotes(quotes: DataFrame) -> DataFrame:
    """Every (series, date) whose deliveries carry two or more different close
    values, with the first and the final delivery."""
    rows = quotes.select(clean_symbol("symbol").alias("series"), "trade_date", "close",
                         F.struct("loaded_at", "quote_id", "close").alias("d"))
    agg = rows.groupBy("series", "trade_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("d").alias("first"), F.max("d").alias("final"),
        _distinct_values_ge2("close").alias("revised"))
    return agg.where("revised").select(
        "series", F.col("trade_date").alias("date"), "deliveries",
        F.col("first.close").alias("first_close"), F.col("final.close").alias("final_close"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("final.loaded_at").alias("final_loaded_at"))


def select_closes(panel: DataFrame, tickers: DataFrame | list[str],
                  start: str = "2007-01-01", end: str = "2017-12-31") -> DataFrame:
    """Closes of the chosen tickers with ``start <= date < end``.

    ``tickers`` is a list of names or a one-column DataFrame of names; they
    are matched trimmed and case-insensitively.  NULL prices are kept.
    """
    rows = panel.where((F.col("date") >= F.lit(start).cast("date"))
                       & (F.col("date") < F.lit(end).cast("date")))
    if isinstance(tickers, DataFrame):
        wanted = tickers.select(clean_symbol(tickers.columns[0]).alias("series")).distinct()
        rows = rows.join(wanted, "series", "left_semi")
    else:
        names = sorted({t.strip().upper() for t in tickers})
        rows = rows.where(F.col("series").isin(names))
    return rows.select("series", "date", "price")


def date_positions(dates: DataFrame, col: str = "date") -> DataFrame:
    """Distinct dates with their 1-based position and the total count.

    The global ordering runs on the calendar only (one row per distinct date),
    never on the fact table.
    """
    cal = dates.select(col).distinct()
    w = Window.orderBy(col)
    return (cal.withColumn("pos", F.row_number().over(w).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()).cast("int")))


def series_gaps(panel: DataFrame) -> DataFrame:
    """Per series: rows, span, NULL prices, and trading days inside the span on
    which it has no row (the calendar being every date of the panel)."""
    cal = date_positions(panel).select("date", "pos")
    spans = panel.groupBy("series").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(F.col("y").isNull().cast("int")).cast("bigint").alias("null_prices"))
    first = cal.select(F.col("date").alias("first_date"), F.col("pos").alias("p0"))
    last = cal.select(F.col("date").alias("last_date"), F.col("pos").alias("p1"))
    return (spans.join(first, "first_date").join(last, "last_date")
            .select("series", "rows", "first_date", "last_date", "null_prices",
                    (F.col("p1") - F.col("p0") + 1 - F.col("rows")).cast("bigint").alias("missing_days")))


def price_history(panel: DataFrame) -> DataFrame:
    """Every panel row with year, month and English month label."""
    return panel.select("series", "date", F.year("date").alias("year"),
                        F.month("date").alias("month"), month_label("date").alias("month_label"),
                        "price", "y")


def first_requests(catalog: DataFrame) -> DataFrame:
    """Per cleaned ticker, the catalog row with the smallest entry_id."""
    return (catalog.select(clean_symbol("requested").alias("series"),
                           F.struct("entry_id", "cohort", "market_cap").alias("e"))
            .groupBy("series").agg(F.min("e").alias("e"))
            .select("series", F.col("e.entry_id").alias("entry_id"),
                    F.col("e.cohort").alias("cohort"), F.col("e.market_cap").alias("market_cap")))


def tag_cohorts(panel: DataFrame, catalog: DataFrame, large: float = 120_000_000.0,
                small: float = 50_000_000.0) -> DataFrame:
    """Each requested panel series with its request list and market-cap class:
    large above ``large``, small below ``small``, mid otherwise."""
    series = panel.select("series").distinct()
    cap = F.col("market_cap")
    cls = (F.when(cap.isNull(), F.lit(None))
           .when(cap > large, "large").when(cap < small, "small").otherwise("mid"))
    return (series.join(first_requests(catalog), "series")
            .select("series", F.col("cohort").alias("list_cohort"), "market_cap",
                    cls.alias("cap_class")))


def series_manifest(panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ordered series list per cohort: requested series that loaded (at least
    one non-NULL y), at their first request in the cohort; ``pos`` is the
    0-based rank of that request and becomes the model column and head."""
    loaded = panel.where(F.col("y").isNotNull()).select("series").distinct()
    requests = (catalog.select("cohort", clean_symbol("requested").alias("series"), "entry_id")
                .groupBy("cohort", "series").agg(F.min("entry_id").alias("entry_id"))
                .join(loaded, "series", "left_semi"))
    # The catalog is a request list (thousands of rows); ranking it per cohort is cheap.
    w = Window.partitionBy("cohort").orderBy("entry_id")
    return requests.select("cohort", "series",
                           (F.row_number().over(w) - 1).cast("int").alias("pos"), "entry_id")


def cohort_comovement(panel: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest series: correlation of its daily change with its peers'.

    ``change`` is the y of a row minus that of the series' previous row; the peers
    of a series on a date are the cohort's other series with a change.  ``days``
    counts the dates with both; ``corr`` is NULL below two days or when either
    side never varies.
    """
    previous = F.lag("y").over(Window.partitionBy("series").orderBy("date"))
    changes = panel.select("series", "date", (F.col("y") - previous).alias("change")).where("change is not null")
    # Decimal sums are exact, so taking a series' own change out leaves just its peers'.
    exact = F.col("change").cast("decimal(28,18)")
    day = Window.partitionBy("cohort", "date")
    others = F.count("change").over(day) - 1
    total = (F.sum(exact).over(day) - exact).cast("double")
    peers = (changes.join(manifest.select("cohort", "series"), "series")
             .select("cohort", "series", "change", F.when(others > 0, total / others).alias("peers"))
             .where("peers is not null"))
    varies = (F.min("change") < F.max("change")) & (F.min("peers") < F.max("peers"))
    # corr() fails in ANSI mode where one side never varies.
    corr = F.try_divide(F.covar_pop("change", "peers"), F.stddev_pop("change") * F.stddev_pop("peers"))
    found = peers.groupBy("cohort", "series").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varies & corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))
    return (manifest.select("cohort", "series").join(found, ["cohort", "series"], "left")
            .select("cohort", "series", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "corr"))
