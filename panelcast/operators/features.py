"""Model inputs built from the panel: lag tables, sequence samples and the
aligned multi-series panel.

A "day" is a row of a series, not a calendar day: lags and windows count
rows in date order, so a gap in the calendar is bridged and a NULL value is a
row that spoils every sample it appears in.

Scale notes.  Every window here is partitioned by series (or cohort) and
ordered by date on a table where (series, date) is unique, so one window
partition holds at most one row per trading day: its size is bounded by the
calendar, never by the volume of data.  All lags of one table are computed
by a single window operator (one shuffle, one sort).  Alignment groups by
(cohort, date), so a group holds at most one value per series of the cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .splits import encode_tasks


def lag_columns(n: int) -> list[str]:
    return [f"lag_{k}" for k in range(1, n + 1)]


def lag_table(panel: DataFrame, lags: int = 60, group: str = "series", order: str = "date") -> DataFrame:
    """``(series, date, y, lag_1..lag_L)``: ``lag_k`` is the y of the k-th
    previous row of the series (newest first).  Rows with a NULL y or any NULL
    lag drop, so a NULL price removes its own row and the next L rows.  Rows
    that belong together by another column, or in another order, keep it too."""
    w = Window.partitionBy(group).orderBy(order)
    cols = [F.lag("y", k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)]
    out = panel.select(*dict.fromkeys([group, order, "series", "date", "y"]), *cols)
    return out.dropna(subset=["y", *lag_columns(lags)])


def series_history(panel: DataFrame, lags: int = 60) -> DataFrame:
    """One row per series: its ``dates`` and values ``ys`` in date order, and ``rows``, the
    places (from 0) of its rows in the lag table.

    It holds each value once, where a lag table repeats it in ``lags`` further rows.
    """
    days = Window.partitionBy("series").orderBy("date")
    # The values so far less those before the lags.  A count over a frame of the lags would go through all of them for each row.
    counted = panel.select("series", "date", "y", F.count("y").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("seen"))
    before = F.coalesce(F.lag("seen", lags + 1).over(days), F.lit(0))
    marked = counted.select("series", F.struct("date", "y", (F.col("seen") - before > lags).alias("whole")).alias("row"))
    found = marked.groupBy("series").agg(F.array_sort(F.collect_list("row")).alias("found"))
    places = F.transform("found", lambda row, place: F.when(row["whole"], place))
    return found.select("series", F.col("found.date").alias("dates"), F.col("found.y").alias("ys"), F.array_compact(places).alias("rows"))


def lag_rows(history: DataFrame, lags: int = 60, earlier: int = 0, changes: bool = False) -> DataFrame:
    """The lag table of a ``series_history``.  Further columns of a series stay with each of its rows,
    so what belongs to a series is best joined before.

    With ``earlier``, a column of that name holds the dates of up to so many rows of the lag table
    before each row, newest first; NULL where there are fewer.

    With ``changes``, a column ``x`` holds the changes ``lag_k - lag_(k+1)``, newest first.  Each change of
    a series is taken once and cut out for every row that needs it.
    """
    others = [c for c in history.columns if c not in ("series", "dates", "ys", "rows")]
    newest = F.reverse("ys")
    steps = F.zip_with(newest, F.slice(newest, 2, F.size("ys")), lambda later, sooner: later - sooner)
    placed = (history.select("*", *[steps.alias("steps")] * changes)
              .select("series", *others, "dates", "ys", *["steps"] * changes, *["rows"] * bool(earlier),
                      F.posexplode("rows").alias("place", "row")))
    before = F.array(*[F.get("dates", F.get("rows", F.col("place") - k)) for k in range(1, earlier + 1)])
    return placed.select("series", F.get("dates", "row").alias("date"), F.get("ys", "row").alias("y"), *others,
                         *[before.alias("earlier")] * bool(earlier),
                         *[F.slice("steps", F.size("ys") - F.col("row") + 1, lags - 1).alias("x")] * changes,
                         *[F.get("ys", F.col("row") - k).alias(f"lag_{k}") for k in range(1, lags + 1)])


def rows_after(history: DataFrame, date: Column, lags: int = 60) -> DataFrame:
    """A ``series_history`` cut to its lag-table rows after ``date`` and the values that they need.  Series without such rows drop."""
    others = [c for c in history.columns if c not in ("dates", "ys", "rows")]
    later = history.withColumn("rows", F.filter("rows", lambda row: F.get("dates", row) > date)).where(F.size("rows") > 0)
    first = F.get("rows", F.lit(0)) - lags
    # Repeated beside the rows, the first place is worked out once for a series; Spark may copy what stands inside the function.
    places = F.zip_with("rows", F.array_repeat(first, F.size("rows")), lambda row, start: row - start)
    return later.select(*others, *[F.slice(c, first + 1, F.size(c)).alias(c) for c in ("dates", "ys")], places.alias("rows"))


def training_matrix(panel: DataFrame, lagged: DataFrame, lags: int = 60, days: int = 28) -> DataFrame:
    """The lag table in date, then series order, with ``row_no``, ``task_id`` and
    the lags as one array, also as 32-bit floats.

    ``lagged`` tells the rows of the lag table.  The panel's values meet in blocks of ``days``
    days, each with the rows before it that its lags need, and get their lags there: the long
    rows never move.  Rows are numbered within their date; the rows of earlier dates are
    added up on the calendar, so no task ranks the whole table.
    """
    per_date = lagged.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    before = per_date.select("date", (F.sum("n").over(Window.orderBy("date")) - F.col("n")).alias("before"))
    own = F.floor(F.unix_date("date") / days)
    # A value is a lag of the next rows of its series, up to the last of them.
    ahead = Window.partitionBy("series").orderBy("date").rowsBetween(0, lags)
    until = F.floor(F.unix_date(F.last("date").over(ahead)) / days)
    blocks = (panel.join(encode_tasks(lagged), "series").select("series", "task_id", "date", "y", until.alias("until"))
              .select("series", "task_id", "date", "y", F.explode(F.sequence(own, "until")).alias("block")).repartitionByRange("block"))
    w = Window.partitionBy("block", "series").orderBy("date")
    features = F.array(*[F.lag("y", k).over(w) for k in range(1, lags + 1)])
    whole = F.count("y").over(w.rowsBetween(-lags, 0)) > lags
    rows = (blocks.select("block", "date", "series", "task_id", "y", whole.alias("whole"), features.alias("features"))
            .where(F.col("whole") & (F.col("block") == own)).join(F.broadcast(before), "date"))
    # Numbering leaves each task's rows in order of block, date and series, and later blocks lie in later tasks.
    place = F.row_number().over(Window.partitionBy("block", "date").orderBy("series"))
    return (rows.withColumn("row_no", F.col("before") + place)
            .select("row_no", "date", "series", "task_id", "y", "features", F.col("features").cast("array<float>").alias("features32")))


def sequence_samples(panel: DataFrame, length: int = 120, train_fraction: float = 0.8) -> DataFrame:
    """Univariate samples: ``x`` holds the y of the ``length`` previous rows,
    oldest first, and ``y`` the row's own value.  Samples with a NULL anywhere
    drop.  ``sample_idx`` ranks the kept samples of a series by date; the first
    ``floor(train_fraction * n)`` are ``train``, the rest ``test``."""
    w = Window.partitionBy("series").orderBy("date")
    hist = F.array(*[F.lag("y", k).over(w) for k in range(length, 0, -1)])
    s = (panel.select("series", "date", "y", hist.alias("x"))
         .where(F.col("y").isNotNull() & F.forall("x", lambda v: v.isNotNull())))
    idx = (F.row_number().over(w) - 1).cast("bigint")
    n = F.count(F.lit(1)).over(Window.partitionBy("series"))
    s = s.withColumn("sample_idx", idx).withColumn("_n", n)
    split = F.when(F.col("sample_idx") < F.floor(F.col("_n") * F.lit(train_fraction)), "train").otherwise("test")
    return s.select("series", "sample_idx", "date", split.alias("split"), "x", "y")


def manifest_sizes(manifest: DataFrame) -> DataFrame:
    """Number of series ``d`` per cohort."""
    return manifest.groupBy("cohort").agg(F.count(F.lit(1)).cast("int").alias("d"))


def _manifest_rows(panel: DataFrame, manifest: DataFrame) -> DataFrame:
    return panel.select("series", "date", "y").join(manifest.select("cohort", "series", "pos"), "series")


def _values(entries: F.Column) -> F.Column:
    """The y of (pos, y) entries in the order of their positions."""
    return F.transform(F.array_sort(entries), lambda e: e["y"])


def align_outer(panel: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per (cohort, date) on which any manifest series has a panel row;
    ``ys[pos]`` is that series' y, NULL when it has no row or a NULL value."""
    grouped = _manifest_rows(panel, manifest).groupBy("cohort", "date").agg(F.collect_list(F.struct("pos", "y")).alias("found"))
    sized = grouped.join(manifest_sizes(manifest), "cohort")
    gaps = F.array_except(F.sequence(F.lit(0), F.col("d") - 1), F.transform("found", lambda e: e["pos"]))
    empty = F.transform(gaps, lambda pos: F.struct(pos.alias("pos"), F.lit(None).cast("double").alias("y")))
    return sized.select("cohort", "date", _values(F.concat("found", empty)).alias("ys"))


def complete_rows(panel: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(series, date, y, cohort, pos)`` on the dates with a value for every series of the cohort."""
    rows = _manifest_rows(panel, manifest).where(F.col("y").isNotNull())
    full = (rows.groupBy("cohort", "date").agg(F.count(F.lit(1)).cast("int").alias("d"))
            .join(manifest_sizes(manifest), ["cohort", "d"]).select("cohort", "date"))
    return rows.join(full, ["cohort", "date"])


def align_complete(panel: DataFrame, manifest: DataFrame) -> DataFrame:
    """Aligned rows of the dates with a value for every series of the cohort.
    Dates are counted first; only complete ones get a vector."""
    return complete_rows(panel, manifest).groupBy("cohort", "date").agg(_values(F.collect_list(F.struct("pos", "y"))).alias("ys"))


def panel_samples(aligned: DataFrame, length: int = 60, train_fraction: float = 0.6,
                  val_fraction: float = 0.8, block: int = 240) -> DataFrame:
    """Multi-series samples per cohort: ``x`` stacks the ``ys`` of the ``length``
    previous complete dates (oldest first), ``y`` is the date's own vector.
    ``sample_idx = i - length``; samples before ``int(train_fraction * n)`` are
    train, before ``int(val_fraction * n)`` val, the rest test.

    A cohort's dates are numbered without their vectors.  The vectors meet in blocks of
    ``block`` dates, each with the ``length`` dates before it, so one cohort fills many tasks.
    """
    calendar = Window.partitionBy("cohort")
    dates = (aligned.select("cohort", "date")
             .withColumn("i", F.row_number().over(calendar.orderBy("date")) - 1)
             .withColumn("n", (F.count(F.lit(1)).over(calendar) - length).cast("double")))
    own = F.floor(F.col("i") / block)
    blocks = F.sequence(own, F.floor((F.col("i") + length) / block))
    placed = aligned.join(dates, ["cohort", "date"]).withColumn("block", F.explode(blocks))
    w = Window.partitionBy("cohort", "block").orderBy("i")
    hist = F.array(*[F.lag("ys", k).over(w) for k in range(length, 0, -1)])
    s = (placed.select("cohort", "date", F.col("ys").alias("y"), hist.alias("x"), "i", "n", "block")
         .where((F.col("i") >= length) & (F.col("block") == own)))
    index = (F.col("i") - length).cast("bigint")
    split = (F.when(index < F.floor(F.col("n") * train_fraction), "train")
             .when(index < F.floor(F.col("n") * val_fraction), "val").otherwise("test"))
    return s.select("cohort", index.alias("sample_idx"), "date", split.alias("split"), "x", "y")


def unpack_vectors(rows: DataFrame, manifest: DataFrame, vectors: list[str]) -> DataFrame:
    """One row per series from rows that hold a vector over a cohort's series: the
    vector columns become columns of single values, beside ``series``.

    The manifest names the series at each position.  Vectors of a row that differ in
    length give NULL where one ends; positions without a series drop.
    """
    others = [c for c in rows.columns if c not in vectors]
    entries = rows.select(*others, F.posexplode(F.arrays_zip(*vectors)).alias("pos", "entry"))
    return (entries.join(manifest.select("cohort", "pos", "series"), ["cohort", "pos"])
            .select(*others, "series", *[f"entry.{v}" for v in vectors]))


def alignment_yield(panel: DataFrame, manifest: DataFrame, length: int = 60) -> DataFrame:
    """Per cohort: series, dates after outer and complete alignment, samples.
    Values are counted per date; no vector is built."""
    dates = _manifest_rows(panel, manifest).groupBy("cohort", "date").agg(F.count("y").alias("found"))
    complete = F.coalesce(F.sum((F.col("found") == F.col("d")).cast("int")), F.lit(0)).cast("bigint")
    return (manifest_sizes(manifest).join(dates, "cohort", "left").groupBy("cohort", "d")
            .agg(F.count("date").alias("outer_dates"), complete.alias("complete_dates"))
            .select("cohort", F.col("d").cast("bigint").alias("series"), "outer_dates", "complete_dates",
                    F.greatest(F.col("complete_dates") - length, F.lit(0)).cast("bigint").alias("samples")))
