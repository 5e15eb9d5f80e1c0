"""Date slicing, calendar semi-joins, seen-task filtering, one-series
selection and lag-table files, on small made-up rows."""

from __future__ import annotations

import datetime
import glob
import math
import os
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import parse_number
from panelcast.operators import evaluate as ev
from panelcast.operators import features as ft
from panelcast.operators import panel as pn
from panelcast.operators import splits as sp
from panelcast.plans import forecast_reports as fr
from panelcast.plans import lag_jobs as lj
from panelcast.plans import quote_jobs as qj
from panelcast.plans.kept import kept

D = datetime.date


def _rows(spark):
    # Made-up rows: a repeated date, a NULL value and a series with no training row.
    return spark.createDataFrame(
        [("A", D(2020, 1, 1), 1.0), ("A", D(2020, 1, 2), None), ("A", D(2020, 1, 2), 2.0),
         ("B", D(2020, 1, 3), 3.0), ("C", D(2020, 1, 4), 4.0)],
        "series string, date date, y double")


def test_slice_dates_keeps_both_ends(spark):
    got = sp.slice_dates(_rows(spark), "2020-01-02", "2020-01-03").collect()
    assert sorted((r.series, r.date) for r in got) == [("A", D(2020, 1, 2))] * 2 + [("B", D(2020, 1, 3))]


def test_filter_by_dates_does_not_duplicate_rows(spark):
    dates = spark.createDataFrame([(D(2020, 1, 2),), (D(2020, 1, 2),), (D(2020, 1, 4),)], "date date")
    got = sp.filter_by_dates(_rows(spark), dates)
    assert got.count() == 3 and got.columns == ["series", "date", "y"]


def test_keep_seen_tasks_drops_unseen_series(spark):
    rows = _rows(spark)
    train = rows.where("series in ('A', 'B')")
    got = {r.series for r in sp.keep_seen_tasks(rows, train).collect()}
    assert got == {"A", "B"}


def test_select_series_matches_clean_name_and_fails_on_unknown(spark):
    rows = _rows(spark)
    assert ev.select_series(rows, " b ", ["date", "y"]).collect()[0].y == 3.0
    with pytest.raises(ValueError):
        ev.select_series(rows, "ZZZ")


def test_only_decimal_numbers_are_read(spark):
    texts = {"12": 12.0, " 1.5e2 ": 150.0, "-.5": -0.5, "3.": 3.0, "12d": None, "12f": None, "0x1p3": None, "NaN": None,
             "Infinity": None, "1,5": None, "": None, "1e999": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_number("text").alias("n"))
    assert {r.text: r.n for r in rows.collect()} == texts


def test_blank_symbol_survives_the_panel_table(spark, scratch_dir):
    rows = spark.createDataFrame([("", D(2020, 1, 1), "XQMX", 1.0, 0.0), ("A", D(2020, 1, 1), "XQMX", 1.0, 0.0)],
                                 "series string, date date, venue string, price double, y double")
    pn.write_panel(rows, f"{scratch_dir}/panel")
    assert {r.series for r in pn.read_panel(spark, f"{scratch_dir}/panel").collect()} == {"", "A"}


def test_wide_cohort_aligns(spark):
    """Two thousand made-up series on two dates, one of which lacks a series and one value."""
    panel = spark.range(4000).selectExpr(
        "concat('s', id % 2000) as series", "date_add(date'2020-01-01', cast(id div 2000 as int)) as date",
        "if(id = 3, null, cast(id as double)) as y", "id").where("id <> 5").drop("id")
    manifest = spark.range(2000).selectExpr("'c' as cohort", "concat('s', id) as series", "cast(id as int) as pos")
    outer = {r.date: r.ys for r in ft.align_outer(panel, manifest).collect()}
    first = [None if i in (3, 5) else float(i) for i in range(2000)]
    assert outer == {D(2020, 1, 1): first, D(2020, 1, 2): [2000.0 + i for i in range(2000)]}
    assert [r.date for r in ft.align_complete(panel, manifest).collect()] == [D(2020, 1, 2)]
    assert ft.alignment_yield(panel, manifest, 1).first()[1:] == (2000, 2, 1, 0)


def test_kept_results_follow_settings_and_nested_files(spark, scratch_dir):
    def write(n: int) -> None:
        spark.range(n).selectExpr("id", "id % 2 as part").write.mode("overwrite").partitionBy("part").parquet(f"{scratch_dir}/t.parquet")

    def count(**settings) -> int:
        return kept(spark, "count", scratch_dir, ["t"], settings, lambda: spark.read.parquet(f"{scratch_dir}/t.parquet")).count()

    write(4)
    assert count(a=1) == 4
    write(6)
    assert count(a=1) == count(a=2) == 6


def test_strict_validation_names_failed_rules(spark, small_dir):
    rules = {r.rule: r.passed for r in lj.validate_panel(spark, small_dir).collect()}
    failed = [name for name, passed in rules.items() if not passed]
    assert failed
    with pytest.raises(ValueError, match=failed[0]):
        lj.validate_panel(spark, small_dir, strict=True)


def test_lag_files_keep_names_order_and_numbers(spark, scratch_dir):
    # Made-up price files: one with text for a ticker and dates out of order, one too short, one that is no price file.
    prices = [f"{10 + i * 0.1:.1f}" for i in range(63)]
    days = [f"2015-{1 + i // 28:02d}-{1 + i % 28:02d}" for i in range(63)]
    days[61], days[62] = days[62], days[61]
    folder = os.path.join(scratch_dir, "prices")
    os.makedirs(folder)
    for name, count in (("0005_prices.CSV", 63), ("ABC.csv", 60), ("log.txt", 63)):
        with open(os.path.join(folder, name), "w") as file:
            file.write("Date,Close,Volume\n" + "".join(f"{d},{p},7\n" for d, p in zip(days[:count], prices, strict=False)))
    rows = lj.prepare_lag_files(spark, folder).orderBy("row").collect()
    assert [(r["file_name"], r["row"], r["series"], str(r["date"])) for r in rows] == [
        ("0005_prices.CSV", i + 1, "0005", days[60 + i]) for i in range(3)]
    logs = [math.log(float(p)) for p in prices]
    for i, r in enumerate(rows):
        assert r["y"] == pytest.approx(logs[60 + i], abs=1e-14)
        assert r["lags"] == pytest.approx(logs[i:60 + i][::-1], abs=1e-14)


def test_two_series_of_a_cohort_move_alike(spark):
    rows = [("A", d, y) for d, y in enumerate([1.0, 2.0, 2.5, None, 3.0, 3.5, 3.0])]
    rows += [("B", d, y) for d, y in enumerate([1.0, 1.5, 1.0, 1.0, 3.0, 3.25, 3.5])] + [("C", d, 1.0) for d in range(7)]
    panel = spark.createDataFrame(rows, "series string, date int, y double")
    manifest = spark.createDataFrame([("pair", "A"), ("pair", "B"), ("flat", "A"), ("flat", "C"), ("alone", "B")],
                                     "cohort string, series string")
    got = {(r["cohort"], r["series"]): (r["days"], r["corr"]) for r in pn.cohort_comovement(panel, manifest).collect()}
    want = statistics.correlation([1.0, 0.5, 0.5, -0.5], [0.5, -0.5, 0.25, 0.25])
    assert got["pair", "A"] == got["pair", "B"] == (4, pytest.approx(want))
    assert got["flat", "A"] == got["flat", "C"] == (4, None)
    assert got["alone", "B"] == (0, None)


def test_unpack_vectors_undoes_alignment(spark):
    # Made-up panel of two cohorts; one series belongs to both.
    panel = spark.createDataFrame([(s, D(2020, 1, d), float(ord(s) * d)) for s in "ABC" for d in range(1, 6)],
                                  "series string, date date, y double")
    manifest = spark.createDataFrame([("x", 0, "B"), ("x", 1, "A"), ("y", 0, "C"), ("y", 1, "B"), ("y", 2, "A")],
                                     "cohort string, pos int, series string")
    aligned = ft.align_complete(panel, manifest).withColumn("twice", F.transform("ys", lambda v: v * 2))
    got = ft.unpack_vectors(aligned, manifest, ["ys", "twice"])
    assert got.columns == ["cohort", "date", "series", "ys", "twice"]
    expected = panel.join(manifest, "series").select("cohort", "date", "series", "y", F.col("y") * 2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_samples_do_not_depend_on_blocks(spark):
    rows = [(c, D(2020, 1, 1) + datetime.timedelta(days=d), [float(d), float(-d)]) for c, n in (("x", 41), ("y", 3), ("z", 9)) for d in range(n)]
    aligned = spark.createDataFrame(rows, "cohort string, date date, ys array<double>")
    whole = sorted(map(tuple, ft.panel_samples(aligned, length=4, block=1000).collect()))
    assert len(whole) == 37 + 5
    for block in (1, 3, 4, 10):
        assert sorted(map(tuple, ft.panel_samples(aligned, length=4, block=block).collect())) == whole


def test_deliveries_microseconds_apart_are_not_repeated(spark, scratch_dir):
    # Made-up quotes: two differ by 100 microseconds, two by the sign of zero, two not at all.
    at = datetime.datetime(2020, 1, 2, 20, 0, 0, 100)
    base = ("ABCDE", "XAAA", D(2020, 1, 2), 1.0, 2.0, None, 5, "USD", at, None)
    rows = [(1, *base), (2, *base), (3, *base[:8], at.replace(microsecond=200), None), (4, *base[:4], 0.0, *base[5:]), (5, *base[:4], -0.0, *base[5:])]
    quotes = spark.createDataFrame(rows, "quote_id long, symbol string, venue string, trade_date date, open double, close double, "
                                         "adj_close double, volume long, currency string, loaded_at timestamp, flags string")
    assert pn.quote_quality_report(quotes).first().repeated_rows == 2


def test_price_file_without_a_name_keeps_an_empty_series(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "_prices.csv", 1, "2020-01-02", "3.5", None), (2, "AB_prices.csv", 1, "2020-01-02", "4", None)],
                                  "line_id long, file_name string, line_no int, c0 string, c1 string, c2 string")
    lines.write.parquet(f"{scratch_dir}/price_lines.parquet")
    assert {r.series for r in qj.ingest_price_files(spark, scratch_dir).collect()} == {"", "AB"}


def test_series_results_tell_unknown_from_not_forecast(spark, scratch_dir):
    # Made-up forecasts: series B is forecast by one model only.
    at = datetime.datetime(2020, 1, 2)
    rows = [(1, "one", "A", D(2020, 3, 2), 1.0, 1.5, at), (2, "one", "B", D(2020, 3, 2), 1.0, 1.5, at), (3, "two", "A", D(2020, 3, 3), 1.0, 2.0, at),
            (4, "two", "C", D(2020, 3, 3), 1.0, None, at)]
    spark.createDataFrame(rows, "forecast_id long, model_id string, symbol string, target_date date, actual double, predicted double, "
                                "created_at timestamp").write.parquet(f"{scratch_dir}/forecasts.parquet")
    assert fr.series_results(spark, scratch_dir, "two", "B").count() == 0
    assert fr.series_results(spark, scratch_dir, "two", " a ").count() == 1
    with pytest.raises(ValueError, match="'three'"):
        fr.series_results(spark, scratch_dir, "three", "A")
    with pytest.raises(ValueError, match="'C'"):
        fr.series_results(spark, scratch_dir, "two", "C")


def gappy_panel(spark):
    """Made-up closes of four series; some days lack a row, some rows a value."""
    rows = [(s, D(2020, 1, 1) + datetime.timedelta(d), None if (d + k) % 13 == 0 else float(d * k + d % 3))
            for k, s in enumerate("cabd", 1) for d in range(40 - 9 * k) if (d * k) % 5 != 3]
    return spark.createDataFrame(rows, "series string, date date, y double").repartition(3)


def test_lag_rows_equal_lag_table(spark):
    """A history holds each value once, and its rows take their dates' labels without a shuffle."""
    panel = gappy_panel(spark)
    history = ft.series_history(panel, 3).localCheckpoint()
    assert history.select(F.sum(F.size("ys"))).first()[0] == panel.count()
    found, plain = ft.lag_rows(history, 3), ft.lag_table(panel, 3)
    assert found.columns == plain.columns and sorted(found.collect()) == sorted(plain.collect())
    dates = plain.select("date").distinct().localCheckpoint()
    split = sp.holdout_by_date(found, dates=dates)
    assert sorted(split.collect()) == sorted(sp.holdout_by_date(plain).select(split.columns).collect())
    assert "SortMergeJoin" not in split._jdf.queryExecution().executedPlan().toString()


def test_whole_rows_are_found_from_running_counts(spark):
    """No window goes through all lags of each row again."""
    plan = ft.series_history(gappy_panel(spark), 3)._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding$(), currentrow$()" in plan and "RowFrame, -3, currentrow$()" not in plan


def test_history_after_a_date_gives_the_same_later_rows(spark):
    """It holds only the values that these rows need; a series without later rows drops."""
    history = ft.series_history(gappy_panel(spark), 3).localCheckpoint()
    whole = ft.lag_rows(history, 3, changes=True)
    for date in sorted(r.date for r in whole.select("date").distinct().collect()):
        cut = ft.rows_after(history, F.lit(date), 3)
        plain = whole.where(F.col("date") > F.lit(date))
        assert sorted(ft.lag_rows(cut, 3, changes=True).collect()) == sorted(plain.collect())
        assert cut.count() == plain.select("series").distinct().count()
        assert cut.where("rows[0] != 3 or size(ys) != size(dates)").isEmpty()
    assert ft.rows_after(history, F.lit(None).cast("date"), 3).isEmpty()


@pytest.mark.parametrize("days", [1, 4, 100])
def test_training_matrix_in_blocks(spark, days):
    """Rows come in order with their own lags, wherever blocks of days begin; long rows are never shuffled."""
    panel = gappy_panel(spark)
    lagged = ft.lag_table(panel, 3)
    matrix = ft.training_matrix(panel, lagged, 3, days)
    plain = sorted((r.date, r.series, r.y, [r.lag_1, r.lag_2, r.lag_3]) for r in lagged.collect())
    found = matrix.collect()
    assert [r.row_no for r in found] == list(range(1, len(plain) + 1))
    assert [(r.date, r.series, r.y, r.features) for r in found] == plain


def test_tasks_order_few_rows_into_histories(spark, small_dir, monkeypatch):
    """More tasks than the session's 8 partitions, where a task's rows would not fit."""
    monkeypatch.setattr(lj, "TASK_ROWS", 700)
    history = lj.kept_history(spark, small_dir, 7)
    assert max(int(file.split("/part-")[1][:5]) for file in history.inputFiles()) >= 8
    assert history.select(F.sum(F.size("ys"))).first()[0] == qj.kept_panel(spark, small_dir).count()


def test_validation_rows_meet_their_folds_without_a_shuffle(spark, small_dir):
    """The same rows as placing every row in its folds gives."""
    found = lj.validation_rows(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(series" not in plan
    placed = lj.assign_folds(spark, small_dir).where("role = 'val'").select("series", "date", "fold")
    assert sorted(found.select("series", "date", "fold").collect()) == sorted(placed.collect()) != []


def test_series_that_pauses_before_a_fold_is_not_validated_in_it(spark, monkeypatch):
    """Made-up dates: one series has no row among a fold's training dates, another only the first of them."""
    days = [D(2020, 1, 1) + datetime.timedelta(d) for d in range(90)]
    rows = [("all", d, 1.0) for d in days] + [("late", d, 1.0) for d in days[60:]] + [("first", d, 1.0) for d in [days[0], *days[60:65]]]
    history = ft.series_history(spark.createDataFrame(rows, "series string, date date, y double"), 0).localCheckpoint()
    monkeypatch.setattr(lj, "kept_history", lambda *_: history)
    monkeypatch.setattr(lj, "LAGS", 0)
    monkeypatch.setattr(lj, "train_dates", lambda *_: spark.createDataFrame([(d,) for d in days], "date date"))
    found = {(r.series, r.fold): r["count"] for r in lj.validation_rows(spark, "").groupBy("series", "fold").count().collect()}
    assert found == {("all", 1): 5, ("all", 2): 5, ("late", 2): 5, ("first", 1): 5}
