"""Streaming jobs: rows arrive shuffled, in several files and micro-batches,
with a stop and restart in between; the result must equal the batch job over
all rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.operators import evaluate as ev
from panelcast.operators import panel as pn
from panelcast.operators import tuning as tu
from panelcast.sources.tables import table_path
from panelcast.streaming import jobs as sj
from tests.conftest import data_root


def _split_files(src: str, dest: str, parts: int, seed: int) -> list[str]:
    """Shuffle a table's rows and cut them into ``parts`` files (not yet
    visible to the stream: written with a leading underscore)."""
    t = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(pa.array(order))
    os.makedirs(dest, exist_ok=True)
    cuts = np.linspace(0, t.num_rows, parts + 1).astype(int)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"_part-{i:03d}.parquet")
        pq.write_table(t.slice(cuts[i], cuts[i + 1] - cuts[i]), name)
        names.append(name)
    return names


def _publish(names: list[str]) -> None:
    for n in names:
        os.rename(n, n.replace("_part-", "part-"))


def _same(got: pd.DataFrame, want: pd.DataFrame, key: list[str]) -> None:
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stream_quote_ingest_equals_batch_panel(spark, scratch_dir, folder):
    src = table_path(os.path.join(data_root(), folder), "quotes")
    files = _split_files(src, f"{scratch_dir}/quotes", 6, seed=1)
    _publish(files[:3])
    sj.quote_panel_stream(spark, f"{scratch_dir}/quotes", files_per_batch=1)
    _publish(files[3:])          # the job stopped; new files arrive; it restarts
    out = sj.quote_panel_stream(spark, f"{scratch_dir}/quotes", files_per_batch=2)
    got = sj.read_quote_panel(spark, out).toPandas()
    want = pn.clean_quote_panel(spark.read.parquet(src)).toPandas()
    _same(got, want, ["series", "date"])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stream_forecast_mae_equals_batch(spark, scratch_dir, folder):
    src = table_path(os.path.join(data_root(), folder), "forecasts")
    files = _split_files(src, f"{scratch_dir}/forecasts", 5, seed=2)
    _publish(files[:2])
    sj.forecast_error_stream(spark, f"{scratch_dir}/forecasts", files_per_batch=1)
    _publish(files[2:])
    out = sj.forecast_error_stream(spark, f"{scratch_dir}/forecasts", files_per_batch=1)
    got = sj.read_forecast_mae(spark, out).toPandas()
    want = ev.model_mae(ev.usable_forecasts(spark.read.parquet(src))).toPandas()
    _same(got, want, ["model_id"])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stream_sweep_monitor_equals_learning_curve(spark, scratch_dir, folder):
    src = table_path(os.path.join(data_root(), folder), "train_log")
    files = _split_files(src, f"{scratch_dir}/log", 4, seed=3)
    _publish(files[:1])
    sj.training_curve_stream(spark, f"{scratch_dir}/log", files_per_batch=1)
    _publish(files[1:])
    out = sj.training_curve_stream(spark, f"{scratch_dir}/log", files_per_batch=1)
    got = sj.read_training_curve(spark, out).toPandas()
    want = tu.learning_curve(spark.read.parquet(src)).toPandas()
    _same(got, want, ["run_id", "epoch"])


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    """Running a micro-batch again (as after a failure before its commit)
    leaves the table as it was."""
    src = table_path(os.path.join(data_root(), "odd"), "forecasts")
    rows = spark.read.parquet(src)
    folder = f"{scratch_dir}/replay"
    batch = rows.select("model_id", sj.clean_symbol("symbol").alias("series"),
                        sj.F.col("target_date").alias("date"), sj._month("target_date").alias("month"),
                        sj.F.struct("created_at", "forecast_id", "actual", "predicted").alias("w"))
    for i in range(2):
        sj.merge_latest(batch, f"{folder}/latest", f"{folder}/staging/{i}",
                        ["model_id", "series", "date"], "month")
    n = spark.read.parquet(f"{folder}/latest").count()
    assert n == ev.latest_forecasts(rows).count()


STREAMS = [
    ("quotes", sj.quote_panel_stream, sj.read_quote_panel, lambda rows: pn.clean_quote_panel(rows), ["series", "date"]),
    ("forecasts", sj.forecast_error_stream, sj.read_forecast_mae, lambda rows: ev.model_mae(ev.usable_forecasts(rows)), ["model_id"]),
    ("train_log", sj.training_curve_stream, sj.read_training_curve, lambda rows: tu.learning_curve(rows), ["run_id", "epoch"]),
]


@pytest.mark.parametrize("table,run,read,batch,key", STREAMS, ids=[s[0] for s in STREAMS])
def test_old_time_stamps_count_and_neighbours_do_not(spark, scratch_dir, table, run, read, batch, key):
    src = table_path(os.path.join(data_root(), "odd"), table)
    files = _split_files(src, f"{scratch_dir}/{table}", 2, seed=4)
    _publish(files[:1])
    run(spark, f"{scratch_dir}/{table}")
    late = files[1].replace("_part-", "part-")
    os.rename(files[1], late)
    os.utime(late, (1_000_000_000, 1_000_000_000))
    out = run(spark, f"{scratch_dir}/{table}")
    want = batch(spark.read.parquet(src)).toPandas()
    _same(read(spark, out).toPandas(), want, key)
    # One file beside another whose name begins alike.
    os.makedirs(f"{scratch_dir}/single")
    for name in (f"{table}.parquet", f"{table}_archive.parquet"):
        pq.write_table(pq.read_table(files[0].replace("_part-", "part-") if "_archive" not in name else late), f"{scratch_dir}/single/{name}")
    out = run(spark, f"{scratch_dir}/single/{table}.parquet")
    _same(read(spark, out).toPandas(), batch(spark.read.parquet(f"{scratch_dir}/single/{table}.parquet")).toPandas(), key)


def test_replay_after_a_stop_while_partitions_were_replaced(spark, scratch_dir):
    rows = spark.range(1000).selectExpr("id as key", "cast(id % 5 as int) as part", "struct(id as n) as w")
    table, staging = f"{scratch_dir}/latest", f"{scratch_dir}/staging/1"
    sj.merge_latest(rows.where("key < 900"), table, f"{scratch_dir}/staging/0", ["key"], "part")
    # Stopped before partitions were in place: the staged rows are whole, the table has lost two partitions.
    rows.write.parquet(staging)
    for part in (1, 3):
        os.rename(f"{table}/part={part}", f"{scratch_dir}/lost-{part}")
    sj.merge_latest(rows.where("key >= 900"), table, staging, ["key"], "part")
    assert spark.read.parquet(table).count() == 1000
    assert max(len(os.listdir(f"{table}/part={p}")) for p in range(5)) <= 4
