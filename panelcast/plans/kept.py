"""Kept results: deterministic, expensive tables computed once per input.

A model search or backtest is fully determined by its input tables and its
settings (every random draw is seeded).  Its result is written under the
shared checkpoint folder at a key made of the job name, the settings and the
size and modification time of every input file, in subfolders too, and a version
of the code; a later job that needs the same table reads it instead of recomputing it.  A changed input file gives a
new key, so a stale table is never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root


#: Raise it with every change of the code behind a kept result.
VERSION = 8


def _input_fingerprint(spark: SparkSession, folder: str, tables: list[str]) -> list:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in sorted(tables):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append([name, None])
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append([name, st.getPath().toString(), st.getLen(), st.getModificationTime()])
    return sorted(out, key=str)


def kept_path(spark: SparkSession, job: str, folder: str, tables: list[str], settings: dict) -> str:
    """The folder under the shared checkpoint root that holds ``job``'s result
    for these inputs and settings."""
    key = hashlib.sha1(json.dumps([VERSION, job, folder, _input_fingerprint(spark, folder, tables), settings],
                                  sort_keys=True, default=str).encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark).rstrip('/')}/panelcast/kept/{job}-{key}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def kept_folder(spark: SparkSession, job: str, folder: str, tables: list[str], settings: dict,
                marker: str = "_SUCCESS") -> tuple[str, bool]:
    """A folder for ``job``'s result and whether it is complete.

    Each attempt writes into a fresh folder of its own under the key folder,
    so an interrupted attempt is never overwritten or removed; the first
    attempt whose ``marker`` exists is the result.
    """
    base = kept_path(spark, job, folder, tables, settings)
    if exists(spark, base):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(base)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            attempt = f"{base}/{st.getPath().getName()}"
            if st.isDirectory() and exists(spark, f"{attempt}/{marker}"):
                return attempt, True
    return f"{base}/{uuid.uuid4().hex}", False


def kept(spark: SparkSession, job: str, folder: str, tables: list[str], settings: dict,
         build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
    """The result of ``build()`` for these inputs and settings, computed and
    written on first use and read back afterwards."""
    path, done = kept_folder(spark, job, folder, tables, settings)
    if done:
        return spark.read.parquet(path)
    writer = build().write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
