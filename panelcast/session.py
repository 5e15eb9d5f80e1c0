"""Spark session settings and the shared checkpoint folder.

Jobs in this package cut long lineages with ``DataFrame.checkpoint()`` and keep
streaming state and intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage (HDFS, S3, a
network file system) so that any executor, including a replacement for a lost
one, can read what another wrote.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the library relies on.  ANSI mode stays on; the code uses try_* casts
# where dirty input is expected.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # One task per core already: keep numeric libraries inside tasks single-threaded.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "panelcast",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (a cluster passes ``master=None``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the SparkContext) and registers it for ``DataFrame.checkpoint()``.
    When neither is set, a local-mode session (one machine, where a local
    folder is shared by every task) gets a fresh folder of its own; any other
    session raises, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root is None and current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example hdfs:///tmp/checkpoints) before running this job")
        root = tempfile.mkdtemp(prefix="panelcast-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if current is None:
        sc.setCheckpointDir(root)
    return root if root is not None else current


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/panelcast/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Zips the package where the driver runs and hands it to
    ``SparkContext.addPyFile``, as ``--py-files`` would: Spark sends it to every
    executor, also to later ones.
    """
    sc = spark.sparkContext
    if getattr(sc, "_panelcast_shipped", False):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="panelcast-package-")) / "panelcast.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for file in sorted(package.rglob("*.py")):
            zf.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(archive))
    sc._panelcast_shipped = True


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate data that the same job has written and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go as soon as it ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
