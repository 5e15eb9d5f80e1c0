"""Keeping "latest delivery wins" tables current from a stream.

The vendor feed, the forecast store and the training log all deliver rows
that may be repeated or revised later: for each key, the row with the largest
ordering struct (delivery time, then id) wins, whenever it arrives.  A
Structured Streaming query reads the new files of a source folder, and every
micro-batch is merged into a Parquet table by key:

1. the batch is reduced to one row per key (``max`` of the ordering struct,
   combined map-side before the shuffle);
2. the table partitions the batch touches are read (partition pruning on a
   short list of partition values) and merged with it the same way;
3. the merged partitions are staged under the shared checkpoint folder and
   then replace exactly those partitions (dynamic partition overwrite).

Only touched partitions are rewritten, so the cost of a batch follows the
partitions it touches, not the size of the table.  The partition column must
be a function of the key (the month of a date, a bucket of run ids), so that a key always
lives in one partition.

Exactly once.  The stream's checkpoint records which source files each batch
read, so after a stop the query resumes with the files not yet processed.
A staged result stays until its batch is committed.  A batch that is run again
after a stop finishes from its complete staged result, even if the stop came
while partitions were being replaced: nothing is lost and nothing counts twice.  Tables derived
from the merged rows (per-partition aggregates) are recomputed from the
merged partitions, never adjusted by deltas, for the same reason.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.kept import exists
from ..session import checkpoint_root


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a streaming job reading ``source``: its checkpoint,
    tables and staging area.  It depends only on the job and the source path,
    so a restarted job finds its checkpoint again."""
    key = hashlib.sha1(f"{job}|{source}".encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark).rstrip('/')}/panelcast/streams/{job}-{key}"


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run wrote itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def replace_partitions(df: DataFrame, path: str, part: str) -> None:
    """Overwrite only the partitions of ``part`` present in ``df``, each with few
    files: rows are dealt by partition, and large ones are split."""
    (df.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def merge_latest(batch: DataFrame, table: str, staging: str, key: list[str], part: str,
                 derive: Callable[[DataFrame], list[tuple[str, DataFrame]]] | None = None) -> None:
    """Merge ``batch`` rows ``(*key, part, w)`` into ``table``: per key the row
    with the largest ``w`` wins.  ``derive`` maps the merged rows of the
    touched partitions to further ``(path, table)`` pairs, each partitioned by
    ``part`` and replaced the same way."""
    spark = batch.sparkSession
    if not exists(spark, f"{staging}/_SUCCESS"):
        reduced = batch.groupBy(*key, part).agg(F.max("w").alias("w"))
        # The distinct partition values of one batch: a few months or buckets.
        touched = [r[0] for r in reduced.select(part).distinct().collect()]
        merged = reduced
        # Dynamic partition overwrite writes no _SUCCESS marker; the folder
        # appears when the first batch commits.
        if exists(spark, table):
            current = (spark.read.schema(reduced.schema).parquet(table)
                       .where(F.col(part).isin(touched)).select(*key, part, "w"))
            merged = current.unionByName(reduced).groupBy(*key, part).agg(F.max("w").alias("w"))
        # Stage before replacing: the merged rows were read from the partitions
        # that are about to be overwritten.
        merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    replace_partitions(staged, table, part)
    for path, derived in (derive(staged) if derive else []):
        replace_partitions(derived, path, part)


def run_available(spark: SparkSession, source: str, schema: str, folder: str,
                  handle: Callable[[DataFrame, str], None], files_per_batch: int | None = None) -> None:
    """Process every file of ``source`` not yet processed, in micro-batches of
    at most ``files_per_batch`` files, then stop.  Calling it again later
    resumes from the checkpoint in ``folder``.

    ``source`` is a folder of files or one file, which is then the only one of
    its folder that is read.  Files count whatever their age: a late delivery may
    carry an old time stamp.  ``handle`` gets each batch and its staging folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    own: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        staging = f"{folder}/staging/{batch_id}"
        fresh = not exists(spark, staging)
        handle(batch, staging)
        # The stream began this batch after it had committed the earlier ones.
        while own:
            _delete_own(spark, own.pop())
        if fresh:
            own.append(staging)

    query = (reader.parquet(source).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    while own:
        _delete_own(spark, own.pop())
