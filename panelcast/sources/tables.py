"""Reading the input tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Only the
columns a job selects are read: Spark prunes the scan to them and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("venues", "catalog", "quotes", "price_lines", "forecasts", "train_log",
          "sector_catalog", "sector_quotes")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(table_path(folder, name))
