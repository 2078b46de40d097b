"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadshape.operators.cleaning import clean_readings
from loadshape.sources import tables


# Clean columns of most reports; reports that need the station or the flag ask for them.
READING_COLUMNS = ["reading", "temperature"]
STATION_COLUMNS = ["reading", "temperature", "station_id"]


def clean_from_folder(spark: SparkSession, folder: str, columns: list[str] | None = None, by_meter: bool = False) -> DataFrame:
    """The clean rows of ``meter_readings`` in ``folder`` with ``columns`` (default reading, temperature)."""
    return clean_readings(tables.meter_readings(spark, folder), columns or READING_COLUMNS, by_meter)


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Shuffle rows so each output partition value gets few, evenly sized files.

    The rebalance hint lets adaptive execution split a large value (a busy
    date) over several tasks and merge small ones, instead of every task
    writing a small file into every partition folder.
    """
    return df.hint("rebalance", *partition_by)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (an existing target is an error) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = rebalanced(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)
