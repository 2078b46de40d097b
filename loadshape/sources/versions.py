"""Tables by date whose partitions are replaced without ever deleting the only copy.

Each replacement writes the new rows of its dates to a folder of its own, and then one small
commit record that names the folder as the current one for these dates. Readers follow the
records. A job that stops before its record leaves the table as it was; running it again
writes another folder.

Tables that streams keep per batch follow the same rule: a batch's part counts once its record exists.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_versions(spark: SparkSession, table: str) -> DataFrame | None:
    """One row per date of the table: ``read_date`` and the folder, ``version``, that holds its rows."""
    commits = try_read(spark, f"{table}/commits")
    if commits is None:
        return None
    return commits.where(F.col("read_date").isNotNull()).groupBy("read_date").agg(F.max_by("version", "number").alias("version"))


def read_dates(spark: SparkSession, table: str, dates: DataFrame | None = None) -> DataFrame | None:
    """The table's current rows, of the given ``read_date`` values only if there are any; None before the first commit.

    Only the folders of these dates are opened, one for each, however many older ones the table has.
    """
    versions = current_versions(spark, table)
    if versions is None:
        return None
    wanted = versions
    if dates is not None:
        wanted = versions.join(dates.select("read_date").distinct(), "read_date", "left_semi")
    folders = date_folders(table, wanted)
    # Without a wanted date any folder will do: it tells the columns, and no row of it is taken.
    opened = folders or date_folders(table, versions.limit(1))
    rows = spark.read.option("basePath", f"{table}/rows").parquet(*opened)
    rows = rows.select(*(c for c in rows.columns if c not in ("version", "read_date")), "read_date")
    return rows if folders else rows.limit(0)


def date_folders(table: str, versions: DataFrame) -> list[str]:
    """The folder of each date in ``versions``."""
    return [f"{table}/rows/version={row.version}/read_date={row.read_date}" for row in versions.collect()]


def replace_dates(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the whole content of the dates that they have; other dates stay."""
    make_current(rows.sparkSession, table, write_version(rows, table))


def write_version(rows: DataFrame, table: str) -> str:
    """Write ``rows`` as a new version of the dates that they have and return its name; readers don't follow it yet."""
    version = f"v{uuid.uuid4().hex}"
    rows.hint("rebalance", "read_date").write.partitionBy("read_date").parquet(f"{table}/rows/version={version}")
    return version


def read_version(spark: SparkSession, table: str, version: str) -> DataFrame | None:
    """All rows of one version; None if it has none."""
    written = try_read(spark, f"{table}/rows/version={version}")
    return None if written is None or "read_date" not in written.columns else written


def make_current(spark: SparkSession, table: str, version: str) -> None:
    """Let readers follow ``version`` for the dates that it has. Doing so again changes nothing."""
    written = read_version(spark, table, version)
    if written is None:
        return
    commits = try_read(spark, f"{table}/commits")
    number = 0 if commits is None else (commits.agg(F.max("number")).first()[0] or 0) + 1
    record = written.select("read_date").distinct().withColumns({"version": F.lit(version), "number": F.lit(number).cast("long")})
    record.coalesce(1).write.mode("append").parquet(f"{table}/commits")


def write_part(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store ``rows`` as the part of one batch; the record that follows them makes the part count."""
    folder = f"{table}/rows/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    record = rows.sparkSession.range(1).select(F.lit(folder).alias("folder"))
    record.write.mode("append").parquet(f"{table}/records/batch_id={batch_id}")


def read_part(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The part of one batch; None unless it was written to its end."""
    record = try_read(spark, f"{table}/records/batch_id={batch_id}")
    first = None if record is None else record.first()
    return None if first is None else spark.read.parquet(first.folder)


def last_part(spark: SparkSession, table: str) -> DataFrame | None:
    """The part of the latest batch; None before the first."""
    records = try_read(spark, f"{table}/records")
    latest = None if records is None else records.agg(F.max("batch_id")).first()[0]
    return None if latest is None else read_part(spark, table, latest)
