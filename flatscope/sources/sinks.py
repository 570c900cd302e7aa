"""Sinks: tables that dashboards and later jobs read.

A published table is a folder of versions. A new version is written beside the
old ones, counted, and only then entered in the table's list of publications. That
one small append switches all later readers. Until then they get the version
before, so a failed run leaves the old table, and a reader that has started keeps
its files. Nothing removes old versions; folders that are not the latest may be
deleted once no reader needs them.

``<path>/versions/<name>``
    The rows of one version.
``<path>/publications``
    One row per published version: its name, number of rows and time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatscope.session import fresh_dir


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that later steps don't repeat its work."""
    path = fresh_dir(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ordered_report(df: DataFrame, path: str, order_cols: list) -> None:
    """Write a small, ordered report as one file that keeps its row order.

    Reports hold at most a few hundred aggregated rows, so a single output
    partition is cheap, and it lets a reader see the rows in report order.
    """
    df.coalesce(1).sortWithinPartitions(*order_cols).write.mode("overwrite").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table with at least one file lies at ``path``."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def publish(spark: SparkSession, df: DataFrame, path: str, order: list | None = None) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``path``, and return it read back.

    Rows are counted while they are written and again when read back; a
    difference fails the job before anyone reads the version. With ``order``, the
    table is a small report, in one file that keeps its row order.
    """
    name = uuid.uuid4().hex
    version, seen = f"{path.rstrip('/')}/versions/{name}", Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if order:
        write_ordered_report(counted, version, order)
    else:
        write_table(counted, version)
    rows = spark.read.parquet(version).count()
    if rows != seen.get["rows"]:
        raise RuntimeError(f"{version}: wrote {seen.get['rows']} rows, but {rows} can be read back")
    entry = spark.range(1).select(F.lit(name).alias("version"), F.lit(rows).cast("bigint").alias("row_count"),
                                  F.current_timestamp().alias("published_at"))
    entry.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/publications")
    return spark.read.parquet(version)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``. It stays readable when a later version is published."""
    latest = (spark.read.parquet(f"{path.rstrip('/')}/publications")
              .agg(F.max(F.struct("published_at", "version"))["version"]).first()[0])
    return spark.read.parquet(f"{path.rstrip('/')}/versions/{latest}")


def publish_reports(spark: SparkSession, output_dir: str, named: dict) -> DataFrame:
    """Publish each named report at ``output_dir/<name>`` and return the written row counts.

    ``named`` maps a report name to ``(DataFrame, order columns)``.
    """
    counts = None
    for name, (df, order) in named.items():
        rows = publish(spark, df, f"{output_dir.rstrip('/')}/{name}", order)
        one = rows.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
