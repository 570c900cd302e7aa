"""What the operators share: reading corpus tables and storing intermediate ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.session import fresh_dir
from flatscope.sources.tables import table_path

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(spark: SparkSession, df: DataFrame, purpose: str, **options) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, with Parquet ``options``, and return it as read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_dir(spark, purpose)
    df.write.options(**options).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def discard(spark: SparkSession, table: DataFrame) -> None:
    """Delete the files behind a table that :func:`stored` returned, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table._stored_at)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


# Whole-number vectors stay within this, so that the squared distance of two of them fits a long.
MOST_UNITS = 1 << 27


def in_units(vector: Column, per_one: int) -> Column:
    """Every component as a whole number of units, rounded down; null for vectors with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(vector, lambda x: F.greatest(F.lit(-MOST_UNITS), F.least(
        F.lit(MOST_UNITS), F.floor(x.cast("double") * per_one))).cast("int"))
    return F.when(finite, units)


def points_of(batch: pa.RecordBatch, column: str, length: int) -> np.ndarray:
    """An array column of equally long vectors as one row each."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(np.int64)


def whole_sum(column: str) -> Column:
    """Aggregate: an exact sum of whole numbers; one beyond the largest long stays at that."""
    return F.least(F.sum(F.col(column).cast("decimal(20,0)")), F.lit((1 << 63) - 1)).cast("bigint")
