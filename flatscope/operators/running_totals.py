"""Running totals within groups of any size.

Rows are dealt out by ranges of (group, order), so a large group lies in many
parts and a part never has more than its share of the rows. The total of each
part, summed over the parts before it, is the offset of its rows. Only one row
per group and part is ever sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatscope.session import fresh_dir


def with_total_before(spark: SparkSession, df: DataFrame, group: list[str], order: list[str],
                      value: str, name: str = "total_before") -> DataFrame:
    """Add the sum of ``value`` over the rows that come before each row in its group.

    ``order`` must tell the rows of a group apart for a repeatable answer. Use
    whole numbers as values; their sums don't depend on how rows are dealt out.
    Null groups are groups of their own.
    """
    path = fresh_dir(spark, "ordered")
    (df.repartitionByRange(*[F.col(c) for c in (*group, *order)])
     .withColumn("_part", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    keys = [F.col(c) for c in group]
    before = lambda window: F.coalesce(
        F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = (rows.groupBy(*group, "_part").agg(F.sum(value).alias("_value"))
               .withColumn("_offset", before(Window.partitionBy(*keys).orderBy("_part")))
               .select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_part").alias("_own"), "_offset"))
    same = F.col("_part") == F.col("_own")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (rows.join(offsets, same).withColumn("_value", F.col(value))
            .withColumn(name, F.col("_offset") + before(inside))
            .drop("_part", "_own", "_offset", "_value", *[f"_{c}" for c in group]))
