"""Rows with a key that a stream changes batch by batch, and the newest row of each key.

Every micro-batch writes its changed rows to a folder of its own, which a replay
after a failure overwrites. A reader would need ever more of these folders, so the
newest rows are written as a snapshot from time to time. A read then takes the latest
snapshot and the few batches after it, whatever the age of the stream.

``<path>/changes/<batch id>``
    Rows changed by one micro-batch.
``<path>/snapshots/<batch id>``
    The newest row of every key after that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flatscope.sources.sinks import write_table

BATCHES_PER_SNAPSHOT = 20
_BATCH = "_batch"


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Write the changed rows of a micro-batch, each key once."""
    write_table(changes.withColumn(_BATCH, F.lit(batch_id).cast("bigint")), f"{path}/changes/{batch_id}")


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids whose folders below ``folder`` were written to the end, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName()) for f in found or [])


def newest_rows(spark: SparkSession, path: str, key: str, schema: StructType,
                batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> DataFrame:
    """The newest row of every key; writes a snapshot first if many batches came after the last one."""
    snapshot = finished_batches(spark, f"{path}/snapshots")[-1:]
    later = [b for b in finished_batches(spark, f"{path}/changes") if b > max(snapshot, default=-1)]
    folders = [f"{path}/snapshots/{b}" for b in snapshot] + [f"{path}/changes/{b}" for b in later]
    if not folders:
        return spark.createDataFrame([], schema)
    with_batch = StructType([*schema.fields, StructField(_BATCH, LongType())])
    rows = spark.read.schema(with_batch).parquet(*folders)
    if later and len(folders) > 1:  # a single folder has each key once
        rows = rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*with_batch.names), _BATCH).alias("row")).select("row.*")
    if len(later) >= batches_per_snapshot:
        write_table(rows, f"{path}/snapshots/{later[-1]}")
        rows = spark.read.schema(with_batch).parquet(f"{path}/snapshots/{later[-1]}")
    return rows.drop(_BATCH)
