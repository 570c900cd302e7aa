"""Price drops on open ads, kept current while feed messages arrive.

A drop is a message about an open ad whose price is lower than in the version
just before it. Which version that is can change: a late message may come in
between, and then adds a drop, alters one or takes one back. The state store
therefore keeps all versions of every listing (times, message id, price and whether
the ad is open). Each batch puts the versions of the listings it touches in order
and logs their drops anew, an empty list if none is left. Other listings cost nothing.

The result depends neither on the order of arrival nor on batches, and a stopped
stream goes on from its checkpoint. Messages that come twice count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType, TimestampType

from flatscope.sources.sinks import publish
from flatscope.sources.tables import load_listing_tables
from flatscope.streaming.change_log import newest_rows, write_changes
from flatscope.streaming.feed_streams import lasting_work_dir, message_stream, run_ingest, run_stream

DROPS_OF_LISTING = StructType([StructField("id", LongType()), StructField("drops", ArrayType(StructType([
    StructField("snapshot_id", LongType()), StructField("snapshot_at", TimestampType()),
    StructField("old_price", DoubleType()), StructField("new_price", DoubleType())])))])


def drops(versions: Column, extracted_price: Column) -> Column:
    """The drops among ordered versions; ``extracted_price`` is that of the ad before all messages, if known."""
    prices = F.concat(F.array(extracted_price), F.transform(versions, lambda v: v.last_price))
    compared = F.transform(versions, lambda v, i: F.struct(
        v.snapshot_id.alias("snapshot_id"), v.snapshot_at.alias("snapshot_at"), F.get(prices, i).alias("old_price"),
        F.when(v.is_open, v.last_price).alias("new_price")))
    return F.filter(compared, lambda d: d.new_price < d.old_price)


def run_price_drops(spark: SparkSession, tables_dir: str, work_dir: str, trigger: dict | None = None) -> None:
    """Follow the valid messages in ``work_dir`` and log the price drops of every listing they touch."""
    extracted = load_listing_tables(spark, tables_dir).advertisement.select("id", F.col("last_price").alias("extracted_price"))
    version = F.struct("snapshot_at", "received_at", "snapshot_id", "last_price", F.col("days_exposition").isNull().alias("is_open"))
    versions = message_stream(spark, work_dir).groupBy("id").agg(F.collect_set(version).alias("versions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = batch.join(extracted, "id", "left")
        write_changes(touched.select("id", drops(F.array_sort("versions"), F.col("extracted_price")).alias("drops")),
                      f"{work_dir}/price_drops", batch_id)

    run_stream(versions.writeStream.outputMode("update").foreachBatch(write), f"{work_dir}/_checkpoints/price_drops", trigger)


def price_drops(spark: SparkSession, work_dir: str) -> DataFrame:
    """The price drops as of the last finished batch."""
    return (newest_rows(spark, f"{work_dir}/price_drops", "id", DROPS_OF_LISTING).select("id", F.inline("drops"))
            .select("snapshot_id", "id", "snapshot_at", "old_price", "new_price"))


def stream_price_drops(spark: SparkSession, tables_dir: str, work_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Run ingest and the price-drop stream to the end of the feed; publish and return the drops."""
    work = work_dir or lasting_work_dir(spark, tables_dir, source)
    run_ingest(spark, tables_dir, work, source)
    run_price_drops(spark, tables_dir, work)
    return publish(spark, price_drops(spark, work), f"{work}/price_drop_table")
