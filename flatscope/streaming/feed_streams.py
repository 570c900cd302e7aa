"""The ad change feed as Structured Streaming jobs.

Its stages, each a streaming query with its own checkpoint, so any of them
can be stopped and restarted and continues where its last committed batch
ended:

1. **Ingest** reads raw feed files, drops messages that arrived before, checks
   the others against the validation rules, and writes valid messages and the
   quarantine. Copies of a message share their arrival time, so both are stored
   by arrival day and a batch is compared with its own days only, however old
   they are. Each micro-batch is written to its own ``batch_id=N`` folder in
   overwrite mode, so a batch replayed after a failure replaces its own output.
2. **Merge** reads the valid messages as a stream and keeps the winning state
   of every listing in the state store: a streaming ``max`` over
   (snapshot_at, received_at, snapshot_id, values) per id. A late message
   older than the state already kept cannot win. After each run, the extracted
   table with the newest state of each listing is published as the current
   advertisement table.
3. **Daily totals** read the valid messages as a stream and count messages,
   closures and listings per UTC day and place. Each batch adds its messages,
   stored by day, and then rewrites the totals of the days it touched (dynamic
   partition overwrite).
4. **Price drops** (:mod:`flatscope.streaming.price_drops`) keep every version
   of a listing's ad in the state store, and correct earlier results when a
   late message arrives.

What a batch changes goes to a :mod:`flatscope.streaming.change_log`, so that reads
don't slow down as a stream ages.

No message is dropped for being late, and one from the future holds nothing up.
By default, the registered jobs keep their work in the lasting folder of their
tables, so a later call goes on where the last one ended. The file source knows
files by path only, so a feed file that was replaced gets a new work folder and
is read whole.

Every job runs with ``trigger(availableNow=True)`` by default: it processes
everything present and stops, which suits scheduled runs; pass another
trigger to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatscope.functions import columns as C
from flatscope.operators.feed_merge import ORDER_COLUMNS, VALUE_COLUMNS, apply_latest
from flatscope.operators.lookups import lookup_join
from flatscope.plans.feed import FEED_COLUMNS, known_listing_ids, rejection_reason
from flatscope.plans.reports import METRO_NAME, resolve_metro
from flatscope.session import fresh_dir, lasting_dir
from flatscope.sources import schemas
from flatscope.sources.sinks import exists, publish, write_table
from flatscope.sources.tables import load_listing_tables, table_path
from flatscope.streaming.change_log import newest_rows, write_changes

_GLOB_CHARS = set("{}[]*?\\")


def stream_source_path(source: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The file stream source rejects a plain path that names one file, so a
    path without glob characters is turned into a glob with one alternative,
    ``parent/{name}``, which matches exactly that file or folder.
    """
    if _GLOB_CHARS & set(source):
        return source
    parent, _, name = source.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}" if parent else f"{{{name}}}"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed under its declared schema, as a stream of files in arrival order."""
    reader = spark.readStream.schema(schemas.AD_SNAPSHOTS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_source_path(source))


def run_stream(query_builder, checkpoint: str, trigger: dict | None) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ ingest

def run_ingest(spark: SparkSession, tables_dir: str, work_dir: str, source: str | None = None,
               max_files_per_trigger: int | None = None, trigger: dict | None = None) -> None:
    """Validate and deduplicate the feed into ``work_dir/messages`` and ``work_dir/quarantine``."""
    known_path = fresh_dir(spark, "known_ids")  # found once, for all batches of this run
    write_table(known_listing_ids(load_listing_tables(spark, tables_dir)), known_path)
    known = spark.read.parquet(known_path)
    raw = read_feed_stream(spark, source or table_path(tables_dir, "ad_snapshots"), max_files_per_trigger)
    messages_path = f"{work_dir}/messages"
    quarantine_path = f"{work_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("received_on", C.utc_date("received_at"))
        days = [r[0] for r in batch.select("received_on").distinct().collect()]  # before anything is shuffled
        for path in (messages_path, quarantine_path):
            if exists(spark, path):
                seen = (spark.read.parquet(path)
                        .where((F.col("batch_id") != batch_id) & F.col("received_on").isin(days)).select("snapshot_id"))
                batch = batch.join(seen, "snapshot_id", "left_anti")
        # A day goes to one task, a large day to several neighbouring ones, so few files are written. Copies of
        # a message meet there too, and need no shuffle of their own.
        place = ["received_on", "snapshot_id"]
        checked = (batch.join(known, "id", "left").repartitionByRange(*place).dropDuplicates(place)
                   .select(*FEED_COLUMNS, "received_on", rejection_reason(F.col("_known")).alias("reason"))).persist()
        try:
            for path, rows in ((messages_path, checked.where("reason IS NULL").drop("reason")),
                               (quarantine_path, checked.where("reason IS NOT NULL").select("snapshot_id", "reason", "received_on"))):
                rows.write.mode("overwrite").partitionBy("received_on").parquet(f"{path}/batch_id={batch_id}")
        finally:
            checked.unpersist()

    run_stream(raw.writeStream.foreachBatch(write), f"{work_dir}/_checkpoints/ingest", trigger)


def _read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written below ``path`` (empty with ``schema`` when none exist)."""
    return spark.read.parquet(path).drop("batch_id", "received_on") if exists(spark, path) else spark.createDataFrame([], schema)


def valid_messages(spark: SparkSession, work_dir: str) -> DataFrame:
    return _read_log(spark, f"{work_dir}/messages", schemas.AD_SNAPSHOTS)


def quarantined_messages(spark: SparkSession, work_dir: str) -> DataFrame:
    return _read_log(spark, f"{work_dir}/quarantine", "snapshot_id bigint, reason string")


def message_stream(spark: SparkSession, work_dir: str) -> DataFrame:
    """Valid messages as ingest writes them. Those of a replayed ingest batch can come twice."""
    return (spark.readStream.schema(schemas.AD_SNAPSHOTS).format("parquet")
            .load(f"{work_dir}/messages"))


# ------------------------------------------------------------------- merge

def _state():
    """One comparable struct per message: its order columns, then its values."""
    return F.struct(*ORDER_COLUMNS, *VALUE_COLUMNS)


def run_merge(spark: SparkSession, work_dir: str, trigger: dict | None = None) -> None:
    """Keep the winning state per listing in the state store and log updates."""
    stream = message_stream(spark, work_dir)
    latest = stream.groupBy("id").agg(F.max(_state()).alias("state"))
    updates = latest.select("id", *[F.col(f"state.{c}").alias(c) for c in ORDER_COLUMNS + VALUE_COLUMNS])
    run_stream(updates.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_changes(batch, f"{work_dir}/updates", batch_id)), f"{work_dir}/_checkpoints/merge", trigger)


def current_advertisement(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """The advertisement table upserted with the newest state of every listing."""
    fields = {f.name: f for f in schemas.AD_SNAPSHOTS.fields}
    schema = StructType([fields[c] for c in ("id", *ORDER_COLUMNS, *VALUE_COLUMNS)])
    return apply_latest(load_listing_tables(spark, tables_dir).advertisement, newest_rows(spark, f"{work_dir}/updates", "id", schema))


# ------------------------------------------------------------ daily totals

def run_daily_totals(spark: SparkSession, tables_dir: str, work_dir: str,
                     trigger: dict | None = None) -> None:
    """Count valid messages per UTC day, place and listing; rewrite touched days' totals."""
    tables = load_listing_tables(spark, tables_dir)
    places = lookup_join(tables.flats.select("id", "city_id"), tables.city, "city_id", "left").select("id", "city")
    log_path = f"{work_dir}/daily_log"
    totals_path = f"{work_dir}/daily_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.join(places, "id", "left").select(
            C.utc_date("snapshot_at").alias("day"), "city", "id", "snapshot_id", F.col("days_exposition").isNotNull().alias("closing"))
        (found.repartitionByRange("day", "snapshot_id").write.mode("overwrite").partitionBy("day")
         .parquet(f"{log_path}/batch_id={batch_id}"))
        days = [r[0] for r in batch.select(C.utc_date("snapshot_at")).distinct().collect()]
        if days:
            touched = spark.read.parquet(log_path).where(F.col("day").isin(days)).dropDuplicates(["snapshot_id"])
            (_day_totals(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(totals_path))

    run_stream(message_stream(spark, work_dir).writeStream.foreachBatch(write), f"{work_dir}/_checkpoints/daily", trigger)


def _day_totals(messages: DataFrame) -> DataFrame:
    per_listing = messages.groupBy("day", "city", "id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("closing").alias("closing"))
    return per_listing.groupBy("day", "city").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("listings"), F.sum("closing").alias("closing"))


def daily_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The final day and place totals after the stream has caught up."""
    return (spark.read.parquet(f"{work_dir}/daily_totals")
            .select("day", "city", "messages", "listings", "closing"))


# ----------------------------------------------------------- registered jobs

def lasting_work_dir(spark: SparkSession, tables_dir: str, source: str | None) -> str:
    """The lasting work folder of a feed; a single feed file has one per modification time and length."""
    work = lasting_dir(spark, tables_dir, "feed_stream")
    if source is not None:
        return work
    path = table_path(tables_dir, "ad_snapshots")
    files = (spark.read.format("binaryFile").load(path)
             .select("path", F.unix_millis("modificationTime").alias("changed"), "length").limit(2).collect())
    if len(files) == 1 and files[0].path.endswith("/" + path.rstrip("/").rpartition("/")[2]):
        return f"{work}/{files[0].changed}-{files[0].length}"
    return work


def stream_ingest_ad_snapshots(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               source: str | None = None) -> DataFrame:
    """Run the ingest stream to the end of the feed and return the valid messages."""
    work = work_dir or lasting_work_dir(spark, tables_dir, source)
    run_ingest(spark, tables_dir, work, source)
    return valid_messages(spark, work).select(*FEED_COLUMNS)


def stream_merge_ad_snapshots(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              source: str | None = None) -> DataFrame:
    """Run ingest and merge streams to the end of the feed; return the current ads."""
    work = work_dir or lasting_work_dir(spark, tables_dir, source)
    run_ingest(spark, tables_dir, work, source)
    run_merge(spark, work)
    return publish(spark, current_advertisement(spark, tables_dir, work), f"{work}/advertisement")


def stream_daily_feed_by_place(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               source: str | None = None) -> DataFrame:
    """Run ingest and daily-totals streams to the end of the feed; return the totals."""
    work = work_dir or lasting_work_dir(spark, tables_dir, source)
    run_ingest(spark, tables_dir, work, source)
    run_daily_totals(spark, tables_dir, work)
    return daily_totals(spark, work)


def stream_active_listings(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           source: str | None = None, metro_name: str = METRO_NAME) -> DataFrame:
    """Open and closed ads per region, from the streamed per-listing state."""
    work = work_dir or lasting_work_dir(spark, tables_dir, source)
    current = stream_merge_ad_snapshots(spark, tables_dir, work, source)
    tables = load_listing_tables(spark, tables_dir)
    return active_by_region(current, tables, resolve_metro(tables, None, metro_name))


def active_by_region(current: DataFrame, tables, metro) -> DataFrame:
    """Open and closed ads per region of the listing's flat ('hinterland' without one)."""
    rows = current.join(tables.flats.select("id", "city_id"), "id", "left")
    return rows.groupBy(C.region("city_id", metro).alias("region")).agg(
        F.count(F.when(F.col("days_exposition").isNull(), F.lit(1))).alias("open_ads"),
        F.count(F.when(F.col("days_exposition").isNotNull(), F.lit(1))).alias("closed_ads"))
