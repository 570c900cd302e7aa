"""Streamed price drops equal those read off the finished history, however messages arrive."""

import pytest
from pyspark.sql import functions as F

from flatscope import jobs
from flatscope.streaming import change_log, feed_streams, price_drops
from tests.conftest import tables_dir
from tests.oracle import assert_same, sql_text


def from_history(spark, d):
    """Price drops by comparing consecutive versions of the ad history."""
    message = {(r.id, r.snapshot_at, r.last_price): r.snapshot_id for r in jobs.ingest_ad_snapshots(spark, d).orderBy("received_at", "snapshot_id").collect()}
    found, before = set(), None
    for r in jobs.ad_history(spark, d).orderBy("id", "version").collect():
        if before and before.id == r.id and r.days_exposition is None and before.last_price is not None and r.last_price < before.last_price:
            if (r.id, r.valid_from, r.last_price) in message:
                found.add((r.id, r.valid_from, before.last_price, r.last_price))
        before = r
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registered_stream_matches_sql(spark, scratch, scale):
    d = tables_dir(scale)
    assert_same(price_drops.stream_price_drops(spark, d, work_dir=scratch), sql_text("streaming/price_drops.sql"), d)


def test_late_messages_and_stops_change_nothing(spark, scratch):
    d = tables_dir("sf0.001")
    feed = spark.read.parquet(f"{d}/ad_snapshots.parquet")
    expected, seen = from_history(spark, d), []
    # The newest messages first, in four files and as many runs; the last file repeats one of them.
    parts = [feed.where(F.pmod(F.xxhash64("snapshot_id"), F.lit(3)) == i) for i in range(3)]
    for part in [*parts, parts[0]]:
        part.orderBy(F.desc("snapshot_at")).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        feed_streams.run_ingest(spark, d, f"{scratch}/work", f"{scratch}/feed")
        price_drops.run_price_drops(spark, d, f"{scratch}/work")
        seen.append({(r.id, r.snapshot_at, r.old_price, r.new_price) for r in price_drops.price_drops(spark, f"{scratch}/work").collect()})
    assert seen[-1] == seen[-2] == expected
    assert seen[0] - expected  # some drops were altered or withdrawn


def test_a_message_in_between_withdraws_a_drop(spark):
    def found(versions, extracted):
        rows = spark.createDataFrame([(versions, extracted)], "v array<struct<snapshot_at:timestamp,received_at:timestamp,"
                                     "snapshot_id:bigint,last_price:double,is_open:boolean>>, p double")
        return [(d.snapshot_id, d.old_price, d.new_price) for d in rows.select(price_drops.drops(F.col("v"), F.col("p")).alias("d")).first().d]
    first, between, last = (None, None, 10, 90.0, True), (None, None, 12, 70.0, False), (None, None, 11, 80.0, True)
    assert found([first, last], 100.0) == [(10, 100.0, 90.0), (11, 90.0, 80.0)]
    assert found([first, between, last], None) == []


def test_change_log_keeps_the_newest_row_across_snapshots(spark, scratch):
    schema = spark.createDataFrame([], "k bigint, v string").schema
    newest = lambda: {r.k: r.v for r in change_log.newest_rows(spark, scratch, "k", schema, batches_per_snapshot=3).collect()}
    assert newest() == {}
    for batch in range(8):
        change_log.write_changes(spark.createDataFrame([(batch % 2, f"v{batch}"), (batch + 10, None)], schema), scratch, batch)
        if batch != 4:
            rows = newest()
            assert rows[batch % 2] == f"v{batch}" and len(rows) == min(2, batch + 1) + batch + 1
    assert change_log.finished_batches(spark, f"{scratch}/snapshots") == [2, 5]
