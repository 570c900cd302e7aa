"""The streaming feed jobs give the batch jobs' answers, and reruns change nothing."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from flatscope import jobs
from flatscope.streaming import feed_streams
from tests.conftest import tables_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_ingest_and_merge_match_batch(spark, scratch, scale):
    d = tables_dir(scale)
    streamed = feed_streams.stream_ingest_ad_snapshots(spark, d, work_dir=scratch)
    assert _rows(streamed) == _rows(jobs.ingest_ad_snapshots(spark, d))
    feed_streams.run_merge(spark, scratch)
    merged = feed_streams.current_advertisement(spark, d, scratch)
    batch = jobs.merge_ad_snapshots(spark, d)
    assert merged.columns == batch.columns
    assert _rows(merged) == _rows(batch)
    # Restarting every stream from its checkpoint with no new files is a no-op.
    feed_streams.run_ingest(spark, d, scratch)
    feed_streams.run_merge(spark, scratch)
    assert _rows(feed_streams.current_advertisement(spark, d, scratch)) == _rows(batch)


def test_stream_daily_totals_count_every_valid_message(spark, scratch):
    d = tables_dir("sf0.01")
    totals = feed_streams.stream_daily_feed_by_place(spark, d, work_dir=scratch)
    valid = jobs.ingest_ad_snapshots(spark, d).where("snapshot_at is not null")
    (row,) = totals.agg({"messages": "sum"}).collect()
    assert row[0] == valid.count()


def test_late_files_future_messages_and_a_stop_lose_nothing(spark, scratch):
    d = tables_dir("sf0.001")
    feed = spark.read.parquet(f"{d}/ad_snapshots.parquet")
    middle = feed.approxQuantile("snapshot_id", [0.5], 0.01)[0]
    late, new = feed.where(f"snapshot_id <= {middle}"), feed.where(f"snapshot_id > {middle}")
    future = new.limit(1).selectExpr(
        "-1L AS snapshot_id", "id", "first_day_exposition", "days_exposition", "last_price",
        "timestamp'2030-01-01 00:00:00' AS snapshot_at", "timestamp'2030-01-01 00:00:00' AS received_at")
    source, work = f"{scratch}/feed", f"{scratch}/work"
    for part in (new.union(future), late, new):  # the newest file first; the last one repeats it
        part.coalesce(1).write.mode("append").parquet(source)
        feed_streams.run_ingest(spark, d, work, source)
        feed_streams.run_daily_totals(spark, d, work)
    expected = {r.snapshot_id for r in jobs.ingest_ad_snapshots(spark, d).collect()}
    got = [r.snapshot_id for r in feed_streams.valid_messages(spark, work).collect()]
    assert len(got) == len(set(got)) and set(got) - {-1} == expected
    assert feed_streams.daily_totals(spark, work).agg({"messages": "sum"}).first()[0] == len(got)


def test_registered_call_resumes(spark):
    d = tables_dir("sf0.001")
    first = _rows(feed_streams.stream_merge_ad_snapshots(spark, d))
    assert _rows(feed_streams.stream_merge_ad_snapshots(spark, d)) == first


def test_replaced_feed_file_is_read_whole(spark, scratch):
    d = f"{scratch}/tables"
    shutil.copytree(tables_dir("sf0.001"), d, copy_function=shutil.copyfile)  # contents only: the source may be read-only
    os.chmod(d, 0o700)
    feed = pq.read_table(f"{d}/ad_snapshots.parquet")
    for rows in (len(feed) // 2, len(feed)):
        pq.write_table(feed.slice(0, rows), f"{d}/ad_snapshots.parquet")
        spark.catalog.refreshByPath(d)
        assert _rows(feed_streams.stream_ingest_ad_snapshots(spark, d)) == _rows(jobs.ingest_ad_snapshots(spark, d))
