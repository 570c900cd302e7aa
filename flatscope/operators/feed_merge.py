"""Latest-state upserts of the ad change feed into the advertisement table.

Every feed message is the full state of one ad at ``snapshot_at``. The state
of a listing is that of its winning message: the latest ``snapshot_at``, then
the later ``received_at``, then the larger ``snapshot_id``. The winner is a
``max`` over a struct whose first fields are those three, so it is an
ordinary grouped aggregate with map-side partial aggregation: a listing with
millions of messages is reduced on every executor before the shuffle, and
arrival order never matters.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions import columns as C

VALUE_COLUMNS = ("first_day_exposition", "days_exposition", "last_price")
ORDER_COLUMNS = ("snapshot_at", "received_at", "snapshot_id")

# The advertisement table is the state of the ads at this instant; feed
# messages describe later states.
EXTRACTED_AT = "2019-05-11T03:00:00"
EXTRACTED_AT_UTC = datetime(2019, 5, 11, 3, 0, tzinfo=timezone.utc)


def winning_struct() -> F.Column:
    return F.struct(*ORDER_COLUMNS, *VALUE_COLUMNS)


def latest_messages(messages: DataFrame) -> DataFrame:
    """One row per listing id: the values and order fields of its winning message."""
    return (messages.groupBy("id").agg(F.max(winning_struct()).alias("_w"))
            .select("id", *[F.col(f"_w.{c}").alias(c) for c in ORDER_COLUMNS + VALUE_COLUMNS]))


def apply_latest(advertisement: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert winners into the advertisement rows.

    One row per id in either input. A listing with a winner takes all three
    values from it (a null duration reopens the ad) and ``updated_at`` is the
    winner's ``snapshot_at``; any other listing keeps its advertisement row
    with a null ``updated_at``.
    """
    a = advertisement.select("id", *VALUE_COLUMNS).alias("a")
    w = winners.select("id", "snapshot_at", *VALUE_COLUMNS).alias("w")
    joined = a.join(w, F.col("a.id") == F.col("w.id"), "full")
    has = F.col("w.id").isNotNull()
    return joined.select(
        F.coalesce(F.col("w.id"), F.col("a.id")).alias("id"),
        *[F.when(has, F.col(f"w.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in VALUE_COLUMNS],
        F.col("w.snapshot_at").alias("updated_at"))


def merge_feed(advertisement: DataFrame, messages: DataFrame) -> DataFrame:
    """The advertisement table after applying valid, deduplicated ``messages``."""
    return apply_latest(advertisement, latest_messages(messages))


def extracted_at() -> F.Column:
    return C.utc_instant(EXTRACTED_AT)
