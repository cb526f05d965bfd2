"""The hourly replay of the sensor topic, computed as one batch job.

Replaying the topic one UTC hour of broker time per micro-batch, with a
10-minute event-time watermark and first-seen deduplication, has exact
batch semantics:

* epoch ``e`` is the index of the message's broker hour among hours that have
  messages;
* the watermark in force during epoch ``e`` is the largest event time of all
  earlier epochs minus the delay (none before the first epoch);
* a row is late when its event time is at or before that watermark;
* each ``(device_id, event_ts)`` is kept at its first non-late copy, ordered by
  epoch, broker time, partition and offset; later copies are dropped.

The streaming job in :mod:`lantern.streaming.jobs` produces the same rows one
micro-batch at a time; this form reads the topic once, with one aggregation
per output, and is what the tests compare the stream against.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.operators import sensors as S
from lantern.streaming.sources import hour_key

DELAY = dt.timedelta(minutes=10)


def with_epochs(messages: DataFrame, hours: list[str]) -> DataFrame:
    """Broker records with ``epoch_id``: the index of their UTC broker hour in ``hours``."""
    spark = messages.sparkSession
    index = spark.createDataFrame([(h, i) for i, h in enumerate(hours)], "hour string, epoch_id int")
    # One row per hour of the span: its size is fixed by the span, not by the data.
    return messages.withColumn("hour", hour_key()).join(F.broadcast(index), "hour").drop("hour")


def epoch_watermarks(decoded: DataFrame, delay: dt.timedelta = DELAY) -> DataFrame:
    """Per epoch, the watermark left by earlier epochs (NULL for the first)."""
    per_epoch = decoded.where(F.col("event_ts").isNotNull()).groupBy("epoch_id").agg(
        F.max("event_ts").alias("max_ts")
    )
    # One row per epoch; the ordered window runs over that small table only.
    earlier = Window.orderBy("epoch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_epoch.select(
        "epoch_id", (F.max("max_ts").over(earlier) - F.lit(delay)).alias("watermark")
    )


def replay_curated(decoded: DataFrame, delay: dt.timedelta = DELAY) -> DataFrame:
    """Curated rows of the hourly replay, each with the epoch that emitted it.

    ``decoded`` is ``decode_events`` output carrying ``epoch_id``.
    """
    marks = epoch_watermarks(decoded, delay)
    keyed = decoded.join(F.broadcast(marks), "epoch_id", "left")
    # A row counts when it has an event time after its epoch's watermark (none before the first epoch).
    on_time = F.col("event_ts").isNotNull() & (F.col("watermark").isNull() | (F.col("event_ts") > F.col("watermark")))
    order = F.struct(F.when(on_time, 0).otherwise(1), "epoch_id", "ingest_ts", "partition", "offset")
    payload = F.struct(*[c for c in S.EVENT_COLUMNS if c not in ("device_id", "event_ts")], "epoch_id")
    # Late or untimed rows are dropped after the aggregate (a group with no on-time row), not by a
    # row filter that would be pushed into the decoding and evaluate it twice.
    first = (
        keyed.groupBy("device_id", "event_ts")
        .agg(F.min_by(payload, order).alias("_k"), F.count_if(on_time).alias("_on_time"))
        .where(F.col("_on_time") > 0)
        .select("device_id", "event_ts", "_k.*")
    )
    return S.clean_events(first, extra=("epoch_id",))


def replay_summaries(decoded: DataFrame, now: F.Column | None = None) -> DataFrame:
    """One quality summary row per epoch of the replay, counting every message of the epoch."""
    clock = F.current_timestamp() if now is None else now
    rules = S.sensor_rules()
    counts = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(r.violation).alias(name) for r, name in zip(rules, S.SUMMARY_COUNTS[1:])
    ]
    return decoded.groupBy("epoch_id").agg(*counts).select(
        F.col("epoch_id").cast("int"), *S.SUMMARY_COUNTS, clock.alias("ts"), F.to_date(clock).alias("date")
    )
