"""Sensor stream jobs: each takes a session and the folder holding the raw tables.

``sensor_messages`` holds the sensor topic as the broker delivered it (key,
JSON value, topic, partition, offset, broker timestamp). Batch jobs decode and
check it directly; stream jobs read it as a file stream, either whole as one
micro-batch or replayed one UTC hour of broker time per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.operators import sensors as S
from lantern.session import ensure_utc, run_folder
from lantern.sources.tables import read_table, table_path
from lantern.streaming import jobs as J
from lantern.streaming import replay as R
from lantern.streaming.sources import (
    event_source,
    feed_hours,
    publish_hour,
    stage_hours,
    table_stream,
)


# Messages of an hour that one task of the replay reads, and deduplicates.
TASK_ROWS = 20_000


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "sensor_messages")


def decoded_sensor_events(spark: SparkSession, root: str) -> DataFrame:
    """Every broker message decoded into typed fields, with raw text, broker time and a corrupt flag."""
    return S.decode_events(read_messages(spark, root)).select(*S.DECODED_COLUMNS)


def corrupt_sensor_messages(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Messages whose payload cannot be decoded (only NULL or blank ones when not ``strict``)."""
    decoded = S.decode_events(read_messages(spark, root), strict=strict)
    return S.corrupt_json(decoded).select("partition", "offset", "raw_json", "ingest_ts")


def sensor_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The first message per (device_id, event_ts) among decoded events, before any rule."""
    deduped = S.dedup_events(S.decode_events(read_messages(spark, root)))
    return deduped.select(*S.EVENT_COLUMNS)


def _curate(spark: SparkSession, events: DataFrame, job: str) -> DataFrame:
    store = f"{run_folder(spark, job)}/curated"
    S.clean_events(S.dedup_events(events)).write.mode("append").partitionBy("event_date").parquet(store)
    return spark.read.parquet(store).select(*S.EVENT_COLUMNS, "event_date")


def curated_sensor_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated events passing every rule, with event date, appended to a curated store."""
    return _curate(spark, S.decode_events(read_messages(spark, root)), "curated_events")


def curated_with_ingest_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Curated events where a missing event time falls back to broker time before dedup and rules."""
    events = S.event_time_fallback(S.decode_events(read_messages(spark, root)))
    return _curate(spark, events, "curated_fallback")


def append_missing(events: DataFrame, store: str) -> None:
    """Append to a curated store the events whose ``(device_id, event_ts)`` it lacks; a rerun adds nothing."""
    held = events.sparkSession.read.parquet(store).select("device_id", "event_ts")
    events.join(held, ["device_id", "event_ts"], "left_anti").write.mode("append").partitionBy("event_date").parquet(store)


def sensor_retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Valid retries that an invalid first copy hid from the curated store; they are appended to it and returned."""
    folder = run_folder(spark, "retry_recovery")
    S.first_valid_events(S.decode_events(read_messages(spark, root))).write.partitionBy("recovered").parquet(f"{folder}/valid")
    valid = spark.read.schema(f"{S.CURATED_SCHEMA}, recovered boolean").parquet(f"{folder}/valid")
    valid.where("not recovered").drop("recovered").write.partitionBy("event_date").parquet(f"{folder}/curated")
    found = valid.where("recovered").drop("recovered")
    append_missing(found, f"{folder}/curated")
    return found


def device_hourly_windows(spark: SparkSession, root: str, length: str = "1 hour") -> DataFrame:
    """Health of every device per clock window of its curated events, written to a store of its own and read back."""
    store = f"{run_folder(spark, 'device_windows')}/windows"
    S.health_windows(S.clean_events(S.dedup_events(S.decode_events(read_messages(spark, root)))), length).write.parquet(store)
    return spark.read.parquet(store)


def device_fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every device's runs of warnings or failures among its curated events."""
    return S.fault_episodes(S.clean_events(S.dedup_events(S.decode_events(read_messages(spark, root)))))


def _folder_key(text: F.Column) -> F.Column:
    """Folder name for any text: texts may be empty, very long or differ only in case, which folder names don't allow."""
    return F.coalesce(F.md5(text), F.lit("none"))


def write_line_store(curated: DataFrame, store: str) -> None:
    """Write curated events into folders by site, line and event date, with their UTC hour; busy folders get several files."""
    keys = ["site_key", "line_key", "event_date"]
    rows = curated.withColumns({"event_hour": F.hour("event_ts"), "site_key": _folder_key(F.col("site")), "line_key": _folder_key(F.col("line"))})
    rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(store)


def read_line_store(spark: SparkSession, store: str, site: str | None = None, line: str | None = None) -> DataFrame:
    """Events of the store; with a site or a line only that one's folders are read."""
    rows = spark.read.schema(f"{S.CURATED_SCHEMA}, event_hour int, site_key string, line_key string").parquet(store)
    for name, value in (("site", site), ("line", line)):
        if value is not None:
            rows = rows.where(F.col(f"{name}_key") == _folder_key(F.lit(value)))
    return rows.select(*S.EVENT_COLUMNS, "event_date", "event_hour")


def curated_site_line_store(spark: SparkSession, root: str) -> DataFrame:
    """Curated events stored by production line and day, read back."""
    store = f"{run_folder(spark, 'line_store')}/events"
    write_line_store(S.clean_events(S.dedup_events(S.decode_events(read_messages(spark, root)))), store)
    return read_line_store(spark, store)


def sensor_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded message once per failed rule, written per reason and processing date."""
    store = f"{run_folder(spark, 'quarantine')}/quarantine"
    rows = S.quarantine_rows(S.decode_events(read_messages(spark, root)))
    rows.write.mode("append").partitionBy("reason", "date").parquet(store)
    return spark.read.parquet(store).select(
        "reason", "partition", "offset", "date", *S.EVENT_COLUMNS
    )


def late_sensor_events(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Decoded events that reached the broker more than ``minutes`` after their event time."""
    late = S.late_events(S.decode_events(read_messages(spark, root)), minutes)
    return late.select("partition", "offset", "device_id", "event_ts", "ingest_ts", "lag_seconds")


def late_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Late messages per device and lag band (10-30, 30-60, 60-180, 180+ minutes)."""
    return S.late_lag_bands(S.decode_events(read_messages(spark, root)))


# ---------------------------------------------------------------- stream runs


def _whole_table_stream(spark: SparkSession, root: str, outputs: tuple[str, ...]) -> J.StreamPaths:
    """Run the stream job with the whole table arriving as one micro-batch (epoch 0)."""
    ensure_utc(spark)
    paths = J.StreamPaths(run_folder(spark, "sensor_stream"))
    J.drain(J.start_sensor_stream(table_stream(spark, table_path(root, "sensor_messages")), paths, outputs))
    return paths


def replay_hourly(spark: SparkSession, root: str, stop_after_epoch: int | None = None,
                  paths: J.StreamPaths | None = None) -> J.StreamPaths:
    """Replay the ``sensor_messages`` table as a stream, one UTC broker hour per micro-batch."""
    return replay_stream(spark, read_messages(spark, root), paths or J.StreamPaths(run_folder(spark, "sensor_replay")),
                         stop_after_epoch)


def replay_stream(spark: SparkSession, messages: DataFrame, paths: J.StreamPaths,
                  stop_after_epoch: int | None = None) -> J.StreamPaths:
    """Replay broker records one UTC hour of broker time per micro-batch, in time order.

    The records are staged by hour, and an hour is published once the stream has
    finished the one before. With ``stop_after_epoch`` the run stops once that
    epoch is done and is then started again from its checkpoints to finish the
    remaining hours.
    """
    ensure_utc(spark)
    feed = f"{paths.root}/feed"
    hours = feed_hours(messages)
    cut = len(hours) if stop_after_epoch is None else stop_after_epoch + 1
    partitions = 1 + messages.count() // (TASK_ROWS * max(1, len(hours)))
    if hours:
        stage_hours(messages, f"{feed}/staged", partitions)
        publish_hour(spark, feed, hours[0])
    for part in (hours[:cut], hours[cut:]):
        if part:
            source = event_source(spark, "parquet", path=f"{feed}/ready", options={"recursiveFileLookup": "true"})
            queries = J.start_sensor_stream(source, paths, partitions=partitions)
            try:
                for hour in part:
                    if hour != hours[0]:
                        publish_hour(spark, feed, hour)
                    for query in queries:
                        query.processAllAvailable()
            finally:
                for query in queries:
                    query.stop()
    return paths


def sensor_stream_quality(spark: SparkSession, root: str) -> DataFrame:
    """Whole stream job over the table as one micro-batch; row counts of every output read back."""
    paths = _whole_table_stream(spark, root, ("curated", "quarantine", "summary"))
    return J.output_counts(spark, paths)


def sensor_stream_on_broker(spark: SparkSession, root: str) -> DataFrame:
    """Curated events of the whole stream job over a source with the broker's columns alone.

    The job is the one that keeps running on a broker; here it takes up the
    table's files and stops once all are processed.
    """
    paths = _whole_table_stream(spark, root, ("curated", "quarantine", "summary"))
    return J.read_curated(spark, paths.curated).drop("epoch_id")


def sensor_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """The quality summary row of the table read as one micro-batch, written once as JSON."""
    paths = _whole_table_stream(spark, root, ("summary",))
    return J.read_summary(spark, paths.summary)


def curated_counts_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows per event date, read back at the curated store's root after the stream job."""
    paths = _whole_table_stream(spark, root, ("curated",))
    return (
        J.read_curated(spark, paths.curated).groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("n_rows")).orderBy("event_date")
    )


def latest_quarantine_files(spark: SparkSession, root: str, n_files: int = 10) -> DataFrame:
    """Rows of the most recently written quarantine files after the stream job."""
    paths = _whole_table_stream(spark, root, ("quarantine",))
    return J.read_latest_quarantine(spark, paths.quarantine, n_files)


def _replay_decoded(spark: SparkSession, root: str) -> DataFrame:
    messages = read_messages(spark, root)
    return S.decode_events(R.with_epochs(messages, feed_hours(messages)))


def sensor_watermark_replay(spark: SparkSession, root: str) -> DataFrame:
    """Curated events of the hourly replay, with the epoch that emitted each (one batch job)."""
    return R.replay_curated(_replay_decoded(spark, root))


def sensor_stream_restart(spark: SparkSession, root: str, stop_after_epoch: int = 100) -> DataFrame:
    """The hourly replay as a real stream, stopped after one epoch and restarted from its checkpoints.

    Returns the final curated rows; they equal an uninterrupted replay.
    """
    paths = replay_hourly(spark, root, stop_after_epoch=stop_after_epoch)
    return J.read_curated(spark, paths.curated)


def _write_summaries(spark: SparkSession, root: str) -> str:
    store = f"{run_folder(spark, 'hourly_summaries')}/summary"
    R.replay_summaries(_replay_decoded(spark, root)).write.mode("append").partitionBy("date").json(store)
    return store


def hourly_batch_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One quality summary row per hourly epoch of the replay, written as JSON by date and read back."""
    return J.read_summary(spark, _write_summaries(spark, root))


def latest_batch_summaries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest hourly summaries read back from their JSON files."""
    return J.latest_rows(J.read_summary(spark, _write_summaries(spark, root)), "epoch_id", n)
