"""Trip document jobs: each takes a session and the folder holding the raw tables.

``trip_documents`` holds the exported document collection (``doc_id``, JSON
``body``); ``taxi_trips`` the raw trips the documents are built from. Jobs
that write put their output in a fresh run folder under the session's shared
work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.operators import documents as D
from lantern.operators.trips import partition_filter
from lantern.session import ensure_utc, run_folder
from lantern.sources import catalog
from lantern.sources.layout import clustered_write, files_for
from lantern.sources.store import document_sink, path_exists
from lantern.sources.tables import read_table, read_trips, table_path

UTC = dt.timezone.utc
JAN_2019 = (dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2019, 2, 1, tzinfo=UTC))
MANUAL_WINDOW = (dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2019, 1, 2, tzinfo=UTC))
PRESENCE_PATHS = ["meta.year", "meta.month", "year", "month", "meta.time_bucket", "pickup.time"]
NEW_YORK = "America/New_York"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The document collection with each body parsed once."""
    ensure_utc(spark)
    return D.parse_documents(read_table(spark, root, "trip_documents"))


# ---------------------------------------------------------------- extent and backfill


def document_time_extent(spark: SparkSession, root: str) -> DataFrame:
    """Earliest dated pickup and the latest plus one day; fails when no pickup is a date."""
    docs = read_documents(spark, root)
    row = D.time_extent(docs).first()
    if row is None or row["start"] is None:
        raise ValueError("no document has a pickup time of type date")
    return spark.createDataFrame([(row["start"], row["end"])], "start timestamp, end timestamp")


def _write_backfilled(filled: DataFrame, store: str) -> DataFrame:
    out = filled.select("doc_id", "body", "time_bucket", "trip_id")
    out.write.mode("overwrite").parquet(store)
    return out.sparkSession.read.parquet(store)


def document_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill hour bucket and trip id over the whole dated extent; the documents are written back."""
    docs = read_documents(spark, root)
    store = f"{run_folder(spark, 'document_backfill')}/documents"
    stored = _write_backfilled(D.backfill(docs), store)
    return stored.select("doc_id", "time_bucket", "trip_id")


def document_backfill_manual_window(spark: SparkSession, root: str,
                                    start: dt.datetime = MANUAL_WINDOW[0],
                                    end: dt.datetime = MANUAL_WINDOW[1]) -> DataFrame:
    """Backfill only documents dated in a given window (the start is floored to its month)."""
    docs = read_documents(spark, root)
    store = f"{run_folder(spark, 'document_backfill_window')}/documents"
    stored = _write_backfilled(D.backfill(docs, D.floor_month(start), end), store)
    return stored.select("doc_id", "time_bucket", "trip_id")


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the backfill window: dated, missing and filled counts, then a totals row."""
    return D.backfill_report(spark, read_documents(spark, root))


def _month_key() -> F.Column:
    return F.coalesce(F.date_format(F.date_trunc("month", D.pickup_instant()), "yyyy-MM"), F.lit("none"))


def backfill_by_month(spark: SparkSession, docs: DataFrame, work: str, start: dt.datetime, end: dt.datetime,
                      stop_after: int | None = None) -> bool:
    """Month-by-month backfill that can stop and resume; returns True once every month is done.

    The input is first staged once, partitioned by pickup month, so each month
    reads only its own partition. A month's output is written whole and then
    marked done; a restart skips marked months, so filled months are never
    rewritten and the final result equals one uninterrupted run.
    """
    staged = f"{work}/staged"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        docs.select("doc_id", "body", _month_key().alias("month_key")).write.mode("overwrite") \
            .partitionBy("month_key").parquet(staged)
    months = sorted(r[0] for r in spark.read.parquet(staged).select("month_key").distinct().collect())
    done = 0
    for key in months:
        marker = f"{work}/done/month_key={key}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            continue
        part = D.parse_documents(spark.read.parquet(f"{staged}/month_key={key}"))
        filled = D.backfill(part, start, end).select("doc_id", "body", "time_bucket", "trip_id")
        filled.write.mode("overwrite").parquet(f"{work}/filled/month_key={key}")
        spark.createDataFrame([(key,)], "month_key string").write.mode("overwrite").json(marker)
        done += 1
        if stop_after is not None and done >= stop_after:
            return False
    return True


def document_backfill_resume(spark: SparkSession, root: str, stop_after: int = 1) -> DataFrame:
    """Run the month-by-month backfill, stop after ``stop_after`` months, restart it, and return the result."""
    docs = read_documents(spark, root)
    start, end = D.extent_window(docs)
    work = run_folder(spark, "document_backfill_resume")
    backfill_by_month(spark, docs, work, start, end, stop_after=stop_after)
    if not backfill_by_month(spark, docs, work, start, end):
        raise RuntimeError("resumed backfill did not finish")
    return spark.read.parquet(f"{work}/filled").select("doc_id", "time_bucket", "trip_id")


def trip_id_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Trip ids held by more than one document after the full backfill; nothing is deleted."""
    return D.unique_key_audit(D.backfill(read_documents(spark, root)), "trip_id")


def cluster_documents(spark: SparkSession, root: str, n_files: int | None = None) -> str:
    """Rewrite the backfilled documents clustered by pickup zone and time, and by hour bucket; returns the folder.

    The clustering keys are stored beside ``doc_id`` and ``body`` so Parquet
    min/max statistics can skip files for zone, time and bucket lookups.
    Documents without a zone or without a dated pickup lie apart from the others.
    """
    docs = read_documents(spark, root)
    filled = D.backfill(docs).select(
        "doc_id",
        "body",
        D.pickup_zone().alias("pickup_location_id"),
        D.pickup_instant().alias("pickup_time"),
        "time_bucket",
    )
    folder = run_folder(spark, "document_layout")
    n = n_files or files_for(spark, table_path(root, "trip_documents"))
    # Backfill once; both layouts (and their range sampling) then read plain columns.
    filled.write.mode("overwrite").parquet(f"{folder}/backfilled")
    staged = spark.read.parquet(f"{folder}/backfilled")
    # Dated documents without a zone come first. Undated ones come last, from the highest zone down, so that the
    # file they share with dated ones doesn't span all zones.
    zone, undated = F.col("pickup_location_id"), F.col("pickup_time").isNull()
    part = F.when(undated, 2).when(zone.isNull(), 0).otherwise(1)
    clustered_write(staged, f"{folder}/by_zone_time", [part, F.when(undated, -zone).otherwise(zone), "pickup_time"], n)
    clustered_write(staged, f"{folder}/by_bucket", ["time_bucket"], n)
    return folder


def document_clustered_layout(spark: SparkSession, root: str, n_files: int | None = None) -> DataFrame:
    """The backfilled documents, read back from their copy clustered by pickup zone and time."""
    return spark.read.parquet(f"{cluster_documents(spark, root, n_files)}/by_zone_time").select("doc_id", "body")


def document_zone_time_skipping(spark: SparkSession, root: str, n_files: int = 64) -> DataFrame:
    """Files that each zone-and-day lookup may have to read once the documents are clustered."""
    return D.files_per_lookup(spark.read.parquet(f"{cluster_documents(spark, root, n_files)}/by_zone_time"))


# ---------------------------------------------------------------- lookups and counts


def document_time_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and dropoff times of every document as UTC instants or NULL."""
    return D.time_to_utc_columns(read_documents(spark, root))


def zone_day_lookup(spark: SparkSession, root: str, location_id: int = 132,
                    start: dt.datetime = MANUAL_WINDOW[0], end: dt.datetime = MANUAL_WINDOW[1]) -> DataFrame:
    """Documents picked up in one zone on one UTC day."""
    return D.location_lookup(read_documents(spark, root), location_id, start, end)


def nearest_pickups(spark: SparkSession, root: str, lon: float = -73.9855, lat: float = 40.7580,
                    k: int = 1) -> DataFrame:
    """The ``k`` documents with pickup coordinates nearest a point, distance in metres."""
    return D.geo_nearest(read_documents(spark, root), lon, lat, k)


def tagged_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per partition tag, tags stored as integers or digit strings alike."""
    return D.tagged_month_counts(read_documents(spark, root))


def document_reconciliation(spark: SparkSession, root: str, year: int = 2019, month: int = 1) -> DataFrame:
    """Why documents tagged one month differ from documents dated in it, beside the trip count."""
    docs = read_documents(spark, root)
    start = dt.datetime(year, month, 1, tzinfo=UTC)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=UTC)
    counts = D.reconcile_counts(docs, year, month, start, end)
    trip_rows = partition_filter(read_trips(spark, root), str(year), f"{month:02d}").agg(
        F.count(F.lit(1)).alias("trip_rows")
    )
    return counts.crossJoin(trip_rows)


def pickup_time_types(spark: SparkSession, root: str, year: int = 2019, month: int = 1) -> DataFrame:
    """Documents tagged one month, by runtime type of ``pickup.time``."""
    return D.type_breakdown(read_documents(spark, root), year, month, *JAN_2019)


def field_presence(spark: SparkSession, root: str) -> DataFrame:
    """Documents having each of six field paths, then documents per top-level key."""
    return D.field_presence(read_documents(spark, root), PRESENCE_PATHS)


def local_month_counts(spark: SparkSession, root: str, zone: str = NEW_YORK) -> DataFrame:
    """Dated pickups per calendar month in local time."""
    return D.local_month_count(read_documents(spark, root), zone)


def cross_store_counts(spark: SparkSession, root: str, year: int = 2019, zone: str = NEW_YORK) -> DataFrame:
    """Per month of a year: trip partition rows beside document counts by tag, UTC and local month."""
    docs = D.month_keys(read_documents(spark, root), year, zone)
    trips = (
        partition_filter(read_trips(spark, root), str(year))
        .groupBy(F.col("month").try_cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("trip_rows"))
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    counts = ["trip_rows", "tagged_docs", "utc_docs", "local_docs"]
    joined = months.join(trips, "month", "left").join(docs, "month", "left")
    return joined.select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]) \
        .orderBy("month")


# ---------------------------------------------------------------- documents from raw trips


def trip_document_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Reshape every raw trip into a nested document and append it to ``store``, a fresh one by default; returns the store."""
    ensure_utc(spark)
    store = store or f"{run_folder(spark, 'trip_document_load')}/documents"
    document_sink(D.nest_trips(read_trips(spark, root)), store)
    return spark.read.parquet(store)


def document_store_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole document job: nest all raw trips, backfill over their extent, store, report repeated ids.

    The window runs from the month start of the earliest pickup to the latest
    plus one day, so it holds every non-NULL pickup; the backfill is a single
    projection over the nested documents. Repeated trip ids are written to a
    report beside the store, never removed.
    """
    ensure_utc(spark)
    folder = run_folder(spark, "document_store_build")
    docs = D.nest_trips(read_trips(spark, root))
    filled = D.backfill_nested(docs)
    document_sink(filled, f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    D.unique_key_audit(stored, "trip_id").write.mode("overwrite").parquet(f"{folder}/repeated_trip_ids")
    return stored


def sync_trips(spark: SparkSession, trips: DataFrame, store: str) -> DataFrame:
    """Append to a document store the trips whose ``trip_id`` it lacks, one document per id; a rerun adds nothing.

    Returns the ids added, with the number of trips that carry each. Trips
    without a pickup time have no id; their documents are set aside in the run's
    folder. Documents already stored are not rewritten.
    """
    ensure_utc(spark)
    folder = run_folder(spark, "trip_sync")
    docs = D.backfill_nested(D.nest_trips(trips))
    docs.where("trip_id IS NULL").write.parquet(f"{folder}/without_id")
    found = docs.where("trip_id IS NOT NULL").groupBy("trip_id").agg(
        F.first(F.struct(*docs.columns)).alias("document"), F.count(F.lit(1)).alias("n_trips"))
    held = spark.read.schema(docs.schema).parquet(store).select("trip_id")
    # Stored before the append, which changes what the store lacks.
    found.join(held, "trip_id", "left_anti").write.parquet(f"{folder}/added")
    added = spark.read.parquet(f"{folder}/added")
    document_sink(added.select("document.*"), store)
    return added.select("trip_id", "n_trips")


def document_trip_table(spark: SparkSession, root: str, table: str | None = None, folder: str | None = None) -> DataFrame:
    """Turn the trip documents into a typed table partitioned by year and month, and read it back.

    Each run writes a folder of its own below ``folder`` and then declares
    ``table`` anew over it, so the table shows the new rows only and none twice,
    and a query that still reads the earlier files is not disturbed.
    """
    run = run_folder(spark, "document_trip_table")
    name, target = table or f"trip_documents_{run.rsplit('-', 1)[-1]}", f"{folder or run}/{run.rsplit('/', 1)[-1]}"
    rows = D.trip_rows(D.backfill(read_documents(spark, root)))
    rows.write.partitionBy("year", "month").parquet(target)
    catalog.external_table(spark, name, target, D.TRIP_TABLE_SCHEMA, ["year", "month"], replace=True)
    catalog.recover_partitions(spark, name, ["year", "month"])
    return spark.table(name)
