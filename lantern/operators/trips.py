"""Trip warehouse transforms: normalised view, partition selection, summaries and audits.

Three different months appear in the trip data. The *partition month* is the
``year``/``month`` folder a row was delivered in; the *UTC event month* and the
*local event month* come from the pickup time. Each function says which it uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions.time import epoch_to_timestamp
from lantern.sources.tables import TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def normalize_trips(raw: DataFrame) -> DataFrame:
    """The normalised trip view: both epoch-microsecond times become guarded whole-second instants.

    Every other column passes through with its raw name and type; no row is
    dropped, so repeated, NaN and negative values stay.
    """
    return raw.select(
        *[
            epoch_to_timestamp(F.col(c)).alias(c) if c in (PICKUP, DROPOFF) else F.col(c)
            for c in TRIP_COLUMNS
        ]
    )


def partition_filter(df: DataFrame, year: str, month: str | None = None) -> DataFrame:
    """Rows of one partition year (and month), compared as strings so pruning applies."""
    cond = F.col("year") == F.lit(year)
    if month is not None:
        cond = cond & (F.col("month") == F.lit(month))
    return df.where(cond)


def encode_sentinel(c: Column, sentinel: int = -1) -> Column:
    """NULL becomes ``sentinel`` so it can be part of a key (a real ``sentinel`` merges with it)."""
    return F.coalesce(c, F.lit(sentinel))


def decode_sentinel(c: Column, sentinel: int = -1) -> Column:
    """``sentinel`` becomes NULL again; every other value, NULL included, is unchanged."""
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def monthly_summary(trips: DataFrame, year: str = "2019") -> DataFrame:
    """Mean ``total_amount`` and trip count per partition year, month and passenger count.

    Uses the partition month. A NULL passenger count is grouped as -1. The mean
    skips NULL amounts and is rounded half away from zero to 4 decimals, NULL
    where it isn't finite; the count includes every row. Partial aggregation runs before the shuffle, and
    the output has at most one row per (month, passenger count).
    """
    rows = partition_filter(trips, year)
    return (
        rows.groupBy(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            encode_sentinel(F.col("passenger_count")).cast("decimal(10,2)").alias("passenger_count"),
        )
        .agg(
            F.avg("total_amount").try_cast("decimal(18,4)").alias("avg_total_amount"),
            F.count(F.lit(1)).alias("n_trips"),
        )
        .orderBy("year", "month", "passenger_count")
    )


def avg_by_passengers(trips: DataFrame, year: str = "2019") -> DataFrame:
    """Mean ``total_amount`` per raw passenger count of one partition year, NULL as its own group."""
    return (
        partition_filter(trips, year)
        .groupBy("passenger_count")
        .agg(F.avg("total_amount").alias("avg_total_amount"))
        .orderBy(F.col("passenger_count").asc_nulls_first())
    )


def row_count(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """One row ``n_rows``: all rows, or those matching ``where``."""
    rows = df if where is None else df.where(where)
    return rows.agg(F.count(F.lit(1)).alias("n_rows"))


def row_counts(trips: DataFrame) -> DataFrame:
    """Rows per (year, month) partition value pair, strings as stored."""
    return trips.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("year", "month")


def _partition_month_bounds() -> tuple[Column, Column]:
    # The partition's own year and month strings name the UTC calendar month.
    start = F.try_to_timestamp(
        F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-01")), F.lit("yyyy-MM-dd")
    )
    return start, start + F.expr("INTERVAL 1 MONTH")


def outside(ts: Column, start: Column, end: Column) -> Column:
    """TRUE when ``ts`` is before ``start`` or at/after ``end``; NULL when ``ts`` is NULL."""
    return (ts < start) | (ts >= end)


def out_of_month_audit(trips: DataFrame, year: str = "2019") -> DataFrame:
    """Per partition month of ``year``: rows whose normalised pickup/dropoff lies outside that month.

    Bounds are the UTC calendar month named by the partition. A NULL time is
    neither inside nor outside. One scan and one small aggregation.
    """
    norm = normalize_trips(partition_filter(trips, year))
    start, end = _partition_month_bounds()
    p_out = outside(F.col(PICKUP), start, end)
    d_out = outside(F.col(DROPOFF), start, end)
    return (
        norm.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(p_out).alias("pickup_outside"),
            F.count_if(d_out).alias("dropoff_outside"),
            F.count_if(p_out | d_out).alias("either_outside"),
            F.count_if(p_out & d_out).alias("both_outside"),
        )
        .orderBy("month")
    )


def flag_out_of_bounds(trips: DataFrame, ts_start: dt.datetime, ts_end: dt.datetime) -> DataFrame:
    """Attach one ``(ts_start, ts_end)`` pair to every row and flag times outside it.

    The bounds are literals, so the one-row side folds into the projection
    instead of being joined. A NULL time gives a NULL flag.
    """
    start = F.lit(ts_start).cast("timestamp")
    end = F.lit(ts_end).cast("timestamp")
    return trips.select(
        "*",
        start.alias("ts_start"),
        end.alias("ts_end"),
        outside(F.col(PICKUP), start, end).alias("bad_pickup"),
        outside(F.col(DROPOFF), start, end).alias("bad_dropoff"),
    )


def month_bounds(year: str, month: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC start of a partition month and of the month after it."""
    y, m = int(year), int(month)
    start = dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def preview(trips: DataFrame, year: str, month: str, n: int = 10) -> DataFrame:
    """Any ``n`` normalised rows of one partition with both times as ``yyyy-MM-dd HH:mm:ss`` text."""
    norm = normalize_trips(partition_filter(trips, year, month))
    fmt = "yyyy-MM-dd HH:mm:ss"
    return norm.select(
        F.date_format(PICKUP, fmt).alias("pickup"), F.date_format(DROPOFF, fmt).alias("dropoff")
    ).limit(n)


def zone_hourly_demand(trips: DataFrame, year: str, month: str) -> DataFrame:
    """Trips and mean fare per pickup zone and UTC hour of the normalised pickup, for one partition.

    Rows whose normalised pickup is NULL are left out. A partial aggregate runs
    before the shuffle, so a zone holding a large share of trips does not load
    one task with its rows.
    """
    norm = normalize_trips(partition_filter(trips, year, month)).where(F.col(PICKUP).isNotNull())
    return (
        norm.groupBy(F.col("PULocationID").alias("zone"), F.date_trunc("hour", PICKUP).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"))
        .orderBy("zone", "hour")
    )


def route_travel_times(normalized: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Trips, median and 95th percentile travel seconds per pickup and dropoff zone, for trips that end after they start.

    Percentiles are durations that occur, off by at most 1 / ``accuracy`` of the
    route's trips in rank; they are merged from fixed-size summaries, so a busy
    route never gathers in one task.
    """
    seconds = F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)
    ridden = normalized.where((F.col(DROPOFF) > F.col(PICKUP)) & F.col("DOLocationID").isNotNull())
    times = ridden.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx(seconds, [0.5, 0.95], accuracy).alias("at"))
    return times.select("PULocationID", "DOLocationID", "trips", F.col("at")[0].alias("median_s"), F.col("at")[1].alias("p95_s"))


def trips_under_way(normalized: DataFrame) -> DataFrame:
    """Per UTC hour with a trip under way: trips started, the most trips at one moment, and the first such moment.

    A trip counts from its pickup up to, but not including, its dropoff; trips
    without both times in order are left out. Trips are first summed up per
    second, so the windows run over at most 3,600 rows an hour and, for what one
    hour hands to the next, over one row an hour of the time span.
    """
    ridden = normalized.where(F.col(DROPOFF) > F.col(PICKUP))
    ends = F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
                   F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))
    moments = ridden.select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started")) \
        .withColumn("hour", F.date_trunc("hour", "at"))

    order = Window.orderBy("hour")
    hour = F.expr("interval 1 hour")
    sums = moments.groupBy("hour").agg(F.sum("change").alias("change")).select(
        F.col("hour").alias("first"), F.coalesce(F.lead("hour").over(order) - hour, "hour").alias("last"),
        F.sum("change").over(order).alias("after"), "change")
    # What earlier hours leave on the road stands at the start of each hour, hours without any pickup or dropoff included.
    carried = sums.select("first", "after", "change", F.explode(F.sequence("first", "last", hour)).alias("hour")).select(
        "hour", F.col("hour").alias("at"), F.when(F.col("hour") == F.col("first"), F.col("after") - F.col("change")).otherwise(F.col("after")).alias("change"),
        F.lit(0).alias("started"))
    steps = moments.select("hour", "at", "change", "started").union(carried).groupBy("hour", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"))
    under_way = steps.withColumn("n", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    return under_way.groupBy("hour").agg(F.sum("started").alias("started"), F.max("n").alias("peak_trips"),
                                         F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_at")).where("peak_trips > 0")
