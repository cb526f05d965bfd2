"""Hand-worked trip cases: time guard, quality rules, monthly summary and month audit."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lantern.operators import documents as D
from lantern.operators import rules, trips
from lantern.sources.tables import RAW_TRIP_SCHEMA

UTC = dt.timezone.utc


def us(text):
    if text is None:
        return None
    t = dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


# (month, pickup, dropoff, passengers, distance, fare, total); made-up rows covering each boundary.
ROWS = [
    ("01", "2019-01-01 12:10:00", "2019-01-01 12:20:00", 1, 2.0, 7.0, 10.0),
    ("01", "2019-01-15 08:00:00.100", "2019-01-15 08:00:00.900", 1, 300.0, 1000.0, 20.0),
    ("01", "2018-12-31 23:50:00", "2019-01-01 00:05:00", None, -0.1, 7.5, 30.0),
    ("01", "2019-01-31 23:55:00", "2019-02-01 00:00:00", 2, 300.1, -1.0, None),
    ("01", "2030-01-01 00:00:01", "2019-01-10 00:00:00", 2, None, None, 40.0),
    ("01", "2000-01-01 00:00:00", "2030-01-01 00:00:00", None, 1.0, 1000.01, 50.0),
    ("02", "2019-02-01 04:59:59", None, 1, 1.0, 5.0, 6.0),
    ("01", None, "2019-01-20 00:00:00", 1, 1.0, 5.0, 15.0),
]


def raw_trips(spark):
    data = [
        (None, us(p), us(d), pax, dist, None, None, 132, None, None, fare, None, None, None, None, None, total,
         None, "2019", month)
        for month, p, d, pax, dist, fare, total in ROWS
    ]
    return spark.createDataFrame(data, RAW_TRIP_SCHEMA)


def test_time_guard_keeps_bounds_and_nulls_outside(spark):
    norm = trips.normalize_trips(raw_trips(spark)).collect()
    assert norm[5]["tpep_pickup_datetime"] == dt.datetime(2000, 1, 1)
    assert norm[5]["tpep_dropoff_datetime"] == dt.datetime(2030, 1, 1)
    assert norm[4]["tpep_pickup_datetime"] is None
    assert norm[1]["tpep_pickup_datetime"] == norm[1]["tpep_dropoff_datetime"]


def test_quality_report(spark):
    norm = trips.normalize_trips(raw_trips(spark))
    got = [(r.ord, r.metric, r.value) for r in rules.quality_report(norm, rules.trip_rules()).orderBy("ord").collect()]
    assert got == [
        (1, "accuracy.bad_time_order", 1),
        (2, "validity.bad_trip_distance", 2),
        (3, "validity.bad_fare_amount", 2),
        (4, "completeness.missing_pickup_ts", 2),
        (5, "completeness.missing_dropoff_ts", 1),
        (6, "completeness.missing_pax", 2),
        (7, "violations_total", 10),
    ]


def test_rule_hits_agree_with_report(spark):
    norm = trips.normalize_trips(raw_trips(spark))
    hits = {r.metric: r["count"] for r in rules.rule_hits(norm, rules.trip_rules()).groupBy("metric").count().collect()}
    report = {r.metric: r.value for r in rules.quality_report(norm, rules.trip_rules()).collect()}
    assert all(report[m] == n for m, n in hits.items())
    assert sum(hits.values()) == report["violations_total"]


def test_report_on_empty_input_is_zero(spark):
    empty = trips.normalize_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA))
    assert {r.value for r in rules.quality_report(empty, rules.trip_rules()).collect()} == {0}


def test_monthly_summary(spark):
    got = [(r.month, r.passenger_count, r.avg_total_amount, r.n_trips)
           for r in trips.monthly_summary(raw_trips(spark)).collect()]
    assert got == [
        (1, Decimal("-1.00"), Decimal("40.0000"), 2),
        (1, Decimal("1.00"), Decimal("15.0000"), 3),
        (1, Decimal("2.00"), Decimal("40.0000"), 2),
        (2, Decimal("1.00"), Decimal("6.0000"), 1),
    ]


def test_out_of_month_audit_january(spark):
    row = trips.out_of_month_audit(raw_trips(spark)).where("month = '01'").first()
    assert (row.total_rows, row.pickup_outside, row.dropoff_outside, row.either_outside, row.both_outside) == (
        7, 2, 2, 3, 1)
    assert row.either_outside == row.pickup_outside + row.dropoff_outside - row.both_outside


def test_out_of_bounds_flags_null_time_gives_null_flag(spark):
    norm = trips.normalize_trips(trips.partition_filter(raw_trips(spark), "2019", "01"))
    flags = trips.flag_out_of_bounds(norm, *trips.month_bounds("2019", "01")).collect()
    assert flags[-1]["bad_pickup"] is None
    assert [f["bad_pickup"] for f in flags[:6]] == [False, False, True, False, None, True]


def test_nested_backfill_bucket_and_trip_id(spark):
    docs = D.backfill_nested(D.nest_trips(raw_trips(spark)))
    first = docs.first()
    assert first["meta"]["time_bucket"] == dt.datetime(2019, 1, 1, 12, 0)
    assert first["trip_id"] == "2019-01-01T12:10:00.000Z:132:na:7"
    # A NULL pickup keeps both fields NULL.
    last = docs.collect()[-1]
    assert last["trip_id"] is None and last["meta"]["time_bucket"] is None


def test_nested_pickup_keeps_milliseconds_without_guard(spark):
    docs = D.nest_trips(raw_trips(spark)).collect()
    assert docs[1]["pickup"]["time"] == dt.datetime(2019, 1, 15, 8, 0, 0, 100000)
    assert docs[4]["pickup"]["time"] == dt.datetime(2030, 1, 1, 0, 0, 1)


def test_sentinel_round_trip(spark):
    df = spark.createDataFrame([(None,), (-1,), (3,)], "p int")
    enc = df.select(trips.encode_sentinel(F.col("p")).alias("p"))
    dec = enc.select(trips.decode_sentinel(F.col("p")).alias("p"))
    assert [r.p for r in dec.collect()] == [None, None, 3]
