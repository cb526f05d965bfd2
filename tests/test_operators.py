"""Smaller operators: time parsing with a source zone, filters, single-field backfills, checks and gates."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lantern.functions.text import number_text
from lantern.functions.time import epoch_to_timestamp, to_utc
from lantern.operators import documents as D
from lantern.operators import rules, sensors
from lantern.plans import warehouse
from sensor_rows import at, messages, payload


def test_to_utc_labels_naive_text_with_source_zone(spark):
    df = spark.createDataFrame([("2019-07-01 10:00:00",), ("2019-07-01T10:00:00-05:00",), ("n/a",)], "t string")
    utc = [r.u for r in df.select(to_utc(F.col("t")).alias("u")).collect()]
    ny = [r.u for r in df.select(to_utc(F.col("t"), "America/New_York").alias("u")).collect()]
    assert utc == [dt.datetime(2019, 7, 1, 10), dt.datetime(2019, 7, 1, 15), None]
    assert ny == [dt.datetime(2019, 7, 1, 14), dt.datetime(2019, 7, 1, 15), None]


def test_epoch_guard_truncates_toward_zero(spark):
    df = spark.createDataFrame([(946684800999999,), (946684799999999,), (-1,), (None,)], "us bigint")
    got = [r.t for r in df.select(epoch_to_timestamp(F.col("us")).alias("t")).collect()]
    assert got == [dt.datetime(2000, 1, 1), None, None, None]


def test_number_text(spark):
    df = spark.createDataFrame([(7.0,), (27.1,), (1e7,), (-5.0,), (None,)], "x double")
    assert [r.t for r in df.select(number_text(F.col("x")).alias("t")).collect()] == [
        "7", "27.1", "10000000", "-5", None]


def _docs(spark, bodies):
    rows = [(f"{i:024x}", json.dumps(b)) for i, b in enumerate(bodies)]
    return D.parse_documents(spark.createDataFrame(rows, "doc_id string, body string"))


def test_range_and_tag_filters(spark):
    d = _docs(spark, [
        {"pickup": {"time": {"$date": "2019-01-31T23:59:59.999Z"}}, "meta": {"year": 2019, "month": 1}},
        {"pickup": {"time": {"$date": "2019-02-01T00:00:00.000Z"}}, "meta": {"partition": {"year": "2019", "month": "02"}}},
        {"pickup": {"time": "2019-01-10 00:00:00"}, "meta": {"year": "2019", "month": "01"}},
    ])
    jan = D.time_range_filter(d, "$.pickup.time", dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))
    assert jan.count() == 1
    assert D.partition_meta_filter(d, 2019, 1).count() == 2


def test_single_field_backfills(spark):
    d = _docs(spark, [{"pickup": {"time": {"$date": "2019-01-01T12:10:00.000Z"}, "location_id": 1}}])
    window = (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))
    only_tb = json.loads(D.backfill_time_bucket(d, *window).first().body)
    only_id = json.loads(D.backfill_trip_id(d, *window).first().body)
    assert "trip_id" not in only_tb and only_tb["meta"]["time_bucket"]
    assert "meta" not in only_id and only_id["trip_id"] == "2019-01-01T12:10:00.000Z:1:na:na"


def test_check_counts_and_gate(spark):
    df = spark.createDataFrame(
        [(1, 2, 5.0, 10.0, 1), (3, 3, float("nan"), -1.0, None), (None, 1, 1.0, 1.0, 2)],
        "tpep_pickup_datetime int, tpep_dropoff_datetime int, trip_distance double, fare_amount double, "
        "passenger_count int",
    )
    assert tuple(rules.check_time_order(df).first()) == (1,)
    assert tuple(rules.check_ranges(df).first()) == (1, 1)
    assert tuple(rules.check_completeness(df).first()) == (1, 0, 1)
    report = rules.quality_report(df, rules.trip_rules())
    verdict = rules.quality_gate(report, threshold=4).first()
    assert (verdict.violations_total, verdict.passed) == (5, False)
    assert rules.quality_gate(report, threshold=5).first().passed


def test_null_temperature_can_be_kept(spark):
    rows = messages(spark, [(payload("a", "2026-05-01T12:00:00Z", None), at(12))])
    deduped = sensors.dedup_events(sensors.decode_events(rows))
    assert sensors.clean_events(deduped).count() == 0
    assert sensors.clean_events(deduped, keep_null_temperature=True).count() == 1


def test_route_times_lie_at_their_ranks(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rides = warehouse.normalized_trips(spark, root).where("tpep_dropoff_datetime > tpep_pickup_datetime and DOLocationID is not null")
    rides = rides.selectExpr("PULocationID", "DOLocationID", "unix_timestamp(tpep_dropoff_datetime) - unix_timestamp(tpep_pickup_datetime) s")
    routes = warehouse.route_travel_times(spark, root)
    ranks = rides.join(routes, ["PULocationID", "DOLocationID"]).groupBy("PULocationID", "DOLocationID", "trips").agg(
        *[F.expr(f"avg(cast(s {sign} {c} as int))").alias(f"{c}_{name}") for c in ("median_s", "p95_s") for sign, name in (("<=", "to"), ("<", "below"))],
        F.count("*").alias("n")).collect()
    assert sum(r.n for r in ranks) == rides.count()
    for r in ranks:
        assert r.trips == r.n and r.median_s_to >= 0.49 and r.median_s_below <= 0.51 and r.p95_s_to >= 0.94 and r.p95_s_below <= 0.96
