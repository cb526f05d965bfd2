"""Readers and simple counts: typed scans, JSON scans, generic table scans, rule filters."""

import os

from lantern.operators import sensors as S
from lantern.operators import trips
from lantern.session import run_folder
from lantern.sources import landing, tables
from lantern.sources.store import table_scan
from sensor_rows import at, messages, payload


def test_parquet_scan_keeps_partition_strings(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    dst = f"{run_folder(spark, 'test_scan')}/trips"
    landing.partitioned_ingest(tables.read_trips(spark, root), dst, "2019", ["01"])
    typed = tables.parquet_scan(spark, f"{dst}/year=2019/month=01", tables.RAW_TRIP_SCHEMA, base_path=dst)
    months = {r.month for r in typed.select("month").distinct().collect()}
    assert months == {"01"} and dict(typed.dtypes)["year"] == "string"


def test_json_and_generic_scans(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    folder = run_folder(spark, "test_json_scan")
    summary = tables.read_summary(spark, root)
    summary.write.partitionBy("year").json(f"{folder}/summary")
    back = tables.json_scan(spark, f"{folder}/summary", tables.SUMMARY_SCHEMA)
    assert back.count() == summary.count()
    assert table_scan(spark, tables.table_path(root, "served_summary")).count() == summary.count()


def test_row_count(spark, data_root):
    trips_df = tables.read_trips(spark, os.path.join(data_root, "sf0.001"))
    total = trips.row_count(trips_df).first().n_rows
    y2019 = trips.row_count(trips_df, "year = '2019'").first().n_rows
    assert total == trips_df.count() and 0 < y2019 <= total


def test_rule_filters(spark):
    ts = "2026-05-01T12:00:00Z"
    rows = messages(spark, [
        (payload("a", ts, -50.1, 0.0), at(12)),
        (payload("b", ts, "NaN", -0.01), at(12)),
        (payload("e", ts, float("nan")), at(12)),  # a bare NaN, which isn't JSON
        (payload("c", ts, 150.0, None), at(12)),
        (payload(None, ts), at(12)),
        ("", at(12)),
    ])
    d = S.decode_events(rows)
    assert sorted(r.device_id for r in S.invalid_temperature(d).collect()) == ["a", "b"]
    assert [r.device_id for r in S.invalid_vibration(d).collect()] == ["b"]
    assert S.missing_key(d).count() == 3 and S.corrupt_json(d).count() == 2
