"""Landing, table declaration, inventory and clustered layout: reruns and laws."""

import os

import pytest
from pyspark.sql import functions as F

from lantern.plans import documents, warehouse
from lantern.session import run_folder
from lantern.sources import landing
from lantern.sources.tables import read_trips
from pyspark.sql import types as T


def test_landing_replaces_only_supplied_months(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    trips = read_trips(spark, root)
    dst = f"{run_folder(spark, 'test_landing')}/trips"
    landing.partitioned_ingest(trips, dst, "2019", ["01", "02"])
    landing.partitioned_ingest(trips, dst, "2019", ["02", "03"])
    landing.partitioned_ingest(trips, dst, "2019", ["02", "03"])
    landed = landing.read_landed(spark, dst)
    want = trips.where("year = '2019' and month in ('01', '02', '03')")
    assert landed.count() == want.count()
    assert landed.exceptAll(want).count() == 0
    assert dict(landed.dtypes)["month"] == "string"


def test_inventory_flags_missing_months(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    dst = f"{run_folder(spark, 'test_inventory')}/trips"
    landing.partitioned_ingest(read_trips(spark, root), dst, "2019", ["01", "03"])
    inv = {r.month: r for r in landing.partition_inventory(spark, dst, "2019").collect()}
    assert len(inv) == 12
    assert not inv["01"].missing and inv["01"].n_files > 0 and inv["01"].n_bytes > 0
    assert inv["02"].missing and inv["02"].n_files == 0


def test_declared_table_counts_every_row(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    listed = warehouse.trip_table_declare(spark, root, table="trips_declare_test")
    assert listed.count() == read_trips(spark, root).select("year", "month").distinct().count()
    again = warehouse.trip_table_declare(spark, root, table="trips_declare_test")
    assert again.count() == listed.count()
    assert spark.table("trips_declare_test").count() == read_trips(spark, root).count()


def test_clustered_layout_narrows_file_ranges(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    laid = warehouse.trip_clustered_layout(spark, root, n_files=8)
    per_file = laid.groupBy(F.col("_metadata.file_path")).agg(
        F.min("PULocationID").alias("lo"), F.max("PULocationID").alias("hi"))
    spans = [r.hi - r.lo for r in per_file.collect()]
    assert len(spans) >= 4 and sum(spans) <= 265
    assert laid.count() == read_trips(spark, root).where("year = '2019'").count()


def test_gate_fails_on_dirty_trips_and_skips_the_load(spark, data_root):
    status = warehouse.gated_summary_load(spark, os.path.join(data_root, "sf0.001")).orderBy("ord").collect()
    assert [(r.stage, r.status) for r in status] == [
        ("source_gate", "failed"), ("load", "skipped"), ("target_gate", "skipped")]
    assert status[0].value > 0 and status[1].value is None


def test_gate_passes_with_a_high_threshold(spark, data_root):
    status = warehouse.gated_summary_load(spark, os.path.join(data_root, "sf0.001"), threshold=10**9)
    rows = {r.stage: r for r in status.collect()}
    assert rows["source_gate"].status == "passed" and rows["load"].status == "done"
    assert rows["target_gate"].status in ("passed", "failed") and rows["target_gate"].value is not None


def test_plans_prune_partitions_and_avoid_python(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    plan = warehouse.monthly_summary(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2019)]" in plan
    assert "ReadSchema: struct<passenger_count:int,total_amount:double,year:string,month:string>" in plan
    for job in (warehouse.trip_quality_report, warehouse.out_of_month_audit):
        text = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text


def test_command_line_fails_on_a_failed_gate(spark, data_root):
    from lantern.__main__ import jobs, main

    assert {"monthly_summary", "gated_summary_load", "sensor_stream_restart"} <= set(jobs())
    root = os.path.join(data_root, "sf0.001")
    assert main(["source_quality_gate", root]) == 2
    assert main(["monthly_summary", root]) == 0


def test_csv_landing_keeps_line_breaks(spark, tmp_path):
    from lantern.sources.landing import csv_ingest
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("site", T.StringType()), T.StructField("n", T.IntegerType())])
    (tmp_path / "in.csv").write_text('site,n\n"two\nlines",1\nplain,2\n')
    landed = csv_ingest(spark, f"file://{tmp_path}/in.csv", f"file://{tmp_path}/landed", schema)
    assert sorted((r.site, r.n) for r in landed.collect()) == [("plain", 2), ("two\nlines", 1)]


def test_sync_adds_each_missing_trip_once(spark, data_root, tmp_path):
    from lantern.operators import documents as D
    from lantern.plans.documents import sync_trips
    from lantern.sources.tables import read_trips

    trips, store = read_trips(spark, f"{data_root}/sf0.001"), str(tmp_path / "store")
    every = D.backfill_nested(D.nest_trips(trips)).where("trip_id IS NOT NULL")
    D.backfill_nested(D.nest_trips(trips.where("month = '01'"))).write.parquet(store)
    before = spark.read.parquet(store)
    held, n = {r[0] for r in before.select("trip_id").distinct().collect()}, before.count()
    counts = {r[0]: r[1] for r in every.groupBy("trip_id").count().collect()}
    added = {r[0]: r[1] for r in sync_trips(spark, trips, store).collect()}
    assert added == {k: c for k, c in counts.items() if k not in held} and added
    assert spark.read.parquet(store).count() == n + len(added)
    assert sync_trips(spark, trips, store).count() == 0


def test_a_production_line_is_read_from_its_own_folders(spark, tmp_path):
    from lantern.operators.sensors import CURATED_SCHEMA
    from lantern.plans.sensors import read_line_store, write_line_store

    # Sites made up for the test: different case, empty, null, digits, too long for a folder name.
    sites = ["Lyon", "lyon", "", None, "007", "é/" * 200]
    rows = spark.createDataFrame([(f"d{i}", None, 1.0, None, None, s, "L1", None, None, None) for i, s in enumerate(sites)], CURATED_SCHEMA)
    rows = rows.selectExpr("* EXCEPT (event_ts, event_date)", "timestamp'2026-05-01 23:10:00' event_ts", "date'2026-05-01' event_date")
    write_line_store(rows, str(tmp_path / "lines"))
    back = read_line_store(spark, str(tmp_path / "lines"))
    assert {r.device_id: (r.site, r.event_hour) for r in back.collect()} == {f"d{i}": (s, 23) for i, s in enumerate(sites)}
    one = read_line_store(spark, str(tmp_path / "lines"), site="lyon")
    assert [r.device_id for r in one.collect()] == ["d1"]
    files = spark.read.parquet(str(tmp_path / "lines")).selectExpr("_metadata.file_path path", "device_id")
    assert files.select("path").distinct().count() == len(sites)


def test_jobs_write_to_named_targets_again(spark, data_root, tmp_path):
    from lantern.plans import documents, warehouse

    root, rows = f"{data_root}/sf0.001", lambda df: sorted(map(str, df.collect()))
    store, target = str(tmp_path / "documents"), str(tmp_path / "summary")
    once = documents.trip_document_load(spark, root, store).count()
    assert documents.trip_document_load(spark, root, store).count() == 2 * once > 0
    first = rows(warehouse.summary_upsert(spark, root, target=target))
    assert rows(warehouse.summary_upsert(spark, root, target=target)) == first
    again = warehouse.monthly_delivery_load(spark, root, landed=str(tmp_path / "trips"), target=target)
    assert again.where("inserted_keys > 0").count() == 0
    assert rows(spark.read.parquet(target)) == rows(warehouse.summary_upsert(spark, root, target=target).select(spark.read.parquet(target).columns))


def test_csv_values_come_back_as_they_were(spark, tmp_path):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    text = 'a,b,c\n"say ""hi""","a,""b"",c",next\n"",, x \n"back\\",\\,"\\"""\n'
    want = {('say "hi"', 'a,"b",c', "next"), ("", None, " x "), ("back\\", "\\", '\\"')}
    for name, more, extra in (("plain", "", set()), ("broken", '"1\n""2",,\n', {('1\n"2', None, None)})):
        (tmp_path / f"{name}.csv").write_text(text + more)
        landed = landing.csv_ingest(spark, f"file://{tmp_path}/{name}.csv", f"file://{tmp_path}/{name}", schema)
        assert {tuple(r) for r in landed.collect()} == want | extra


def test_declared_table_shows_trips_landed_later(spark, data_root, tmp_path):
    trips = read_trips(spark, os.path.join(data_root, "sf0.001")).limit(50)
    table = f"trips_{os.path.basename(tmp_path)}".replace("-", "_")
    for n in (1, 2):
        root = f"file://{tmp_path}/{n}"
        for _ in range(n):
            trips.write.mode("append").parquet(f"{root}/taxi_trips.parquet")
        warehouse.trip_table_declare(spark, root, table)
        assert spark.table(table).count() == n * 50
    spark.sql(f"DROP TABLE {table}")


def test_preview_shows_rows_of_its_partition(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    shown = warehouse.partition_preview(spark, root, "2019", "03", n=7)
    held = warehouse.normalized_trips(spark, root).where("year = '2019' and month = '03'")
    times = [F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")]
    assert shown.count() == 7 and shown.exceptAll(held.select(*times)).count() == 0


def test_repaired_summary_accounts_for_every_row(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    repaired = warehouse.served_summary_repair(spark, root, f"file://{tmp_path}/repair")
    aside = spark.read.parquet(f"file://{tmp_path}/repair/set_aside")
    served = warehouse.read_summary(spark, root)
    # Served rows that aren't set aside are exactly the repaired ones and their copies.
    left = served.exceptAll(aside.select(served.columns))
    assert left.count() == served.count() - aside.count() and left.distinct().exceptAll(repaired).count() == 0 == repaired.exceptAll(left).count()
    assert aside.where("array_contains(reasons, 'conflicting_values')").count() > 1
    assert warehouse.summary.repair(repaired).where("size(reasons) > 0 or copies > 1").count() == 0


def test_document_table_shows_the_latest_documents(spark, tmp_path):
    # Made-up documents: one whole, one with values that fit no column, one that is empty.
    bodies = ['{"pickup": {"time": {"$date": "2019-01-05T10:11:12Z"}, "location_id": 132, "loc": {"type": "Point", "coordinates": [-73.5, 40]}},'
              ' "dropoff": {"time": "2019-01-05 10:20:00", "location_id": 7.0}, "passenger_count": 2, "fare_amount": 7.5, "meta": {"year": 2019, "month": 1}}',
              '{"pickup": {"location_id": "132", "loc": {"coordinates": [1, "2"]}}, "passenger_count": 1.5, "fare_amount": "7", "meta": {"year": 2019}}', "{}"]
    table = f"documents_{os.path.basename(tmp_path)}".replace("-", "_")
    for n in (1, 3):
        spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies[:n])], "doc_id string, body string").write.parquet(f"{tmp_path}/{n}/trip_documents.parquet")
        shown = documents.document_trip_table(spark, f"file://{tmp_path}/{n}", table, f"file://{tmp_path}/store")
        assert shown.count() == n == spark.table(table).count()
    first, *others = shown.orderBy("doc_id").collect()
    assert first[3:9] == (132, 7, 2, 7.5, -73.5, 40.0) and first[11:] == ("2019", "01")
    assert str(first.dropoff_time) == "2019-01-05 10:20:00" and first.trip_id == "2019-01-05T10:11:12.000Z:132:7:7.5"
    assert all(value is None for row in others for value in row[1:])
    spark.sql(f"DROP TABLE {table}")
