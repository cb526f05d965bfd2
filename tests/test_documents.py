"""Trip documents: type reading, time parsing, backfill text rewrite, reruns, resume and counting laws."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lantern.operators import documents as D
from lantern.plans import documents as P
from lantern.session import run_folder

UTC = dt.timezone.utc


def docs(spark, bodies):
    rows = [(f"{i:024x}", b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return D.parse_documents(spark.createDataFrame(rows, "doc_id string, body string"))


def date(text):
    return {"$date": text}


# Made-up documents covering each pickup type and tag form.
BODIES = [
    {"pickup": {"time": date("2019-01-01T12:10:00.000Z"), "location_id": 132}, "dropoff": {"location_id": None},
     "fare_amount": 7.0, "meta": {"partition": {"year": "2019", "month": "01"}}},
    {"pickup": {"time": "2019-01-05 10:11:12", "location_id": 5}, "fare_amount": 27.1,
     "meta": {"year": 2019, "month": 1}},
    {"pickup": {"time": "2019-01-19T11:14:59-05:00"}, "meta": {"year": "2019", "month": "01"}},
    {"pickup": {"time": None}, "meta": {"year": "2019", "month": "1x"}},
    {"pickup": {}, "meta": {}},
    {"pickup": {"time": "31/01/2019 25:61"}},
    {"pickup": {"time": "0000-00-00 00:00:00"}},
    {"pickup": {"time": date("2019-01-31T23:59:59.999Z"), "location_id": 7}, "dropoff": {"location_id": 9},
     "fare_amount": 1e7, "trip_id": None, "meta": {"time_bucket": None}},
]


def test_type_names_and_tags(spark):
    d = docs(spark, BODIES)
    y, m = D.tag()
    got = d.select(D.pickup_type().alias("t"), y.alias("y"), m.alias("m")).collect()
    assert [r.t for r in got] == ["date", "string", "string", "null", "missing", "string", "string", "date"]
    assert [(r.y, r.m) for r in got][:5] == [(2019, 1), (2019, 1), (2019, 1), (2019, None), (None, None)]


def test_time_text_to_utc(spark):
    got = D.time_to_utc_columns(docs(spark, BODIES)).orderBy("doc_id").collect()
    assert got[0].pickup_time == dt.datetime(2019, 1, 1, 12, 10)
    assert got[1].pickup_time == dt.datetime(2019, 1, 5, 10, 11, 12)
    assert got[2].pickup_time == dt.datetime(2019, 1, 19, 16, 14, 59)
    assert [r.pickup_time for r in got[3:7]] == [None, None, None, None]


def test_backfill_inserts_fields_and_keeps_the_rest(spark):
    d = docs(spark, BODIES)
    start, end = D.extent_window(d)
    assert start == dt.datetime(2019, 1, 1) and end == dt.datetime(2019, 2, 1, 23, 59, 59, 999000)
    out = D.backfill(d, start, end).orderBy("doc_id").collect()
    first = json.loads(out[0].body)
    assert first["trip_id"] == "2019-01-01T12:10:00.000Z:132:na:7"
    assert first["meta"]["time_bucket"] == {"$date": "2019-01-01T12:00:00.000Z"}
    assert first["meta"]["partition"] == {"year": "2019", "month": "01"}
    assert {k: v for k, v in first.items() if k not in ("trip_id", "meta")} == {
        k: v for k, v in BODIES[0].items() if k != "meta"}
    # Present fields, even explicit nulls, are never changed.
    last = out[-1]
    assert last.body == json.dumps(BODIES[-1]) and last.trip_id is None and last.time_bucket is None
    # Documents without a dated pickup stay as they were.
    assert [r.body for r in out[1:7]] == [json.dumps(b) for b in BODIES[1:7]]


def test_backfill_adds_meta_when_absent_and_fills_empty_meta(spark):
    d = docs(spark, [{"pickup": {"time": date("2019-03-01T00:30:00.000Z")}, "fare_amount": 10000000.0},
                     {"pickup": {"time": date("2019-03-01T01:30:00.000Z")}, "meta": {}}])
    out = D.backfill(d, dt.datetime(2019, 3, 1), dt.datetime(2019, 4, 1)).orderBy("doc_id").collect()
    a, b = json.loads(out[0].body), json.loads(out[1].body)
    assert a["meta"] == {"time_bucket": {"$date": "2019-03-01T00:00:00.000Z"}}
    assert a["trip_id"] == "2019-03-01T00:30:00.000Z:na:na:10000000"
    assert b["meta"] == {"time_bucket": {"$date": "2019-03-01T01:00:00.000Z"}}


def test_backfill_finds_only_the_documents_own_meta(spark):
    bodies = [  # made-up bodies: each "meta" but the document's own must stay as it is
        '{"note": {"meta": {"a": 7.0}}, "text": "\\"meta\\": {", "list": [{"meta": {}}], %s, "meta" : {"b": 1.50}}\n',
        '{%s, "meta": null, "last": 7.0}',
        '{%s, "meta": "kept"} \n',
        '{"note": {"meta": {"a": 7.0}}, %s}',
        '{"meta": { }, %s}',
    ]
    pickup = '"pickup": {"time": {"$date": "2019-03-01T01:30:00.000Z"}}'
    rows = [(str(i), b % pickup) for i, b in enumerate(bodies)]
    bucket = {"$date": "2019-03-01T01:00:00.000Z"}
    once = D.backfill(D.parse_documents(spark.createDataFrame(rows, "doc_id string, body string"))).select("doc_id", "body")
    found = [r.body for r in once.orderBy("doc_id").collect()]
    for (_, before), after, meta in zip(rows, found, [{"b": 1.5, "time_bucket": bucket}, {"time_bucket": bucket}, "kept",
                                                      {"time_bucket": bucket}, {"time_bucket": bucket}]):
        assert json.loads(after) == json.loads(before) | {"meta": meta, "trip_id": "2019-03-01T01:30:00.000Z:na:na:na"}
    assert '"b": 1.50' in found[0] and '"last": 7.0' in found[1]
    assert [r.body for r in D.backfill(D.parse_documents(once)).orderBy("doc_id").collect()] == found


def test_backfill_reaches_meta_behind_fields_of_any_depth(spark):
    deep = '{"a": [' * 50 + '"} \\" \\"meta\\": {", {"meta": {}}' + "]}" * 50
    pickup = '"pickup": {"time": {"$date": "2019-01-01T12:34:56Z"}}'
    cases = {'{"year": 1}': ', "year": 1}', "{}": "}", "null": "}", '"text"': None, "[1]": None}
    bodies = [f'{{{pickup}, "note": "meta", "x": {deep}, "meta" : {meta}, "y": 1}}' for meta in cases]
    docs = D.parse_documents(spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, body string"))
    found = D.backfill_time_bucket(docs, None, None).orderBy("doc_id").collect()
    bucket = '{"time_bucket": {"$date": "2019-01-01T12:00:00.000Z"}'
    for row, body, (meta, rest) in zip(found, bodies, cases.items()):
        assert row.body == (body if rest is None else body.replace(f'"meta" : {meta}', f'"meta" : {bucket}{rest}'))


def test_backfill_rerun_changes_nothing(spark, data_root):
    d = P.read_documents(spark, os.path.join(data_root, "sf0.001"))
    start, end = D.extent_window(d)
    store = f"{run_folder(spark, 'test_rerun')}/documents"
    D.backfill(d, start, end).select("doc_id", "body").write.parquet(store)
    once = spark.read.parquet(store)
    again = D.backfill(D.parse_documents(once), start, end)
    assert again.where("tb_filled or id_filled").count() == 0
    joined = once.select("doc_id", F.col("body").alias("b1")).join(again.select("doc_id", "body"), "doc_id")
    assert joined.where("b1 != body").count() == 0
    assert once.where(F.try_parse_json("body").isNull()).count() == 0


def test_report_filled_equals_missing_and_totals(spark, data_root):
    report = P.backfill_report(spark, os.path.join(data_root, "sf0.001")).collect()
    months, total = report[:-1], report[-1]
    assert total.month_start is None
    assert all(r.tb_filled == r.tb_missing and r.id_filled == r.id_missing for r in report)
    assert total.total == sum(r.total for r in months)


def test_resume_equals_one_run(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    resumed = P.document_backfill_resume(spark, root, stop_after=2)
    straight = P.document_backfill(spark, root)
    assert resumed.exceptAll(straight).count() == 0 and straight.exceptAll(resumed).count() == 0


def test_resume_skips_finished_months(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    d = P.read_documents(spark, root)
    start, end = D.extent_window(d)
    work = run_folder(spark, "test_resume")
    assert P.backfill_by_month(spark, d, work, start, end, stop_after=1) is False
    local = work.removeprefix("file:")
    first_done = sorted(os.listdir(f"{local}/filled"))
    before = {p: os.path.getmtime(os.path.join(local, "filled", p)) for p in first_done}
    assert P.backfill_by_month(spark, d, work, start, end) is True
    assert all(os.path.getmtime(os.path.join(local, "filled", p)) == t for p, t in before.items())


def test_reconciliation_law(spark, data_root):
    for folder in ("sf0.001", "odd"):
        row = P.document_reconciliation(spark, os.path.join(data_root, folder)).first()
        assert row.tagged == row.date_in_range + row.excluded
        assert row.excluded == row.date_out_of_range + row.non_date
        assert row.missing <= row.non_date


def test_store_build_repeats_ids_of_repeated_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    built = P.document_store_build(spark, root)
    assert built.count() == spark.read.parquet(os.path.join(root, "taxi_trips.parquet")).count()
    assert built.where("pickup.time is not null and trip_id is null").count() == 0
    assert built.where("pickup.time is null and (trip_id is not null or meta.time_bucket is not null)").count() == 0


def test_clustered_layout_keeps_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    laid = P.document_clustered_layout(spark, root)
    filled = D.backfill(P.read_documents(spark, root)).select("doc_id", "body")
    assert laid.count() == filled.count()
    assert laid.exceptAll(filled).count() == 0


def test_clustered_lookups_read_few_files_of_even_size(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(f"{P.cluster_documents(spark, root, 64)}/by_zone_time")
    sizes = [r["count"] for r in files.groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) <= 2 * sum(sizes) / len(sizes)
    lookups = D.files_per_lookup(files).collect()
    assert sum(r.n_docs for r in lookups) == files.where("pickup_location_id is not null and pickup_time is not null").count()
    assert all(1 <= r.files_read <= 4 + 2 * r.n_docs * r.n_files / sum(sizes) for r in lookups)


def test_nearest_ties_break_by_doc_id(spark):
    point = {"type": "Point", "coordinates": [-73.9855, 40.7580]}
    d = docs(spark, [{"pickup": {"loc": point}}, {"pickup": {"loc": point}},
                     {"pickup": {"loc": {"coordinates": ["x", 40.0]}}}])
    got = D.geo_nearest(d, k=5).collect()
    assert [r.doc_id for r in got] == [f"{0:024x}", f"{1:024x}"] and got[0].d == 0.0


def test_zone_lookup_takes_only_the_number(spark):
    import datetime as dt

    from lantern.operators import documents as D

    bodies = ['132', '132.0', '"132"', '132.7', 'true', 'null']
    rows = [(str(i), '{"pickup": {"time": {"$date": "2019-01-01T10:00:00.000Z"}, "location_id": %s}}' % z) for i, z in enumerate(bodies)]
    docs = D.parse_documents(spark.createDataFrame(rows, "doc_id string, body string"))
    day = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    found = D.location_lookup(docs, 132, day, day + dt.timedelta(days=1))
    assert sorted(r.doc_id for r in found.collect()) == ["0", "1"]
