"""Hand-worked sensor cases: decoding, rules, deduplication, curation, quarantine, summary."""

import datetime as dt

from pyspark.sql import functions as F

from lantern.operators import sensors as S
from sensor_rows import at, messages, payload

TS = "2026-05-01T12:00:00Z"
# Made-up micro-batch: valid, repeated, boundary, invalid, NULL-temperature, no-device and corrupt messages.
BATCH = [
    (payload("d1", TS), at(12, 0, 1)),
    (payload("d1", TS), at(12, 0, 5)),
    (payload("d2", TS, 150.0, 0.0, None), at(12, 0, 2)),
    (payload("d3", TS, 150.1, -0.1, "ok"), at(12, 0, 3)),
    (payload("d4", TS, None, 0.1, "OK"), at(12, 0, 4)),
    (payload(None, TS, 20.0, 0.1, "OK"), at(12, 0, 6)),
    (payload("d5", TS, -50.0, None, "WARN"), at(12, 0, 7)),
    ("{bad", at(12, 0, 8)),
    ("", at(12, 0, 9)),
]


def decoded(spark, strict=True):
    return S.decode_events(messages(spark, BATCH), strict=strict)


def test_decode_flags_corrupt_and_blank(spark):
    rows = decoded(spark).orderBy("offset").collect()
    assert [r.is_corrupt for r in rows] == [False] * 7 + [True, True]
    assert rows[0].event_ts == dt.datetime(2026, 5, 1, 12, 0)
    assert all(r.device_id is None for r in rows[7:])
    loose = decoded(spark, strict=False).orderBy("offset").collect()
    assert [r.is_corrupt for r in loose][7:] == [False, True]


def test_decode_reads_offsets_nan_and_rejects_bad_types(spark):
    rows = messages(spark, [
        ('{"device_id": "x", "ts": "2026-05-01T14:00:00+02:00", "temperature_c": "NaN"}', at(12)),
        ('{"device_id": "x", "ts": "yesterday", "temperature_c": 1.0}', at(12)),
        ('/* note */ {"device_id": "x"}', at(12)),
    ])
    got = S.decode_events(rows).orderBy("offset").collect()
    assert got[0].event_ts == dt.datetime(2026, 5, 1, 12, 0) and got[0].temperature_c != got[0].temperature_c
    assert [r.is_corrupt for r in got] == [False, True, True]
    assert got[1].device_id is None


def test_summary_counts(spark):
    row = S.batch_quality_summary(decoded(spark), 0).first()
    assert (row.rows, row.bad_json, row.missing_key, row.out_of_range_temp, row.bad_vibration, row.bad_status) == (
        9, 2, 3, 1, 1, 1)
    assert S.batch_quality_summary(decoded(spark, strict=False), 0).first().bad_json == 1


def test_curated_rows(spark):
    curated = S.clean_events(S.dedup_events(decoded(spark))).orderBy("device_id").collect()
    assert [r.device_id for r in curated] == ["d1", "d2", "d5"]
    assert curated[0].ingest_ts == at(12, 0, 1)
    assert curated[0].event_date == dt.date(2026, 5, 1)


def test_dedup_keeps_earliest_copy_and_hides_valid_retry(spark):
    rows = messages(spark, [
        (payload("d9", TS, 999.9), at(12, 0, 1)),
        (payload("d9", TS, 20.0), at(12, 0, 2)),
    ])
    deduped = S.dedup_events(S.decode_events(rows)).collect()
    assert len(deduped) == 1 and deduped[0].temperature_c == 999.9
    assert S.clean_events(S.dedup_events(S.decode_events(rows))).count() == 0


def test_quarantine_reasons(spark):
    q = S.quarantine_rows(decoded(spark))
    by_reason = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    assert by_reason == {"corrupt_json": 2, "missing_key": 3, "invalid_temp": 1, "invalid_vibe": 1,
                         "invalid_status": 1}
    assert q.where("offset = 3").count() == 3


def test_late_events_use_whole_seconds(spark):
    rows = messages(spark, [
        (payload("a", "2026-05-01T12:00:00.900Z"), at(12, 10, 0)),
        (payload("b", "2026-05-01T12:00:00Z"), at(12, 10, 1)),
        (payload("c", "2026-05-01T12:30:00Z"), at(12, 10, 0)),
    ])
    late = S.late_events(S.decode_events(rows)).collect()
    assert [(r.device_id, r.lag_seconds) for r in late] == [("b", 601)]


def test_fallback_uses_broker_time(spark):
    rows = messages(spark, [('{"device_id": "a", "ts": null, "temperature_c": 1.0}', at(12, 5))])
    out = S.clean_events(S.dedup_events(S.event_time_fallback(S.decode_events(rows)))).collect()
    assert out[0].event_ts == at(12, 5)
    assert out[0].event_date == dt.date(2026, 5, 1)


def test_status_is_case_and_space_sensitive(spark):
    rows = messages(spark, [(payload("a", TS, status=s), at(12)) for s in ["OK", " OK", "Warn", "FAIL"]])
    bad = S.invalid_status(S.decode_events(rows)).select(F.col("status")).collect()
    assert sorted(r.status for r in bad) == [" OK", "Warn"]


def test_messages_that_are_not_one_sound_object_are_corrupt(spark):
    from lantern.operators import sensors as S
    from sensor_rows import at, messages

    good = '{"device_id": "a", "ts": "2026-05-01T10:00:00Z"}'
    bad = [good + " tail", good + good, good.replace('"', "'"), good + " // c", '{"device_id": "a", "ts": "12:30:00"}', '{"ts": "2026"}', '{"ts": 5}']
    rows = S.decode_events(messages(spark, [(text, at(13, 0, i)) for i, text in enumerate([good, *bad])])).orderBy("ingest_ts").collect()
    assert [r.is_corrupt for r in rows] == [False] + [True] * len(bad)


def test_fields_of_another_type_are_corrupt(spark):
    fine = ['{"device_id": null, "temperature_c": 3, "vibration_g": "NaN"}', "{}", '{"temperature_c": 1e2, "more": {"site": [1]}}']
    bad = ['{"device_id": 5}', '{"device_id": {"a": 1}}', '{"status": true}', '{"site": ["x"]}', '{"temperature_c": "Infinity"}',
           '{"vibration_g": "-INF"}', '{"temperature_c": "1.5"}', '{"temperature_c": false}', '{"temperature_c": [1]}', '{"vibration_g": {"a": 1}}',
           "{},{}", "{}],[{}", '{}, "end"', "[{}]", "5", '{"device\\u005fid": 5}', '{"x": NaN}',
           '{"temperature_c": NaN}', '{"temperature_c": -Infinity}']
    rows = S.decode_events(messages(spark, [(text, at(13, 0, i)) for i, text in enumerate(fine + bad)])).orderBy("offset").collect()
    assert [r.is_corrupt for r in rows] == [False] * len(fine) + [True] * len(bad)
    assert [r.temperature_c for r in rows[:3]] == [3.0, None, 100.0]
    loose = S.decode_events(messages(spark, [('{"device_id": 5, "site": "s"}', at(13)), ("PING", at(13))]), strict=False).orderBy("offset").collect()
    assert [(r.is_corrupt, r.device_id, r.site) for r in loose] == [(False, "5", "s"), (False, None, None)]
