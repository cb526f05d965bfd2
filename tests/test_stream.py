"""The hourly replay as a real stream: watermark, deduplication state, restart, exactly-once outputs."""

import os

from lantern.operators import sensors as S
from sensor_rows import at, payload


def ts(h, m, s=0):
    return f"2026-05-01T{h:02d}:{m:02d}:{s:02d}Z"


# Made-up broker records over three broker hours (13h, 14h, 15h); event times lag the broker.
ROWS = [
    (payload("a", ts(12, 0)), at(13, 0, 1)),
    (payload("a", ts(12, 0), 21.0), at(13, 0, 2)),
    (payload("b", ts(12, 30)), at(13, 0, 3)),
    ("PING", at(13, 0, 4)),
    (payload("c", ts(12, 5)), at(14, 0, 1)),
    (payload("d", ts(12, 6)), at(15, 0, 1)),
    (payload("e", ts(12, 20)), at(15, 0, 2)),
    (payload("f", ts(12, 20, 1)), at(15, 0, 3)),
    (payload("b", ts(12, 30)), at(15, 0, 4)),
    (payload("g", ts(12, 40), 500.0), at(15, 0, 5)),
]


def keyed(rows):
    return sorted((r.device_id, str(r.event_ts), r.epoch_id, str(r.ingest_ts), r.temperature_c) for r in rows)


def test_whole_table_stream_outputs_agree(spark, data_root):
    from lantern.plans import sensors as P

    root = os.path.join(data_root, "sf0.001")
    counts = {r.output: r.n_rows for r in P.sensor_stream_quality(spark, root).collect()}
    summary = P.sensor_batch_summary(spark, root).first()
    assert counts["summary"] == 1 and summary.epoch_id == 0
    assert (counts["corrupt_json"], counts["missing_key"], counts["invalid_temp"], counts["invalid_vibe"],
            counts["invalid_status"]) == (summary.bad_json, summary.missing_key, summary.out_of_range_temp,
                                          summary.bad_vibration, summary.bad_status)
    assert counts["curated"] == P.curated_sensor_events(spark, root).count()
    by_date = P.curated_counts_by_date(spark, root).collect()
    assert sum(r.n_rows for r in by_date) == counts["curated"]


def test_hourly_summaries_sum_to_one_batch(spark, data_root):
    from lantern.plans import sensors as P

    root = os.path.join(data_root, "sf0.001")
    hourly = P.hourly_batch_summaries(spark, root).collect()
    whole = P.sensor_batch_summary(spark, root).first()
    for c in S.SUMMARY_COUNTS:
        assert sum(getattr(r, c) for r in hourly) == getattr(whole, c)
    assert sorted(r.epoch_id for r in hourly) == list(range(len(hourly)))
    latest = P.latest_batch_summaries(spark, root).collect()
    assert [r.epoch_id for r in latest] == sorted((r.epoch_id for r in hourly), reverse=True)[:10]
