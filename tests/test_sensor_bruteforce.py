"""Sensor jobs against a plain-Python decoding of every message of the test tables."""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from lantern.plans import sensors as P

FIELDS = ["device_id", "ts", "temperature_c", "vibration_g", "status", "site", "line"]
UTC = dt.timezone.utc


def _number(v):
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, (int, float)):
        return float(v), True
    if v == "NaN":
        return math.nan, True
    return None, False


def _time(v):
    if v is None:
        return None, True
    if not isinstance(v, str):
        return None, False
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None, False
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC).replace(tzinfo=None), True


def decode(value):
    text = None if value is None else value.decode("utf-8")
    if text is None or not text.strip():
        return text, True, {f: None for f in FIELDS}
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return text, True, {f: None for f in FIELDS}
    if not isinstance(obj, dict):
        return text, True, {f: None for f in FIELDS}
    out, ok = {}, True
    for f in FIELDS:
        v = obj.get(f)
        if f == "ts":
            out[f], good = _time(v)
        elif f in ("temperature_c", "vibration_g"):
            out[f], good = _number(v)
        else:
            good = v is None or isinstance(v, str)
            out[f] = v if good else None
        ok = ok and good
    if not ok:
        return text, True, {f: None for f in FIELDS}
    return text, False, out


def python_decoding(root):
    rows = []
    for r in pq.read_table(os.path.join(root, "sensor_messages.parquet")).to_pylist():
        raw, corrupt, f = decode(r["value"])
        ingest = r["timestamp"].astimezone(UTC).replace(tzinfo=None)
        rows.append({"partition": r["partition"], "offset": r["offset"], "is_corrupt": corrupt, "raw_json": raw,
                     "ingest_ts": ingest, **f})
    return rows


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def as_set(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decoded_events(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    want = python_decoding(root)
    got = [r.asDict() for r in P.decoded_sensor_events(spark, root).collect()]
    cols = ["partition", "offset", "is_corrupt", "device_id", "temperature_c", "vibration_g", "status", "site",
            "line", "raw_json", "ingest_ts"]
    got_rows = [{**r, "ts": r["event_ts"]} for r in got]
    assert as_set(got_rows, cols + ["ts"]) == as_set(want, cols + ["ts"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_curated_and_late(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = [r for r in python_decoding(root) if r["ts"] is not None]
    first = {}
    for r in sorted(rows, key=lambda r: (r["ingest_ts"], r["partition"], r["offset"])):
        first.setdefault((r["device_id"], r["ts"]), r)
    kept = list(first.values())
    cols = ["device_id", "ts", "temperature_c", "vibration_g", "status", "site", "line", "raw_json", "ingest_ts"]
    dedup = [{**r.asDict(), "ts": r.event_ts} for r in P.sensor_dedup(spark, root).collect()]
    assert as_set(dedup, cols) == as_set(kept, cols)

    def clean(r):
        t, v, s = r["temperature_c"], r["vibration_g"], r["status"]
        return (r["device_id"] is not None and t is not None and not math.isnan(t) and -50 <= t <= 150
                and (v is None or v >= 0) and (s is None or s in ("OK", "WARN", "FAIL")))

    curated = [{**r.asDict(), "ts": r.event_ts} for r in P.curated_sensor_events(spark, root).collect()]
    assert as_set(curated, cols) == as_set([r for r in kept if clean(r)], cols)

    late = [r for r in rows
            if (int(r["ingest_ts"].replace(tzinfo=UTC).timestamp()) - math.floor(r["ts"].replace(tzinfo=UTC).timestamp())) / 60 > 10]
    got_late = P.late_sensor_events(spark, root).collect()
    assert sorted((r.partition, r.offset) for r in got_late) == sorted((r["partition"], r["offset"]) for r in late)
