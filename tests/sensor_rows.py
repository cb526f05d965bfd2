"""Builders for made-up broker records used by the sensor tests."""

import datetime as dt
import json

from lantern.operators.sensors import MESSAGE_SCHEMA


def payload(device, ts, temp=20.0, vib=0.1, status="OK"):
    return json.dumps({"device_id": device, "ts": ts, "temperature_c": temp, "vibration_g": vib,
                       "status": status, "site": "s1", "line": "L1"})


def messages(spark, rows):
    """``rows`` of (value text or None, broker time); partition 0, offsets in order."""
    data = [
        (None, None if v is None else v.encode("utf-8"), "sensor_events", 0, i, ts, 0)
        for i, (v, ts) in enumerate(rows)
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def at(h, m=0, s=0):
    return dt.datetime(2026, 5, 1, h, m, s)
