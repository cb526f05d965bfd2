"""Expected-result SQL (DuckDB dialect) stating what the sensor batch jobs return.

The payload is decoded with DuckDB's own JSON functions, so the SQL checks
the Spark decoding independently. The view ``sensor_messages`` holds the
broker records.
"""

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"
_NUMERIC = "('DOUBLE', 'UBIGINT', 'BIGINT')"

# One row per message: raw text, broker time, and each payload field's JSON type and text.
_DECODED = rf"""
m AS (
  SELECT "partition", "offset", decode(value) AS raw_json, CAST("timestamp" AS TIMESTAMP) AS ingest_ts
  FROM sensor_messages),
p AS (
  SELECT *, raw_json IS NULL OR regexp_matches(raw_json, '^\s*$') AS blank,
         CASE WHEN raw_json IS NOT NULL AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
              THEN raw_json END AS j
  FROM m),
f AS (
  SELECT *,
         json_type(j, '$.device_id') AS t_dev, json_extract_string(j, '$.device_id') AS dev,
         json_type(j, '$.ts') AS t_ts, json_extract_string(j, '$.ts') AS ts_s,
         json_type(j, '$.temperature_c') AS t_temp, json_extract_string(j, '$.temperature_c') AS temp_s,
         json_type(j, '$.vibration_g') AS t_vib, json_extract_string(j, '$.vibration_g') AS vib_s,
         json_type(j, '$.status') AS t_status, json_extract_string(j, '$.status') AS status_s,
         json_type(j, '$.site') AS t_site, json_extract_string(j, '$.site') AS site_s,
         json_type(j, '$.line') AS t_line, json_extract_string(j, '$.line') AS line_s
  FROM p),
c AS (
  SELECT *, (
      blank OR j IS NULL
      OR coalesce(t_dev NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(t_status NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(t_site NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(t_line NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(t_ts NOT IN ('VARCHAR', 'NULL'), false)
      OR (t_ts = 'VARCHAR' AND (NOT regexp_matches(ts_s, '{_ISO}') OR try_cast(ts_s AS TIMESTAMPTZ) IS NULL))
      OR (t_temp = 'VARCHAR' AND temp_s <> 'NaN')
      OR coalesce(t_temp NOT IN ('VARCHAR', 'NULL') AND t_temp NOT IN {_NUMERIC}, false)
      OR (t_vib = 'VARCHAR' AND vib_s <> 'NaN')
      OR coalesce(t_vib NOT IN ('VARCHAR', 'NULL') AND t_vib NOT IN {_NUMERIC}, false)
  ) AS is_corrupt
  FROM f),
decoded AS (
  SELECT "partition", "offset", is_corrupt,
         CASE WHEN NOT is_corrupt THEN dev END AS device_id,
         CASE WHEN NOT is_corrupt THEN CAST(try_cast(ts_s AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_ts,
         CASE WHEN NOT is_corrupt THEN CASE WHEN temp_s = 'NaN' THEN CAST('NaN' AS DOUBLE)
                                            ELSE try_cast(temp_s AS DOUBLE) END END AS temperature_c,
         CASE WHEN NOT is_corrupt THEN CASE WHEN vib_s = 'NaN' THEN CAST('NaN' AS DOUBLE)
                                            ELSE try_cast(vib_s AS DOUBLE) END END AS vibration_g,
         CASE WHEN NOT is_corrupt THEN status_s END AS status,
         CASE WHEN NOT is_corrupt THEN site_s END AS site,
         CASE WHEN NOT is_corrupt THEN line_s END AS line,
         raw_json, ingest_ts
  FROM c)
"""

_EVENT = "device_id, event_ts, temperature_c, vibration_g, status, site, line, raw_json, ingest_ts"
_CLEAN = """device_id IS NOT NULL AND temperature_c BETWEEN -50 AND 150
       AND (vibration_g IS NULL OR vibration_g >= 0) AND (status IS NULL OR status IN ('OK', 'WARN', 'FAIL'))"""


def _dedup(source: str) -> str:
    return f"""
dd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, event_ts ORDER BY ingest_ts, "partition", "offset") AS rn
    FROM {source} WHERE event_ts IS NOT NULL)
  WHERE rn = 1)
"""


DECODED_SENSOR_EVENTS_SQL = f"""
WITH {_DECODED}
SELECT "partition", "offset", is_corrupt, {_EVENT} FROM decoded
"""

CORRUPT_SENSOR_MESSAGES_SQL = f"""
WITH {_DECODED}
SELECT "partition", "offset", raw_json, ingest_ts FROM decoded WHERE is_corrupt
"""

SENSOR_DEDUP_SQL = f"""
WITH {_DECODED}, {_dedup('decoded')}
SELECT {_EVENT} FROM dd
"""

CURATED_SENSOR_EVENTS_SQL = f"""
WITH {_DECODED}, {_dedup('decoded')}
SELECT {_EVENT}, CAST(event_ts AS DATE) AS event_date FROM dd WHERE {_CLEAN}
"""

# With the whole table in one micro-batch no event is late.
SENSOR_STREAM_ON_BROKER_SQL = CURATED_SENSOR_EVENTS_SQL

CURATED_WITH_INGEST_FALLBACK_SQL = f"""
WITH {_DECODED},
fb AS (SELECT * REPLACE (coalesce(event_ts, ingest_ts) AS event_ts) FROM decoded),
{_dedup('fb')}
SELECT {_EVENT}, CAST(event_ts AS DATE) AS event_date FROM dd WHERE {_CLEAN}
"""

LATE_SENSOR_EVENTS_SQL = f"""
WITH {_DECODED},
l AS (SELECT *, CAST(floor(epoch(ingest_ts)) AS BIGINT) - CAST(floor(epoch(event_ts)) AS BIGINT) AS lag_seconds
      FROM decoded WHERE event_ts IS NOT NULL)
SELECT "partition", "offset", device_id, event_ts, ingest_ts, lag_seconds FROM l WHERE lag_seconds / 60 > 10
"""

SENSOR_WATERMARK_REPLAY_SQL = f"""
WITH {_DECODED},
e AS (SELECT *, CAST(dense_rank() OVER (ORDER BY date_trunc('hour', ingest_ts)) - 1 AS INT) AS epoch_id
      FROM decoded),
mx AS (SELECT epoch_id, max(event_ts) AS max_ts FROM e WHERE event_ts IS NOT NULL GROUP BY epoch_id),
wm AS (SELECT epoch_id,
              max(max_ts) OVER (ORDER BY epoch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 10 MINUTE AS watermark
       FROM mx),
ok AS (SELECT e.* FROM e LEFT JOIN wm USING (epoch_id)
       WHERE e.event_ts IS NOT NULL AND (wm.watermark IS NULL OR e.event_ts > wm.watermark)),
first_seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, event_ts
                                 ORDER BY epoch_id, ingest_ts, "partition", "offset") AS rn FROM ok)
  WHERE rn = 1)
SELECT {_EVENT}, CAST(event_ts AS DATE) AS event_date, epoch_id FROM first_seen WHERE {_CLEAN}
"""

_RULES = f"""
q AS (
  SELECT 'corrupt_json' AS reason, * FROM decoded WHERE is_corrupt
  UNION ALL SELECT 'missing_key', * FROM decoded WHERE device_id IS NULL OR event_ts IS NULL
  UNION ALL SELECT 'invalid_temp', * FROM decoded WHERE temperature_c < -50 OR temperature_c > 150
  UNION ALL SELECT 'invalid_vibe', * FROM decoded WHERE vibration_g < 0
  UNION ALL SELECT 'invalid_status', * FROM decoded
            WHERE status IS NOT NULL AND status NOT IN ('OK', 'WARN', 'FAIL'))
"""

SENSOR_QUARANTINE_SQL = f"""
WITH {_DECODED}, {_RULES}
SELECT reason, "partition", "offset", current_date AS date, {_EVENT} FROM q
"""

CURATED_COUNTS_BY_DATE_SQL = f"""
WITH cur AS ({CURATED_SENSOR_EVENTS_SQL})
SELECT event_date, COUNT(*) AS n_rows FROM cur GROUP BY event_date ORDER BY event_date
"""

SENSOR_STREAM_QUALITY_SQL = f"""
WITH {_DECODED}, {_RULES},
r AS (SELECT * FROM (VALUES ('corrupt_json'), ('missing_key'), ('invalid_temp'), ('invalid_vibe'),
                            ('invalid_status')) v(reason))
SELECT 'curated' AS output, (SELECT COUNT(*) FROM ({CURATED_SENSOR_EVENTS_SQL})) AS n_rows
UNION ALL SELECT r.reason, (SELECT COUNT(*) FROM q WHERE q.reason = r.reason) FROM r
UNION ALL SELECT 'summary', 1
"""

LATE_LAG_HISTOGRAM_SQL = f"""
WITH late AS ({LATE_SENSOR_EVENTS_SQL}),
b AS (SELECT device_id,
             CASE WHEN lag_seconds / 60 > 180 THEN '180+' WHEN lag_seconds / 60 > 60 THEN '60-180'
                  WHEN lag_seconds / 60 > 30 THEN '30-60' ELSE '10-30' END AS lag_band
      FROM late)
SELECT device_id, lag_band, COUNT(*) AS n_messages FROM b GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

# A stopped and restarted replay returns exactly the rows of an uninterrupted one.
SENSOR_STREAM_RESTART_SQL = SENSOR_WATERMARK_REPLAY_SQL

SENSOR_RETRY_RECOVERY_SQL = f"""
WITH {_DECODED},
v AS (SELECT *, row_number() OVER (PARTITION BY device_id, event_ts ORDER BY ingest_ts, "partition", "offset") AS turn
      FROM decoded WHERE event_ts IS NOT NULL AND {_CLEAN})
SELECT {_EVENT}, CAST(event_ts AS DATE) AS event_date FROM v
WHERE turn = 1 AND (device_id, event_ts) NOT IN (SELECT (device_id, event_ts) FROM ({CURATED_SENSOR_EVENTS_SQL}))
"""

DEVICE_FAULT_EPISODES_SQL = f"""
WITH cur AS ({CURATED_SENSOR_EVENTS_SQL}),
e AS (SELECT device_id, status, event_ts, lead(event_ts) OVER d AS next_ts,
             row_number() OVER d - row_number() OVER (PARTITION BY device_id, status ORDER BY event_ts) AS run
      FROM cur WHERE status IS NOT NULL WINDOW d AS (PARTITION BY device_id ORDER BY event_ts))
SELECT device_id, status, MIN(event_ts) AS start_ts, MAX(event_ts) AS end_ts, COUNT(*) AS n_events,
       CASE WHEN COUNT(next_ts) = COUNT(*) THEN MAX(next_ts) END AS changed_ts
FROM e WHERE status IN ('WARN', 'FAIL') GROUP BY device_id, status, run
"""

CURATED_SITE_LINE_STORE_SQL = f"""
SELECT *, CAST(hour(event_ts) AS INT) AS event_hour FROM ({CURATED_SENSOR_EVENTS_SQL})
"""

DEVICE_HOURLY_WINDOWS_SQL = f"""
SELECT device_id, date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS n_events, AVG(temperature_c) AS avg_temperature_c, MIN(temperature_c) AS min_temperature_c,
       MAX(temperature_c) AS max_temperature_c, MAX(vibration_g) AS max_vibration_g,
       COUNT(*) FILTER (WHERE status = 'WARN') AS n_warn, COUNT(*) FILTER (WHERE status = 'FAIL') AS n_fail
FROM ({CURATED_SENSOR_EVENTS_SQL}) GROUP BY 1, 2, 3
"""
