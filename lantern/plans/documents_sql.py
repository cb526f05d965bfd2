"""Expected-result SQL (DuckDB dialect) stating what the document jobs return.

The SQL reads the JSON bodies with DuckDB's own JSON functions, so it checks
the Spark variant logic independently. Views are named after the raw tables.
"""

# One row per document with the pickup field decoded: p is the instant of a date value.
_DOCS = r"""
d0 AS (
  SELECT doc_id, body,
         json_extract(body, '$.pickup.time') AS pt,
         json_type(json_extract(body, '$.pickup.time')) AS ptt,
         json_extract_string(body, '$.pickup.time."$date"') AS pdate
  FROM trip_documents),
d AS (
  SELECT *,
         CASE WHEN ptt = 'OBJECT' AND pdate IS NOT NULL THEN CAST(try_cast(pdate AS TIMESTAMPTZ) AS TIMESTAMP) END AS p,
         CASE WHEN pt IS NULL THEN 'missing' WHEN ptt = 'NULL' THEN 'null'
              WHEN ptt = 'OBJECT' AND pdate IS NOT NULL THEN 'date' WHEN ptt = 'VARCHAR' THEN 'string'
              WHEN ptt = 'BOOLEAN' THEN 'boolean' WHEN ptt = 'OBJECT' THEN 'object' WHEN ptt = 'ARRAY' THEN 'array'
              ELSE 'number' END AS t_type
  FROM d0)
"""

_TAG_PART = r"""CASE WHEN json_type(json_extract(body, '$.{path}')) IN ('UBIGINT', 'BIGINT')
      THEN CAST(json_extract_string(body, '$.{path}') AS INT)
      WHEN json_type(json_extract(body, '$.{path}')) = 'VARCHAR'
           AND regexp_full_match(json_extract_string(body, '$.{path}'), '[0-9]+')
      THEN try_cast(json_extract_string(body, '$.{path}') AS INT) END"""


def _tag(part: str) -> str:
    return (
        f"CASE WHEN json_extract(body, '$.meta.partition') IS NOT NULL "
        f"THEN {_TAG_PART.format(path='meta.partition.' + part)} ELSE {_TAG_PART.format(path='meta.' + part)} END"
    )


_TAGGED = rf"""
dt AS (SELECT *, {_tag('year')} AS tag_year, {_tag('month')} AS tag_month FROM d)
"""

DOCUMENT_TIME_EXTENT_SQL = f"""
WITH {_DOCS}
SELECT min(p) AS start, max(p) + INTERVAL 1 DAY AS "end" FROM d
"""

TAGGED_MONTH_COUNTS_SQL = f"""
WITH {_DOCS}, {_TAGGED}
SELECT tag_year, tag_month, COUNT(*) AS n_docs FROM dt
WHERE tag_year IS NOT NULL AND tag_month IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

ZONE_DAY_LOOKUP_SQL = f"""
WITH {_DOCS}
SELECT doc_id, p AS pickup_time,
       try_cast(json_extract_string(body, '$.dropoff.location_id') AS INT) AS dropoff_location_id,
       try_cast(json_extract_string(body, '$.passenger_count') AS INT) AS passenger_count,
       try_cast(json_extract_string(body, '$.fare_amount') AS DOUBLE) AS fare_amount
FROM d
WHERE try_cast(json_extract_string(body, '$.pickup.location_id') AS INT) = 132
  AND p >= TIMESTAMP '2019-01-01' AND p < TIMESTAMP '2019-01-02'
"""

LOCAL_MONTH_COUNTS_SQL = f"""
WITH {_DOCS}, l AS (SELECT timezone('America/New_York', CAST(p AS TIMESTAMPTZ)) AS t FROM d WHERE p IS NOT NULL)
SELECT CAST(year(t) AS INT) AS local_year, CAST(month(t) AS INT) AS local_month, COUNT(*) AS n
FROM l GROUP BY 1, 2 ORDER BY 1, 2
"""

_PATHS = ["meta.year", "meta.month", "year", "month", "meta.time_bucket", "pickup.time"]

FIELD_PRESENCE_SQL = (
    " UNION ALL ".join(
        f"SELECT 'path' AS kind, '{p}' AS path, COUNT(*) FILTER (WHERE json_extract(body, '$.{p}') IS NOT NULL) "
        f"AS n_present FROM trip_documents"
        for p in _PATHS
    )
    + " UNION ALL SELECT 'top_level', k, COUNT(*) FROM "
    "(SELECT DISTINCT doc_id, unnest(json_keys(body)) AS k FROM trip_documents) GROUP BY k"
)

PICKUP_TIME_TYPES_SQL = f"""
WITH {_DOCS}, {_TAGGED}
SELECT t_type, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE p >= TIMESTAMP '2019-01-01' AND p < TIMESTAMP '2019-02-01') AS in_range
FROM dt WHERE tag_year = 2019 AND tag_month = 1 GROUP BY t_type ORDER BY t_type
"""

DOCUMENT_RECONCILIATION_SQL = f"""
WITH {_DOCS}, {_TAGGED},
r AS (SELECT *, coalesce(tag_year = 2019 AND tag_month = 1, false) AS tg,
             coalesce(p >= TIMESTAMP '2019-01-01' AND p < TIMESTAMP '2019-02-01', false) AS hit FROM dt)
SELECT COUNT(*) FILTER (WHERE tg) AS tagged,
       COUNT(*) FILTER (WHERE tg AND hit) AS date_in_range,
       COUNT(*) FILTER (WHERE tg AND t_type = 'date' AND NOT hit) AS date_out_of_range,
       COUNT(*) FILTER (WHERE tg AND t_type = 'missing') AS missing,
       COUNT(*) FILTER (WHERE tg AND t_type <> 'date') AS non_date,
       COUNT(*) FILTER (WHERE tg AND NOT hit) AS excluded,
       COUNT(*) FILTER (WHERE hit) AS in_range_all,
       (SELECT COUNT(*) FROM taxi_trips WHERE year = '2019' AND month = '01') AS trip_rows
FROM r
"""

CROSS_STORE_COUNTS_SQL = f"""
WITH {_DOCS}, {_TAGGED},
m AS (SELECT CAST(range AS INT) AS month FROM range(1, 13)),
tr AS (SELECT CAST(month AS INT) AS month, COUNT(*) AS n FROM taxi_trips WHERE year = '2019' GROUP BY 1),
tg AS (SELECT tag_month AS month, COUNT(*) AS n FROM dt WHERE tag_year = 2019 GROUP BY 1),
u AS (SELECT month(p) AS month, COUNT(*) AS n FROM d WHERE year(p) = 2019 GROUP BY 1),
lo AS (SELECT month(t) AS month, COUNT(*) AS n FROM
         (SELECT timezone('America/New_York', CAST(p AS TIMESTAMPTZ)) AS t FROM d WHERE p IS NOT NULL)
       WHERE year(t) = 2019 GROUP BY 1)
SELECT m.month, coalesce(tr.n, 0) AS trip_rows, coalesce(tg.n, 0) AS tagged_docs,
       coalesce(u.n, 0) AS utc_docs, coalesce(lo.n, 0) AS local_docs
FROM m LEFT JOIN tr USING (month) LEFT JOIN tg USING (month) LEFT JOIN u USING (month) LEFT JOIN lo USING (month)
ORDER BY m.month
"""

NEAREST_PICKUPS_SQL = r"""
WITH c AS (
  SELECT doc_id,
         json_type(json_extract(body, '$.pickup.loc.coordinates[0]')) AS t0,
         json_type(json_extract(body, '$.pickup.loc.coordinates[1]')) AS t1,
         try_cast(json_extract_string(body, '$.pickup.loc.coordinates[0]') AS DOUBLE) AS lon,
         try_cast(json_extract_string(body, '$.pickup.loc.coordinates[1]') AS DOUBLE) AS lat
  FROM trip_documents),
q AS (SELECT doc_id, lon, lat FROM c
      WHERE t0 IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND t1 IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT doc_id, lon, lat,
       2 * 6378100.0 * asin(least(1.0, sqrt(pow(sin(radians(40.7580 - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(40.7580)) * pow(sin(radians(-73.9855 - lon) / 2), 2)))) AS d
FROM q ORDER BY d, doc_id LIMIT 1
"""

_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _to_utc(path: str) -> str:
    s = f"json_extract_string(body, '$.{path}')"
    return (
        f"CASE WHEN json_type(json_extract(body, '$.{path}')) = 'OBJECT' "
        f"THEN CAST(try_cast(json_extract_string(body, '$.{path}.\"$date\"') AS TIMESTAMPTZ) AS TIMESTAMP) "
        f"WHEN json_type(json_extract(body, '$.{path}')) = 'VARCHAR' AND regexp_matches({s}, '{_TIME_TEXT}') "
        f"THEN CAST(try_cast(CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {s} ELSE {s} || 'Z' END "
        f"AS TIMESTAMPTZ) AS TIMESTAMP) END"
    )


DOCUMENT_TIME_TO_UTC_SQL = f"""
SELECT doc_id, {_to_utc('pickup.time')} AS pickup_time, {_to_utc('dropoff.time')} AS dropoff_time
FROM trip_documents
"""


def _number_text(path: str) -> str:
    return f"regexp_replace(json_extract_string(body, '$.{path}'), '\\.0$', '')"


_BACKFILLED = f"""
WITH {_DOCS},
w AS (SELECT date_trunc('month', min(p)) AS ws, max(p) + INTERVAL 1 DAY AS we FROM d),
q AS (SELECT d.*, coalesce(p >= ws AND p < we, false) AS qualifies,
             json_extract(body, '$.meta.time_bucket') IS NOT NULL AS has_tb,
             json_extract(body, '$.trip_id') IS NOT NULL AS has_id
      FROM d, w)
SELECT doc_id,
       CASE WHEN has_tb THEN CAST(try_cast(json_extract_string(body, '$.meta.time_bucket."$date"') AS TIMESTAMPTZ) AS TIMESTAMP)
            WHEN qualifies THEN date_trunc('hour', p) END AS time_bucket,
       CASE WHEN has_id THEN json_extract_string(body, '$.trip_id')
            WHEN qualifies THEN strftime(p, '%Y-%m-%dT%H:%M:%S.%gZ')
                 || ':' || coalesce({_number_text('pickup.location_id')}, 'na')
                 || ':' || coalesce({_number_text('dropoff.location_id')}, 'na')
                 || ':' || coalesce({_number_text('fare_amount')}, 'na') END AS trip_id
FROM q
"""

DOCUMENT_BACKFILL_SQL = _BACKFILLED

DOCUMENT_BACKFILL_RESUME_SQL = _BACKFILLED

TRIP_ID_DUPLICATES_SQL = f"""
WITH b AS ({_BACKFILLED})
SELECT trip_id, COUNT(*) AS n_docs FROM b WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1
"""

BACKFILL_REPORT_SQL = f"""
WITH {_DOCS},
w AS (SELECT date_trunc('month', min(p)) AS ws, max(p) + INTERVAL 1 DAY AS we FROM d),
ms AS (SELECT CAST(generate_series AS TIMESTAMP) AS month_start FROM w, generate_series(ws, we, INTERVAL 1 MONTH)),
mm AS (SELECT month_start, least(month_start + INTERVAL 1 MONTH, we) AS month_end FROM ms, w WHERE month_start < we),
q AS (SELECT date_trunc('month', p) AS month_start,
             json_extract(body, '$.meta.time_bucket') IS NULL AS tbm,
             json_extract(body, '$.trip_id') IS NULL AS idm
      FROM d, w WHERE p >= ws AND p < we),
g AS (SELECT month_start, COUNT(*) AS total, COUNT(*) FILTER (WHERE tbm) AS tb, COUNT(*) FILTER (WHERE idm) AS id
      FROM q GROUP BY 1),
r AS (SELECT mm.month_start, mm.month_end, coalesce(total, 0) AS total, coalesce(tb, 0) AS tb_missing,
             coalesce(tb, 0) AS tb_filled, coalesce(id, 0) AS id_missing, coalesce(id, 0) AS id_filled
      FROM mm LEFT JOIN g USING (month_start))
SELECT * FROM r
UNION ALL
SELECT NULL, NULL, sum(total), sum(tb_missing), sum(tb_filled), sum(id_missing), sum(id_filled) FROM r
"""

DOCUMENT_BACKFILL_MANUAL_WINDOW_SQL = _BACKFILLED.replace(
    "w AS (SELECT date_trunc('month', min(p)) AS ws, max(p) + INTERVAL 1 DAY AS we FROM d)",
    "w AS (SELECT TIMESTAMP '2019-01-01' AS ws, TIMESTAMP '2019-01-02' AS we)",
)
