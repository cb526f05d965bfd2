"""Expected-result SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant runs over views named after the raw tables (``taxi_trips``,
``served_summary``) and is compared with the Spark job in the tests.
"""

_SECONDS = "CAST(trunc({c} / 1000000) AS BIGINT)"
_GUARD = "CASE WHEN {s} BETWEEN 946684800 AND 1893456000 THEN make_timestamp({s} * 1000000) END"


def _norm_select() -> str:
    p = _GUARD.format(s=_SECONDS.format(c="tpep_pickup_datetime"))
    d = _GUARD.format(s=_SECONDS.format(c="tpep_dropoff_datetime"))
    return (
        f"SELECT VendorID, {p} AS tpep_pickup_datetime, {d} AS tpep_dropoff_datetime, passenger_count, "
        "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
        "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, "
        "year, month FROM taxi_trips"
    )


NORMALIZED_TRIPS_SQL = _norm_select()

MONTHLY_SUMMARY_SQL = """
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month,
       CAST(COALESCE(passenger_count, -1) AS DECIMAL(10,2)) AS passenger_count,
       CAST(AVG(total_amount) AS DECIMAL(18,4)) AS avg_total_amount,
       COUNT(*) AS n_trips
FROM taxi_trips WHERE year = '2019'
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

AVG_TOTAL_BY_PASSENGERS_SQL = """
SELECT passenger_count, AVG(total_amount) AS avg_total_amount
FROM taxi_trips WHERE year = '2019'
GROUP BY passenger_count ORDER BY passenger_count NULLS FIRST
"""

TRIP_ROW_COUNTS_SQL = """
SELECT year, month, COUNT(*) AS n_rows FROM taxi_trips GROUP BY year, month ORDER BY year, month
"""

OUT_OF_MONTH_AUDIT_SQL = f"""
WITH n AS ({NORMALIZED_TRIPS_SQL} WHERE year = '2019'),
b AS (SELECT *, try_strptime(year || '-' || month || '-01', '%Y-%m-%d') AS s,
             try_strptime(year || '-' || month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS e FROM n),
f AS (SELECT month, (tpep_pickup_datetime < s OR tpep_pickup_datetime >= e) AS po,
             (tpep_dropoff_datetime < s OR tpep_dropoff_datetime >= e) AS do_ FROM b)
SELECT month, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE po) AS pickup_outside,
       COUNT(*) FILTER (WHERE do_) AS dropoff_outside,
       COUNT(*) FILTER (WHERE po OR do_) AS either_outside,
       COUNT(*) FILTER (WHERE po AND do_) AS both_outside
FROM f GROUP BY month ORDER BY month
"""

TRIP_OUT_OF_BOUNDS_FLAGS_SQL = f"""
WITH n AS ({NORMALIZED_TRIPS_SQL} WHERE year = '2019' AND month = '01')
SELECT *, TIMESTAMP '2019-01-01 00:00:00' AS ts_start, TIMESTAMP '2019-02-01 00:00:00' AS ts_end,
       (tpep_pickup_datetime < TIMESTAMP '2019-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2019-02-01') AS bad_pickup,
       (tpep_dropoff_datetime < TIMESTAMP '2019-01-01' OR tpep_dropoff_datetime >= TIMESTAMP '2019-02-01') AS bad_dropoff
FROM n
"""

_RULES = [
    ("accuracy.bad_time_order", "tpep_pickup_datetime >= tpep_dropoff_datetime"),
    ("validity.bad_trip_distance", "trip_distance < 0 OR trip_distance > 300"),
    ("validity.bad_fare_amount", "fare_amount < 0 OR fare_amount > 1000"),
    ("completeness.missing_pickup_ts", "tpep_pickup_datetime IS NULL"),
    ("completeness.missing_dropoff_ts", "tpep_dropoff_datetime IS NULL"),
    ("completeness.missing_pax", "passenger_count IS NULL"),
]

_COUNTS = ", ".join(f"COUNT(*) FILTER (WHERE {cond}) AS c{i + 1}" for i, (_, cond) in enumerate(_RULES))
_ROWS = " UNION ALL ".join(f"SELECT {i + 1} AS ord, '{lab}' AS metric, c{i + 1} AS value FROM c"
                           for i, (lab, _) in enumerate(_RULES))

TRIP_QUALITY_REPORT_SQL = f"""
WITH n AS ({NORMALIZED_TRIPS_SQL} WHERE year = '2019'),
c AS (SELECT {_COUNTS} FROM n)
SELECT ord, metric, CAST(value AS BIGINT) AS value FROM (
  {_ROWS}
  UNION ALL SELECT 7, 'violations_total', c1 + c2 + c3 + c4 + c5 + c6 FROM c
) ORDER BY ord
"""

_HITS = " UNION ALL ".join(f"SELECT '{lab}' AS metric, * FROM n WHERE {cond}" for lab, cond in _RULES)

TRIP_RULE_HITS_SQL = f"""
WITH n AS ({NORMALIZED_TRIPS_SQL} WHERE year = '2019')
{_HITS}
"""

SOURCE_QUALITY_GATE_SQL = f"""
WITH r AS ({TRIP_QUALITY_REPORT_SQL})
SELECT value AS violations_total, CAST(0 AS BIGINT) AS threshold, value <= 0 AS passed
FROM r WHERE metric = 'violations_total'
"""

SUMMARY_DOMAIN_CHECK_SQL = """
SELECT COUNT(*) FILTER (WHERE month < 1 OR month > 12) AS month_out_of_range,
       COUNT(*) FILTER (WHERE n_trips < 0) AS negative_trips,
       COUNT(*) FILTER (WHERE avg_total_amount < 0 OR avg_total_amount > 1000) AS avg_out_of_range,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS pax_null,
       COUNT(*) FILTER (WHERE passenger_count % 1 <> 0) AS pax_fractional,
       COUNT(*) FILTER (WHERE passenger_count < -1) AS pax_below_minus_one
FROM served_summary
"""

SUMMARY_DUPLICATE_KEYS_SQL = """
SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS surplus_rows, COUNT(*) AS repeated_keys
FROM (SELECT year, month, passenger_count, COUNT(*) AS n FROM served_summary
      GROUP BY year, month, passenger_count HAVING COUNT(*) > 1)
"""

SUMMARY_VIOLATIONS_SQL = f"""
SELECT CAST(d.month_out_of_range + d.negative_trips + d.avg_out_of_range + d.pax_null
       + d.pax_fractional + d.pax_below_minus_one + k.surplus_rows AS BIGINT) AS violations_total
FROM ({SUMMARY_DOMAIN_CHECK_SQL}) d, ({SUMMARY_DUPLICATE_KEYS_SQL}) k
"""

TARGET_QUALITY_GATE_SQL = f"""
SELECT violations_total, CAST(0 AS BIGINT) AS threshold, violations_total <= 0 AS passed
FROM ({SUMMARY_VIOLATIONS_SQL})
"""

MONTHLY_TRIP_TOTALS_SQL = """
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS ym,
       CAST(SUM(n_trips) AS BIGINT) AS trips
FROM served_summary GROUP BY year, month ORDER BY year, month
"""

SUMMARY_SERVING_VIEW_SQL = """
SELECT year, month, CASE WHEN passenger_count = -1 THEN NULL ELSE passenger_count END AS passenger_count,
       avg_total_amount, n_trips
FROM served_summary
"""

SUMMARY_UPSERT_SQL = f"""
WITH u AS ({MONTHLY_SUMMARY_SQL})
SELECT s.* FROM served_summary s
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.year = s.year AND u.month = s.month
                  AND u.passenger_count = s.passenger_count)
UNION ALL SELECT * FROM u
"""

TRIP_MONTH_LANDING_SQL = "SELECT * FROM taxi_trips WHERE year = '2019'"

TRIP_TABLE_DECLARE_SQL = "SELECT DISTINCT year, month FROM taxi_trips ORDER BY year, month"

TRIP_CLUSTERED_LAYOUT_SQL = f"{NORMALIZED_TRIPS_SQL} WHERE year = '2019'"

ZONE_HOURLY_DEMAND_SQL = f"""
WITH n AS ({NORMALIZED_TRIPS_SQL} WHERE year = '2019' AND month = '01')
SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour, COUNT(*) AS trips,
       AVG(fare_amount) AS avg_fare
FROM n WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

GATED_SUMMARY_LOAD_SQL = f"""
WITH src AS (SELECT value AS v FROM ({TRIP_QUALITY_REPORT_SQL}) WHERE metric = 'violations_total'),
upd AS (SELECT COUNT(*) AS n FROM ({MONTHLY_SUMMARY_SQL})),
merged AS ({SUMMARY_UPSERT_SQL}),
tgt AS (SELECT CAST(d.month_out_of_range + d.negative_trips + d.avg_out_of_range + d.pax_null + d.pax_fractional
                    + d.pax_below_minus_one + k.surplus_rows AS BIGINT) AS v
        FROM ({SUMMARY_DOMAIN_CHECK_SQL.replace('FROM served_summary', 'FROM merged')}) d,
             ({SUMMARY_DUPLICATE_KEYS_SQL.replace('FROM served_summary', 'FROM merged')}) k)
SELECT CAST(1 AS INT) AS ord, 'source_gate' AS stage,
       CASE WHEN src.v <= 0 THEN 'passed' ELSE 'failed' END AS status, src.v AS value FROM src
UNION ALL
SELECT 2, 'load', CASE WHEN src.v <= 0 THEN 'done' ELSE 'skipped' END,
       CASE WHEN src.v <= 0 THEN upd.n END FROM src, upd
UNION ALL
SELECT 3, 'target_gate',
       CASE WHEN src.v > 0 THEN 'skipped' WHEN tgt.v <= 0 THEN 'passed' ELSE 'failed' END,
       CASE WHEN src.v <= 0 THEN tgt.v END FROM src, tgt
"""

SERVED_SUMMARY_RECONCILIATION_SQL = f"""
WITH f AS (SELECT *, 1 AS known FROM ({MONTHLY_SUMMARY_SQL})),
s AS (SELECT year, month, passenger_count, COUNT(*) AS n, MAX(avg_total_amount) AS a, MAX(n_trips) AS t
      FROM served_summary WHERE year = 2019 GROUP BY 1, 2, 3)
SELECT COALESCE(f.year, s.year) AS year, COALESCE(f.month, s.month) AS month,
       COALESCE(f.passenger_count, s.passenger_count) AS passenger_count,
       CASE WHEN n IS NULL THEN 'new' WHEN known IS NULL THEN 'stale'
            WHEN n = 1 AND avg_total_amount IS NOT DISTINCT FROM a AND n_trips IS NOT DISTINCT FROM t THEN 'same'
            ELSE 'changed' END AS state,
       COALESCE(n, 0) AS served_rows, avg_total_amount AS fresh_avg, CASE WHEN n = 1 THEN a END AS served_avg,
       n_trips AS fresh_trips, CASE WHEN n = 1 THEN t END AS served_trips
FROM f FULL JOIN s ON f.year = s.year AND f.month = s.month AND f.passenger_count = s.passenger_count
"""

CLEAN_TRIP_LOAD_SQL = f"""
WITH n AS ({NORMALIZED_TRIPS_SQL} WHERE year = '2019'),
clean AS (SELECT * FROM n
          WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND passenger_count IS NOT NULL
            AND (trip_distance IS NULL OR trip_distance BETWEEN 0 AND 300)
            AND (fare_amount IS NULL OR fare_amount BETWEEN 0 AND 1000))
{MONTHLY_SUMMARY_SQL.replace("taxi_trips", "clean")}
"""

MONTHLY_DELIVERY_LOAD_SQL = f"""
WITH u AS ({MONTHLY_SUMMARY_SQL}),
k AS (SELECT DISTINCT year, month, passenger_count FROM served_summary)
SELECT '2019' AS year, lpad(CAST(u.month AS VARCHAR), 2, '0') AS month, CAST(SUM(u.n_trips) AS BIGINT) AS landed_rows,
       COUNT(*) - COUNT(k.year) AS inserted_keys, COUNT(k.year) AS replaced_keys
FROM u LEFT JOIN k ON u.year = k.year AND u.month = k.month AND u.passenger_count = k.passenger_count
GROUP BY u.month
"""

# Between two moments at which trips start or end, the number on the road stays the same.
TRIPS_UNDER_WAY_SQL = f"""
WITH n AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM ({NORMALIZED_TRIPS_SQL}) WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
m AS (SELECT t, SUM(c) AS c FROM (SELECT p AS t, 1 AS c FROM n UNION ALL SELECT d, -1 FROM n) GROUP BY t),
r AS (SELECT t, SUM(c) OVER (ORDER BY t) AS k, LEAD(t) OVER (ORDER BY t) AS u FROM m),
h AS (SELECT k, t, UNNEST(generate_series(date_trunc('hour', t), u - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour FROM r WHERE k > 0),
s AS (SELECT date_trunc('hour', p) AS hour, COUNT(*) AS started FROM n GROUP BY 1)
SELECT h.hour, CAST(COALESCE(ANY_VALUE(s.started), 0) AS BIGINT) AS started, CAST(MAX(k) AS BIGINT) AS peak_trips,
       ARG_MIN(GREATEST(t, h.hour), (-k, t)) AS peak_at
FROM h LEFT JOIN s ON s.hour = h.hour GROUP BY h.hour
"""

SERVED_SUMMARY_REPAIR_SQL = """
WITH sound AS (SELECT DISTINCT * FROM served_summary
               WHERE COALESCE(month BETWEEN 1 AND 12, TRUE) AND COALESCE(n_trips >= 0, TRUE) AND COALESCE(avg_total_amount BETWEEN 0 AND 1000, TRUE)
                 AND passenger_count IS NOT NULL AND passenger_count % 1 = 0 AND passenger_count >= -1)
SELECT * FROM sound QUALIFY COUNT(*) OVER (PARTITION BY year, month, passenger_count) = 1
"""
