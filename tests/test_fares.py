"""Expected fares on built trips, and against plain medians per mile on whole tables."""

import os

import duckdb
from pyspark.sql import functions as F

from lantern.operators import fares
from lantern.plans import warehouse

TRIP = "RatecodeID int, trip_distance double, fare_amount double"


def test_estimates_fall_back_to_coarser_groups(spark):
    past = [(1, 1.1, 8.0)] * 12 + [(1, 1.6, 10.0)] * 9 + [(2, 1.1, 52.0)] * 10 + [(1, 40.0, 110.0), (1, None, 9.0), (1, 1.2, None), (1, 1.2, float("nan"))]
    learned = fares.learn_fares(spark.createDataFrame(past, TRIP))
    asked = spark.createDataFrame([(1, 1.2, 99.0), (1, 1.6, None), (2, 1.0, 1.0), (2, 1.7, 1.0), (5, 40.5, 1.0), (None, 40.5, 1.0), (1, None, 1.0), (1, 200.0, 1.0)], TRIP)
    found = {(r.RatecodeID, r.trip_distance): r.estimated_fare for r in fares.estimate_fares(asked, learned).collect()}
    assert found == {(1, 1.2): 8.0, (1, 1.6): 8.0, (2, 1.0): 52.0, (2, 1.7): 52.0, (5, 40.5): 110.0, (None, 40.5): 110.0, (1, None): 9.0, (1, 200.0): 10.0}
    nothing = fares.learn_fares(spark.createDataFrame([], TRIP))
    assert [r.estimated_fare for r in fares.estimate_fares(asked, nothing).collect()] == [None] * 8


def test_estimates_beat_medians_per_mile_and_are_kept(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    learned = f"file://{tmp_path}/fares"
    rows = warehouse.trip_fare_estimates(spark, root, learned=learned)
    error = rows.agg(F.avg(F.abs(F.col("estimated_fare") - F.col("fare_amount"))), F.count_if(F.col("estimated_fare").isNull())).first()
    plain = duckdb.sql(f"""
        WITH t AS (SELECT * FROM '{root}/taxi_trips.parquet' WHERE year = '2019' AND trip_distance BETWEEN 0 AND 300 AND fare_amount BETWEEN 0 AND 1000
                   AND tpep_dropoff_datetime >= tpep_pickup_datetime AND passenger_count IS NOT NULL),
             m AS (SELECT floor(trip_distance) mile, median(fare_amount) fare FROM t WHERE month < '12' GROUP BY 1)
        SELECT avg(abs(fare - fare_amount)) FROM t JOIN m ON mile = floor(trip_distance) WHERE month = '12'""").fetchall()[0][0]
    assert error[0] < plain and error[1] == 0
    files = sorted(spark.read.parquet(learned).inputFiles())
    assert warehouse.trip_fare_estimates(spark, root, month="11", learned=learned).count() > 0
    assert sorted(spark.read.parquet(learned).inputFiles()) == files
