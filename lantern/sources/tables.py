"""Readers for the raw tables and for datasets the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw trip file layout: 18 data columns in delivered order, then the two partition columns.
TRIP_DATA_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.LongType()),
    ("tpep_dropoff_datetime", T.LongType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]
TRIP_PARTITION_FIELDS = [("year", T.StringType()), ("month", T.StringType())]
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_DATA_FIELDS + TRIP_PARTITION_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_DATA_FIELDS + TRIP_PARTITION_FIELDS]

# The served monthly summary; its key is (year, month, passenger_count).
SUMMARY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("passenger_count", T.DecimalType(10, 2), True),
    T.StructField("avg_total_amount", T.DecimalType(18, 4), True),
    T.StructField("n_trips", T.LongType(), True),
])
SUMMARY_KEYS = ["year", "month", "passenger_count"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of single-table Parquet datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 base_path: str | None = None) -> DataFrame:
    """Read a Parquet dataset; partition values come from ``key=value`` folders.

    With a schema, partition columns keep the declared types, so ``month=01``
    stays the string ``'01'``. ``base_path`` keeps partition columns when a
    subfolder is read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines, date-partitioned or not, with an inferred or given schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """The raw trip table with its declared types."""
    return _typed(read_table(spark, root, "taxi_trips"), RAW_TRIP_SCHEMA)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The served monthly summary with its declared types."""
    return _typed(read_table(spark, root, "served_summary"), SUMMARY_SCHEMA)


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
