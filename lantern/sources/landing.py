"""Landing files: CSV datasets, year/month partitioned trip files and their inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.sources.tables import RAW_TRIP_SCHEMA

ALL_MONTHS = [f"{m:02d}" for m in range(1, 13)]


# Quotes inside quoted fields are doubled, as spreadsheets and databases write them.
CSV_FORM = {"header": True, "escape": '"'}
CSV_WRITE = CSV_FORM | {
    # Values stay as they are: the writer trims blanks unless told not to.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_ingest(spark: SparkSession, src: str, dst: str, schema: T.StructType) -> DataFrame:
    """Land a CSV dataset with a header at ``dst``, replacing any earlier copy, and read it back.

    Empty fields read as NULL and ``""`` as the empty text; values are typed by
    ``schema`` on read. A line with an odd number of quotes shows that a field
    holds a line break; only then is each file read whole by one task.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(src).where(quotes % 2 == 1).isEmpty()
    # Any other text than the empty one for NULL keeps empty fields and empty texts apart.
    reader = spark.read.options(**CSV_FORM, multiLine=broken, nullValue="\0").schema(schema)
    reader.csv(src).write.mode("overwrite").options(**CSV_WRITE).csv(dst)
    return reader.csv(dst)


def partitioned_ingest(
    trips: DataFrame,
    dst: str,
    year: str,
    months: Sequence[str] = ALL_MONTHS,
    fmt: str = "parquet",
) -> None:
    """Write the rows of ``year`` and ``months`` under ``dst/year=YYYY/month=MM``.

    Each supplied month replaces only its own earlier copy (dynamic partition
    overwrite); months with no rows write nothing, so their earlier copy and
    every other landed month stay. Landing the same months again gives the same
    data.
    """
    rows = trips.where((F.col("year") == F.lit(year)) & F.col("month").isin(list(months)))
    # No shuffle: each input split writes its own file into its month's folder.
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .format(fmt)
        .save(dst)
    )


def land_all(trips: DataFrame, dst: str) -> None:
    """Land every partition of the trip table under ``dst``, replacing partitions present."""
    (
        trips.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(dst)
    )


def read_landed(spark: SparkSession, path: str, year: str | None = None,
                months: Sequence[str] | None = None) -> DataFrame:
    """Read landed trips with the raw types; partition values stay strings."""
    df = spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    return df


def partition_inventory(spark: SparkSession, path: str, year: str,
                        expected: Sequence[str] = ALL_MONTHS) -> DataFrame:
    """Data files and bytes per expected month of a landed folder, flagging missing months.

    The listing is distributed: the binary-file source lists the folder and
    discovers ``year``/``month`` from the paths without reading file contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .schema("path string, modificationTime timestamp, length long, content binary, "
                "year string, month string")
        .load(path)
        .select("path", "length", "year", "month")
        .where(F.col("year") == F.lit(year))
    )
    per_month = files.groupBy("year", "month").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )
    wanted = spark.createDataFrame([(year, m) for m in expected], "year string, month string")
    return (
        wanted.join(per_month, ["year", "month"], "left")
        .select(
            "year",
            "month",
            F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
            F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
            F.col("n_files").isNull().alias("missing"),
        )
        .orderBy("year", "month")
    )
