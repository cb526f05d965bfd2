"""Declaring partitioned tables over existing files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ddl_type(t: T.DataType) -> str:
    return t.simpleString().upper()


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_cols: list[str], replace: bool = False) -> None:
    """Declare a typed Parquet table over ``path`` partitioned by ``partition_cols``, if absent.

    Partition columns are declared with the schema's types (strings for the
    trip table), so ``month=01`` stays ``'01'``. Declaring again changes nothing,
    unless ``replace`` asks for the new folder; the files of the old one stay.
    """
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    location = path.replace("'", "\\'")
    if replace and spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} was not declared over a folder, so it can't be moved to another one")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )


def table_folder(spark: SparkSession, name: str) -> str | None:
    """The folder that a declared table reads, None for a table that doesn't exist."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]


def recover_partitions(spark: SparkSession, table: str, partition_cols: list[str]) -> DataFrame:
    """Register the partition folders of ``table`` and list them, one row per partition.

    Rows of a declared table are invisible until its partitions are registered.
    """
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    listed = spark.sql(f"SHOW PARTITIONS {table}")
    pairs = F.split(F.col("partition"), "/")
    return listed.select(
        *[
            F.regexp_extract(pairs.getItem(i), r"^[^=]*=(.*)$", 1).alias(c)
            for i, c in enumerate(partition_cols)
        ]
    )
