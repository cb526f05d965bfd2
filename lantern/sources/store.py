"""Keyed upsert into a file table, and the document store sink and scan."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UpsertRejected(ValueError):
    """The updates cannot be merged by key: a key is NULL or repeated."""


def check_update_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    """Reject updates with a NULL key part or a key given twice (one small aggregate)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = updates.groupBy(*keys).agg(F.count("*").alias("n"), F.max(any_null.cast("int")).alias("null_key"))
    row = per_key.agg(
        F.coalesce(F.sum("null_key"), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    ).first()
    if row["null_keys"] or row["repeated_keys"]:
        raise UpsertRejected(
            f"updates have {row['null_keys']} NULL and {row['repeated_keys']} repeated keys over {list(keys)}"
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def upsert(spark: SparkSession, updates: DataFrame, target: str, keys: Sequence[str],
           schema: T.StructType, partition_col: str, staging_root: str) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``target`` by ``keys``; never deletes.

    The target is partitioned by ``partition_col``. Only partitions the updates
    touch are read and rewritten: their rows whose key equals an update key are
    replaced (all copies), every other row stays exactly as it was, and a NULL
    key part never equals anything. The merge is staged under ``staging_root``
    and then published with a dynamic partition overwrite, so a rerun with the
    same updates leaves the same table. Creates the target when absent.
    Returns the merged target as read back.
    """
    columns = [f.name for f in schema.fields]
    # The updates are read three times (key check, touched partitions, merge); keep them once.
    updates = updates.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).persist()
    check_update_keys(updates, keys)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    if not path_exists(spark, target):
        updates.write.mode("overwrite").options(**writer_opts).partitionBy(partition_col).parquet(target)
        updates.unpersist()
        return read_partitioned(spark, target, schema)
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    current = read_partitioned(spark, target, schema).where(F.col(partition_col).isin(touched))
    upd_keys = updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [current[k] == upd_keys[f"__u_{k}"] for k in keys])
    kept = current.join(upd_keys, cond, "left_anti")
    merged = kept.unionByName(updates).select(*columns)
    staging = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = read_partitioned(spark, staging, schema)
    staged.write.mode("overwrite").options(**writer_opts).partitionBy(partition_col).parquet(target)
    updates.unpersist()
    return read_partitioned(spark, target, schema)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table back in the column order of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def document_sink(docs: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append documents to the store; a rerun appends them again.

    ``fmt`` is any writer format: nested Parquet or JSON by default, or a
    connector (``mongodb``, ``jdbc``) whose settings come in ``options``.
    """
    writer = docs.write.mode("append").format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.options(**(options or {})).save(target)


def table_scan(spark: SparkSession, target: str, fmt: str = "parquet", options: dict | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a served table or document store back for querying.

    For ``jdbc`` pass ``url``, ``dbtable`` and, for parallel reads,
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` in ``options``.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target) if fmt != "jdbc" else reader.load()
