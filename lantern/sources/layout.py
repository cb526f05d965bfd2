"""Clustered rewrites: lay rows out so that per-file min/max statistics skip data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

TARGET_FILE_BYTES = 256 << 20


def files_for(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Output files so each holds about ``target_bytes`` of the input at ``path``, at least one per core."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = int(fs.getContentSummary(hpath).getLength())
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / target_bytes))


def clustered_write(df: DataFrame, path: str, cluster_by: Sequence[str | Column],
                    n_files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` range-partitioned and sorted by ``cluster_by``.

    Range partitioning on the leading keys gives each file a narrow slice of
    them; the sort within a file keeps Parquet row-group statistics tight. A hot
    leading key is split across several files by the trailing keys, since the
    ranges are cut over the whole key tuple. A hash of the row comes last, so
    rows that share all keys, such as those without any, are split too.
    """
    n = n_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range cuts need at least two files to separate anything.
    n = max(2, n)
    keys = list(cluster_by)
    row = F.xxhash64(*[f.name for f in df.schema if isinstance(f.dataType, AtomicType)])
    (
        df.repartitionByRange(n, *keys, row)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .parquet(path)
    )
