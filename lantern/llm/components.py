"""Connected components of large edge lists, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the undirected edges (``a``, ``b``), both long.

    The root is the smallest node of the component. Each round links the larger
    neighbours of every node to its smallest one, then the smaller ones; the
    edge list never grows and becomes one star per component after about
    log(nodes) rounds. Every round is written to the shared run folder, so a
    lost executor costs one round at most. Loops and repeated edges are allowed;
    null ends are ignored.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")

    def kept(frame: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        frame.distinct().write.parquet(f"{folder}/{step}")
        stored = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{step}")
        mark = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        return stored, tuple(mark)

    # An edge is held as (larger, smaller).
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, mark = kept(pairs, 0)
    step = 0
    while mark[0]:
        step += 1
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        pairs, now = kept(small.select("e.a", "e.b").where("a != b"), step)
        if now == mark:
            break
        mark = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
