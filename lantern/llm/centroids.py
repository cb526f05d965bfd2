"""Centroid clustering behind a vector-approximation file.

Vectors are stored twice: in full, and as an approximation that keeps for each
dimension only the cell, one of a few equal parts of its range, that the
component lies in. From an approximation, tables of cell edges give the least and
the greatest distance to each centroid, compared with that to their middle. If one centroid's greatest distance lies
below all others' least ones, it is the nearest. Full vectors are fetched only
where the intervals overlap, or where a vector changes its cluster and so moves
two sums. Centroids are means rounded down, computed from exact integer sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.session import run_folder

# Components below this bound keep every squared distance of up to 64 dimensions within a long.
LARGEST = 1 << 27
ROWS = 4096
_STATE = "row bigint, cells binary, old int, cluster int"


class Cells:
    """The cells of every dimension, and distances between them and centroids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, bits: int) -> None:
        self.low, self.span, self.count = low, high - low + 1, 1 << bits
        edges = low[:, None] + -(-np.arange(self.count + 1) * self.span[:, None] // self.count)
        self.first, self.last = edges[:, :-1], np.maximum(edges[:, 1:] - 1, edges[:, :-1])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) * self.count // self.span).astype(np.uint8)

    def nearest(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The nearest centroid of each approximation, -1 where more than one may be."""
        dims = np.arange(cells.shape[1])
        least, greatest = np.empty((2, len(centroids), len(cells)), np.int64)
        # Distances count from the one to the centroids' middle. What all have in common drops out, and with it most of the width.
        middle = centroids.sum(0) // len(centroids)
        for i, centroid in enumerate(centroids):
            at_first, at_last = ((edge - centroid[:, None]) ** 2 - (edge - middle[:, None]) ** 2 for edge in (self.first, self.last))
            least[i] = np.minimum(at_first, at_last)[dims, cells].sum(1)
            greatest[i] = np.maximum(at_first, at_last)[dims, cells].sum(1)
        best = greatest.argmin(0)
        rivals = (least <= greatest.min(0)).sum(0)
        return np.where(rivals == 1, best, -1)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def _exact(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid, the first of equals, and squared distance of every vector."""
    distances = np.stack([((vectors - c) ** 2).sum(1) for c in centroids])
    return distances.argmin(0), distances.min(0)


def cluster_vectors(vectors: DataFrame, order: Column, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, bits: int = 8,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Cluster vectors around ``k`` centroids; returns the clustered vectors and the centroids.

    Components are first turned into the integers floor(scale * x). Centroids start
    as the ``k`` vectors that come first by ``order``, an expression over the input
    columns. Each round assigns every vector to its nearest centroid by squared
    Euclidean distance, ties to the smaller number, and moves each centroid to its
    vectors' mean, rounded down; a centroid without vectors stays. Rounds end early
    once no vector changes its cluster, as nothing would change any more.

    The first result holds the id column, ``cluster`` and ``distance``. Only vectors
    of exactly ``dims`` components take part, all of them finite and, scaled, below
    2 ** 27. Repeated rows each take part; with fewer than ``k`` vectors there are
    fewer clusters; an empty table gives an empty result and no centroids.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "centroids")
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    small = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))  # false for null and NaN too
    usable = (F.size(vector_col) == dims) & F.forall(vector_col, small)
    vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), order.alias("turn"),
                                 scaled.cast("array<int>").alias("vector")).write.parquet(f"{folder}/vectors")
    full = spark.read.parquet(f"{folder}/vectors")
    result = f"id {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance bigint"
    centroids = np.array([r.vector for r in full.orderBy("turn", "row").limit(k).collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col), []

    ranges = full.agg(*[f(F.col("vector")[i]) for f in (F.min, F.max) for i in range(dims)]).first()
    cells = Cells(np.array(ranges[:dims], np.int64), np.array(ranges[dims:], np.int64), bits)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells.of(_matrix(batch.column("vector"), dims))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in found], pa.binary()), batch.column("vector")],
                                             ["row", "cells", "vector"])

    def judge(centroids: np.ndarray):
        """Clusters by approximation alone; ``cluster`` is -1 where they leave a doubt."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    part = batch.slice(start, ROWS)
                    held = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(-1, dims)
                    yield pa.RecordBatch.from_arrays([part.column("row"), part.column("cells"), part.column("cluster"),
                                                      pa.array(cells.nearest(held, centroids).astype(np.int32))], ["row", "cells", "old", "cluster"])
        return run

    def settle(centroids: np.ndarray, kept: tuple[str, ...]):
        """Clusters and distances by full vectors."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    part = batch.slice(start, ROWS)
                    cluster, distance = _exact(_matrix(part.column("vector"), dims), centroids)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                     [*kept, "cluster", "distance"])
        return run

    sums, counts = np.zeros((len(centroids), dims), object), np.zeros(len(centroids), object)
    state = None
    for number in range(rounds):
        # The first round needs every full vector for its sums; later ones fetch those in doubt or on the move.
        if state is None:
            fetched = full.mapInArrow(approximate, "row bigint, cells binary, vector array<int>").withColumn("old", F.lit(-1))
        else:
            state.mapInArrow(judge(centroids), _STATE).withColumn("sure", F.expr("cluster = old")) \
                .write.partitionBy("sure").parquet(f"{folder}/judged/{number}")
            judged = spark.read.schema(f"{_STATE}, sure boolean").parquet(f"{folder}/judged/{number}")
            fetched = judged.where("not sure").select("row", "cells", "old").join(full.select("row", "vector"), "row")
        kept = ("row", "cells", "old", "vector")
        fetched.select(*kept).mapInArrow(settle(centroids, kept), "row bigint, cells binary, old int, vector array<int>, cluster int, distance bigint") \
            .write.parquet(f"{folder}/settled/{number}")
        settled = spark.read.parquet(f"{folder}/settled/{number}")

        # A vector that moves counts once more in its new cluster and once less in its old one.
        moves = settled.where("cluster != old").select("vector", F.inline(F.expr("array(struct(cluster as c, 1 as n), struct(old as c, -1 as n))")))
        changes = moves.where("c >= 0").groupBy("c").agg(F.sum("n"), *[F.sum(F.col("n") * F.col("vector")[i]) for i in range(dims)]).collect()
        for change in changes:
            counts[change[0]] += change[1]
            sums[change[0]] += np.array(change[2:], object)
        if not changes:
            break
        centroids = np.array([s // n if n else c for s, n, c in zip(sums, counts, centroids.astype(object))]).astype(np.int64)
        sure = [] if state is None else [judged.where("sure").select("row", "cells", "cluster")]
        state = settled.select("row", "cells", "cluster")
        for part in sure:
            state = state.union(part)

    clustered = full.select("id", "vector").mapInArrow(settle(centroids, ("id",)), result)
    clustered.write.parquet(f"{folder}/clustered")
    return spark.read.schema(result).parquet(f"{folder}/clustered").withColumnRenamed("id", id_col), centroids.tolist()
