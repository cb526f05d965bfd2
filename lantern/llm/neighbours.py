"""Approximate nearest neighbours by largest inner product, over sharded graphs.

Every shard holds a directed graph of its distinct vectors. Greedy searches
through the graph built so far propose a vector's neighbours, and relaxed
pruning keeps those that no kept neighbour already covers. A query walks each
shard's graph with a beam; the shards' finds are scored exactly and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.session import run_folder

SHARD = 8192
QUERIES = 1024
DEGREE, BEAM, SEARCH_BEAM, SLACK, STEP = 32, 64, 160, 1.2, 4


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``beam`` nearest points met from ``start`` (-1 where fewer were met) and their squared distances.

    All queries walk at once; each expands its STEP nearest unexpanded points per round until none are left.
    """
    n, norms = len(queries), (points ** 2).sum(axis=1)
    ids = np.full((n, beam), -1, np.int64)
    ids[:, 0] = start
    far = np.full((n, beam), np.inf, np.float32)
    far[:, 0] = norms[start] - 2 * queries @ points[start]
    open_ = ids >= 0
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for no point
    seen[:, start] = seen[:, -1] = True
    live = np.arange(n)
    while len(live):
        pick = np.argsort(np.where(open_[live], far[live], np.inf), axis=1, kind="stable")[:, :STEP]
        rows = live[:, None]
        chosen = np.where(open_[rows, pick], ids[rows, pick], -1)
        open_[rows, pick] = False
        found = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(live), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        row, column = np.nonzero(found >= 0)
        new = np.full(found.shape, np.inf, np.float32)
        at = found[row, column]
        new[row, column] = norms[at] - 2 * np.einsum("ij,ij->i", points[at], queries[live[row]])
        every = np.concatenate([far[live], new], axis=1)
        best = np.argpartition(every, beam - 1, axis=1)[:, :beam]
        far[live] = np.take_along_axis(every, best, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], found], axis=1), best, 1)
        open_[live] = np.take_along_axis(np.concatenate([open_[live], found >= 0], axis=1), best, 1)
        live = live[open_[live].any(axis=1)]
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1) + (queries ** 2).sum(axis=1)[:, None]


def prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours per owner: the nearest first, leaving out those SLACK times nearer to a kept one."""
    out = np.full((len(owners), DEGREE), -1, np.int64)
    for start in range(0, len(owners), 512):
        own, near = owners[start:start + 512], np.sort(candidates[start:start + 512], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == own[:, None]] = -1
        place = points[near]
        norms = (place ** 2).sum(axis=2)
        apart = norms[:, :, None] + norms[:, None, :] - 2 * place @ place.transpose(0, 2, 1)
        here = points[own]
        away = norms + (here ** 2).sum(axis=1)[:, None] - 2 * np.einsum("ijk,ik->ij", place, here)
        away[near < 0] = np.inf
        alive, rows = away.copy(), np.arange(len(own))
        for slot in range(DEGREE):
            best = alive.argmin(axis=1)
            some = np.isfinite(alive[rows, best])
            if not some.any():
                break
            out[start:start + 512][some, slot] = near[rows, best][some]
            alive[SLACK ** 2 * apart[rows, best] <= away] = np.inf
            alive[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbour lists (-1 for none) and the entry point; vectors join in random order, in batches that double."""
    n = len(points)
    graph = np.full((n, DEGREE), -1, np.int64)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(3).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        batch = order[done:done + min(done, 1024)]
        met, _ = beam_search(points, graph, start, points[batch], BEAM)
        mates = np.random.default_rng(done).choice(batch, (len(batch), min(8, len(batch)))) if done < 64 else met[:, :0]
        graph[batch] = prune(points, batch, np.concatenate([met, mates], axis=1))
        done += len(batch)
        owner = np.repeat(batch, DEGREE)
        other = graph[batch].ravel()
        owner, other = owner[other >= 0], other[other >= 0]
        near = ((points[owner] - points[other]) ** 2).sum(axis=1)
        by = np.lexsort((near, other))
        owner, other = owner[by], other[by]
        first = np.flatnonzero(np.r_[True, other[1:] != other[:-1]])
        turn = np.arange(len(other)) - np.repeat(first, np.diff(np.r_[first, len(other)]))
        kept = turn < 2 * DEGREE  # the nearest new links back compete for a place
        back = np.full((len(first), 2 * DEGREE), -1, np.int64)
        back[np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(other)]))[kept], turn[kept]] = owner[kept]
        graph[other[first]] = prune(points, other[first], np.concatenate([graph[other[first]], back], axis=1))
    return graph, start


def _usable(vector: str) -> Column:
    """Whether a vector takes part: not null or zero, and all its components finite."""
    parts = F.col(vector)
    return (F.coalesce(F.forall(parts, lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))
            & F.coalesce(F.exists(parts, lambda x: x != 0), F.lit(False)))


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard: its graph, its distinct vectors and the ``copies`` smallest ids of each.

    Copies of a vector beyond that number can't be among the nearest, as ties go to smaller ids.
    """
    first = Window.partitionBy("v").orderBy("id")
    kept = vectors.withColumn("turn", F.row_number().over(first)).where(F.col("turn") <= copies)
    distinct = kept.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("dims", F.size("v"))
    stored = f"{run_folder(vectors.sparkSession, 'neighbours')}/distinct"
    distinct.write.parquet(stored)
    distinct = vectors.sparkSession.read.parquet(stored)
    shards = {r["dims"]: -(-r["count"] // SHARD) for r in distinct.groupBy("dims").count().collect()}
    if not shards:
        return distinct.selectExpr("dims", "0 shard", "0 shards", "binary('') points", "binary('') graph", "0 entry", "array(ids) ids")
    many = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("dims")]

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["v"].to_list()).astype(np.float64)
        # One more component makes all vectors equally long, so the nearest is the one of largest inner product.
        squares = (points ** 2).sum(axis=1)
        scale = np.sqrt(squares.max())
        points = np.concatenate([points, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]], axis=1) / scale
        graph, entry = build_graph(points.astype(np.float32))
        return pd.DataFrame({"dims": rows["dims"].iloc[:1], "shard": rows["shard"].iloc[:1], "shards": rows["shards"].iloc[:1],
                             "points": [np.stack(rows["v"].to_list()).astype("<f8").tobytes()], "graph": [graph.astype("<i4").tobytes()],
                             "entry": [entry], "ids": [[list(i) for i in rows["ids"]]]})

    placed = distinct.withColumn("shards", many.cast("int")).withColumn("shard", F.pmod(F.xxhash64("v"), "shards").cast("int"))
    return placed.groupBy("dims", "shard").applyInPandas(
        build, "dims int, shard int, shards int, points binary, graph binary, entry int, ids array<array<bigint>>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query, other than the query's own id.

    Columns ``query_id``, ``rank`` (from 1), the id column and ``score``, the
    product in double precision; ties go to smaller ids. Vectors that are null,
    zero or hold null or non-finite components take no part, nor do ids that are
    null; vectors meet queries of their own length only. Empty inputs give an
    empty result; other columns are left out.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    shape = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & _usable("v"))
    build_index(shape(vectors), k + 1).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    asked = shape(queries).withColumn("dims", F.size("v"))
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.groupBy("dims", "block").agg(F.collect_list(F.struct("id", "v")).alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (part for batch in batches for at in range(batch.num_rows) for part in batch.slice(at, 1).to_pylist()):
            if row["points"] is not None:  # a shard, followed by the queries sent to it
                exact, entry, ids = np.frombuffer(row["points"], "<f8").reshape(-1, row["dims"]), row["entry"], row["ids"]
                squares = (exact ** 2).sum(axis=1)
                points = (np.concatenate([exact, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]], axis=1) / np.sqrt(squares.max())).astype(np.float32)
                graph = np.frombuffer(row["graph"], "<i4").reshape(len(points), -1)
                continue
            wanted = np.array([q["v"] for q in row["queries"]])
            walk = np.concatenate([wanted / np.sqrt((wanted ** 2).sum(axis=1))[:, None], np.zeros((len(wanted), 1))], axis=1).astype(np.float32)
            met, _ = beam_search(points, graph, entry, walk, max(SEARCH_BEAM, 2 * k))
            out = []
            for query, vector, found in zip(row["queries"], wanted, met):
                found = found[found >= 0]
                scores = (exact[found] * vector).sum(axis=1)
                near = [(-s, i) for s, f in zip(scores.tolist(), found) for i in ids[f] if i != query["id"]]
                out += [(query["id"], i, -s) for s, i in sorted(near)[:k]]
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    # Query blocks travel to the shards. A shard is sent once, or to a few tasks where there are fewer shards than cores.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = min(blocks, -(-spark.sparkContext.defaultParallelism // max(1, index.count())))
    sent = asked.join(index.select("dims", "shard"), "dims").withColumn("part", F.col("block") % parts)
    held = index.drop("shards").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("block", F.lit(-1))
    keys = ["dims", "shard", "part"]
    met = held.unionByName(sent, allowMissingColumns=True).repartition(tasks, *keys).sortWithinPartitions(*keys, "block")
    found = met.mapInArrow(search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
