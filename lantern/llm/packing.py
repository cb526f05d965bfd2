"""Best-fit packing of tokenised documents into fixed-length training sequences.

Pieces are placed in bulk steps, longest first. Lengths are whole numbers up to
the capacity, so the range-sorted pieces and the range-sorted gaps are both held
as runs of equal size: a sweep gives a run of pieces the smallest gaps that hold
them, pieces that want the same gap are told apart by their rank in the run, the
gaps shrink, and the sweep repeats. The runs number at most a few per length
however many documents there are; ranking the pieces and looking up their places
is done where the rows are.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text
from lantern.llm.bpe import encoder, read_spec
from lantern.session import run_folder


def sweep(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, by best fit, longest first.

    Rows are (length, first rank, first sequence, offset): the pieces of that
    length from that rank on lie at ``offset`` of consecutive sequences, up to
    the next row's rank. Every row uses up a run of pieces or a run of gaps, so
    their number depends on the capacity alone.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap size: (first sequence, how many)
    sizes: list[int] = []
    opened, places = 0, []

    def free(size: int, first: int, many: int) -> None:
        if size and many:
            if not gaps[size]:
                bisect.insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                many = -(-(total - rank) // (capacity // length))
                free(capacity, opened, many)
                opened += many
                continue
            size = sizes[at]
            first, many = gaps[size].pop()
            if not gaps[size]:
                del sizes[at]
            used = min(many, total - rank)
            places.append((length, rank, first, capacity - size))
            free(size, first + used, many - used)
            free(size - length, first, used)
            rank += used
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def _cuts(size: int, capacity: int) -> list[int]:
    """Piece boundaries of a document: full pieces at its end, the rest first."""
    return [0, *range((size - 1) % capacity + 1, size + 1, capacity)]


def pack_documents(docs: DataFrame, path: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    A document is its token ids and ``end_id``. Only documents beyond the
    capacity are cut; their first piece may be shorter. One row per piece: the
    id column, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` over little-endian 32-bit ids, ``sequence_id``, ``offset`` and,
    with ``with_ids``, ``ids``. A null or empty text is its end id alone,
    repeated rows are packed each for itself, an empty table gives an empty
    result, and other columns are left out.
    """
    spark, spec = docs.sparkSession, read_spec(path)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, turn bigint"
              + ", ids array<int>" * with_ids)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, turns = encoder(spec), TaskContext.get().partitionId(), Counter()
        for part in slices(batches, "text"):
            rows, ids = [], []
            for at, body in enumerate(bpe.encode_fast(part.column("text").to_pylist())):
                body += end
                bounds = _cuts(len(body) // 4, capacity)
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((at, piece, a, b - a, zlib.crc32(body[4 * a:4 * b]), task, turns[b - a]))
                    turns[b - a] += 1
                ids.append(body)
            if not rows:
                continue
            columns = np.array(rows, np.int64).T
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            out = [part.column("id").take(pa.array(columns[0])), *(pa.array(c).cast(t) for c, t in zip(columns[1:], types))]
            if with_ids:  # the pieces of a document follow each other
                ends = pa.array(np.cumsum([0, *columns[3]]), pa.int32())
                out.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            names = ["id", "piece", "start", "length", "ids_crc32", "task", "turn", "ids"]
            yield pa.RecordBatch.from_arrays(out, names[:len(out)])

    stored = f"{run_folder(spark, 'packing')}/pieces"
    docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(cut, schema).write.parquet(stored)
    pieces = spark.read.schema(schema).parquet(stored)

    # A piece's rank among all pieces of its length: those of earlier tasks, then its turn in its own.
    held = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = held.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = sweep(counts, capacity)
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy()
        row = places[np.searchsorted(keys, length.to_numpy() << 48 | rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank - row[:, 1], "offset": row[:, 3]})

    placed = pieces.join(bases, ["task", "length"]).withColumn("at", place("length", F.col("base") + F.col("turn")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset",
                         *["ids"] * with_ids)
