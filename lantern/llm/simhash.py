"""SimHash near-duplicates, found with covering masks that miss no pair within the radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text
from lantern.llm.components import connected_components
from lantern.session import run_folder

BITS = 64
# Buckets up to this many fingerprints are compared pair by pair, larger ones through their neighbourhoods.
PAIRWISE = 24


def fingerprint(text: str, words: int = 3) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space; a bit is set where it
    is set in over half of the shingles' XXH64 values (seed 42).
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        total += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes), bitorder="little").tobytes(), "little")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one keeps none of any ``radius`` bits.

    Bits are labelled in turn with the non-zero binary vectors of radius + 1
    dimensions. A mask belongs to a non-zero vector and keeps the bits whose
    label has an odd product with it; for any ``radius`` labels some vector is
    orthogonal to all, so two fingerprints that differ there agree under its mask.
    """
    vectors = [v for v in product((0, 1), repeat=radius + 1) if any(v)]
    odd = lambda v, bit: sum(a * b for a, b in zip(v, vectors[bit % len(vectors)])) % 2
    return [sum(1 << bit for bit in range(BITS) if odd(v, bit)) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints ``f`` within ``radius`` differing bits.

    Fingerprints meet in the buckets of each covering mask. Small buckets are
    compared pair by pair. The members of crowded ones are linked to the points
    one bit away instead: two fingerprints share such a point exactly if they
    differ in at most two bits, so groups of any size give edges in proportion
    to their members. For other radii than 2 every bucket is compared by pairs.
    """
    table = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("f").bitwiseAND(F.lit(_signed(m))).alias("k"))
                                for i, m in enumerate(covering_masks(radius))]))
    banded = prints.select("f", table.alias("x")).select("f", "x.t", "x.k")
    shared = banded.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    met = banded.join(shared, ["t", "k"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    small = met.where(F.col("n") <= PAIRWISE) if radius == 2 else met
    small = small.groupBy("t", "k").agg(F.collect_list("f").alias("fs"))
    pairs = small.select("fs", F.explode("fs").alias("a")).select("a", F.explode("fs").alias("b")).where("a < b").where(close)
    if radius != 2:
        return pairs.distinct()
    crowded = met.where(F.col("n") > PAIRWISE).select("f").distinct()
    points = F.explode(F.array(F.col("f"), *[F.col("f").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(BITS)]))
    around = crowded.select("f", points.alias("p"))
    meeting = around.groupBy("p").agg(F.min("f").alias("a"), F.max("f").alias("z")).where("a != z").select("p", "a")
    return pairs.union(around.join(meeting, "p").where("a != f").select("a", F.col("f").alias("b"))).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: the id column, ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; the component id is the smallest id reachable over links. Null, empty
    and blank texts have fingerprint zero and are linked like any other.
    Repeated rows keep their own rows, an empty table gives an empty result, and
    other columns are left out. Rows with a null id do not name a component.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = np.array([fingerprint(t, words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "f"])

    stored = f"{run_folder(spark, 'simhash')}/fingerprints"
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    rows.mapInArrow(mark, f"id {kind}, f bigint").write.parquet(stored)
    marked = spark.read.schema(f"id {kind}, f bigint").parquet(stored)

    prints = marked.groupBy("f").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(prints.select("f"), radius)).withColumnRenamed("node", "f")
    rooted = prints.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("f", "component_id")
    return marked.join(named, "f").select(F.col("id").alias(id_col), F.col("f").alias("fingerprint"), "component_id")
