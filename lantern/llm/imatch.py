"""I-Match document fingerprints over several randomised lexicons.

The lexicon keeps terms within a band of document frequency, that is, of inverse
document frequency. A fingerprint hashes the sorted distinct lexicon terms of a
text: once for the whole lexicon, and once for each of many random subsets.
Subsets come in levels, each keeping half of the terms of the one before, so
texts of any length have subsets that see about one term; there an edited copy
keeps a share of its hashes that follows the share of terms it kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text

# Terms are counted by hash slot. Terms that share a slot add about (distinct terms of a document) / SLOTS
# to its share of documents; that error doesn't grow with the corpus.
SLOTS = 1 << 20
BLOCK = 1 << 10
# At the last level a subset sees about one term of the largest possible lexicon.
LEVELS, SUBSETS = SLOTS.bit_length() - 1, 12
WIDTH = 4
EMPTY = "0" * WIDTH
_SEEDS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(SUBSETS)], np.uint64)[:, None]


def term_hashes(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's words, without regard to case."""
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, set(text.lower().split())), np.uint64))


def lexicon(docs: DataFrame, low: float = 0.0005, high: float = 0.02, text_col: str = "text") -> np.ndarray:
    """Which term slots are held by a share of all documents between ``low`` and ``high``.

    Every whole document counts. Counts are added up by block of slots, so each
    task sends a fixed size and the driver receives SLOTS numbers at any scale.
    """
    schema = "block int, held binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS, "<i8")
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                held[np.unique(term_hashes(text) % SLOTS).astype(np.int64)] += 1
        rows = held.reshape(-1, BLOCK)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["block", "held"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, held in zip(batch.column("block").to_pylist(), batch.column("held").to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(held, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["block", "held"])

    counts = docs.select(whole_text(text_col).alias("text")).mapInArrow(count, schema)
    held = np.zeros((SLOTS // BLOCK, BLOCK), np.int64)
    for row in counts.repartition("block").mapInArrow(add, schema).collect():
        held[row.block] = np.frombuffer(row.held, "<i8")
    share = held.ravel() / max(1, docs.count())
    return np.packbits((share >= low) & (share <= high))


def fingerprint(text: str, terms: np.ndarray) -> str:
    """Hex fingerprint of a whole text under a lexicon: WIDTH digits for the lexicon and each subset.

    It ends with the last level at which a subset sees a term. Equal texts have equal fingerprints. A text without lexicon terms is
    fingerprinted by all its words, one without words by zeros.
    """
    hashes = term_hashes(text)
    slot = (hashes % SLOTS).astype(np.int64)
    kept = hashes[(terms[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)]
    kept = kept if len(kept) else hashes
    if not len(kept):
        return EMPTY
    # Level i of a subset keeps the terms whose draw lies below 2 ** (64 - i).
    draws = kept * _SEEDS
    draws ^= draws >> np.uint64(29)
    draws *= np.uint64(0xBF58476D1CE4E5B9)
    out = [_digits(kept)]
    for level in range(1, LEVELS + 1):
        chosen = draws < np.uint64(1 << (64 - level))
        if not chosen.any():
            break
        out += [_digits(kept[row]) if some else EMPTY for row, some in zip(chosen, chosen.any(axis=1))]
    return "".join(out)


def _digits(terms: np.ndarray) -> str:
    return f"{xxhash.xxh3_64_intdigest(terms.tobytes()) % 0xFFFF + 1:04x}"


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1.

    1 if they are equal; else the share of equal hashes among the subsets that
    saw a term of either text, at the sparsest level where half of them did.
    """
    if a == b:
        return 1.0
    step, size = SUBSETS * WIDTH, max(len(a), len(b))
    a, b = a.ljust(size, "0"), b.ljust(size, "0")
    for start in range(size - step, 0, -step):
        pairs = [(a[i:i + WIDTH], b[i:i + WIDTH]) for i in range(start, start + step, WIDTH)]
        seen = [x == y for x, y in pairs if x != EMPTY or y != EMPTY]
        if len(seen) >= SUBSETS // 2 or start == WIDTH:
            return sum(seen) / max(1, len(seen))
    return 0.0


def fingerprint_documents(docs: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` of every whole text.

    Null texts count as empty, repeated rows stay, an empty table gives an empty
    result, and other columns are left out.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = [fingerprint(t, terms) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints, pa.string())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(mark, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)
