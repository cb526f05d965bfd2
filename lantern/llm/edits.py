"""How well fingerprints recognise an edited document: each text against a copy that ends like the next one."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text
from lantern.llm.imatch import fingerprint, likeness

SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_edits(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them.

    The edited text has its last quarter replaced by the beginning of the next
    document in order of ``doc_id`` (the first follows the last). Documents are
    dealt out in ranges of ids, each with a copy of the document that follows
    it, so every task sees its neighbours and texts move once. Null texts count
    as empty; rows without an id are left out.
    """
    ids = docs.where("doc_id is not null")
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.agg(F.min("doc_id").alias("first"),
                   F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("rest")).first()
    starts = np.unique([cuts["first"], *cuts["rest"]] if cuts["first"] is not None else [])

    @F.pandas_udf("array<int>")
    def places(doc_id: pd.Series) -> pd.Series:
        """A document's range, and after it (as -1 - range) the one it follows upon, if it starts its own."""
        at = np.searchsorted(starts, doc_id, side="right") - 1
        return pd.Series([[a, -1 - (a - 1) % len(starts)] if starts[a] == i else [a] for a, i in zip(at.tolist(), doc_id)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text, follows in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "follows"))):
                own = fingerprint(text, terms)
                if last is not None:
                    before, old, print_ = last
                    cut = len(old) // 4
                    edited = old[:len(old) - cut] + text[:cut]
                    new = fingerprint(edited, terms)
                    rows.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), print_, new,
                                 likeness(print_, new), likeness(print_, own)))
                last = None if follows else (doc_id, text, own)
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names), schema=kinds, preserve_index=False)

    kinds = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                       ("near_edited", pa.float64()), ("near_next", pa.float64())])
    dealt = ids.select("doc_id", whole_text("text").alias("text"), F.explode(places("doc_id")).alias("at"))
    dealt = dealt.select("doc_id", "text", (F.col("at") < 0).alias("follows"), F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")).alias("at"))
    return dealt.repartitionByRange("at").sortWithinPartitions("at", "follows", "doc_id").mapInArrow(compare, SCHEMA)
