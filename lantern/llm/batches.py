"""Arrow batch helpers for operators that read whole texts inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

# A slice holds the text of many short documents or of one long one.
SLICE_BYTES = 4 << 20


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = batch.column(column).fill_null(b"" if pa.types.is_binary(batch.schema.field(column).type) else "")
        start, held = 0, 0
        for row, value in enumerate(pa.compute.binary_length(sizes).to_pylist()):
            if held and held + value > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += value
        if start < batch.num_rows:
            yield batch.slice(start)
