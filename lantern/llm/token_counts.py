"""Token counts behind a persistent cache keyed by text digest and tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text
from lantern.llm.bpe import encoder
from lantern.session import run_folder

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"

_counters: dict[str, Callable[[list[str]], list[int]]] = {}


def _counter(kind: str, content: bytes, version: str) -> Callable[[list[str]], list[int]]:
    """Counting function of a tokenizer file, built once per process."""
    if version not in _counters:
        if kind == "model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=content)
            _counters[version] = lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
        else:
            try:
                bpe = encoder(content.decode())
                _counters[version] = lambda texts: [len(ids) // 4 for ids in bpe.encode_fast(texts)]
            except ValueError:
                from tokenizers import Tokenizer

                library = Tokenizer.from_str(content.decode())
                library.no_truncation()
                library.no_padding()
                _counters[version] = lambda texts: [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    return _counters[version]


def count_tokens(docs: DataFrame, path: str, cache: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: id column, ``n_bytes``, ``n_tokens``.

    ``path`` is a ``tokenizer.json`` or a sentencepiece ``.model`` file; no
    begin, end or padding tokens are counted. ``cache`` is a Parquet folder of
    earlier counts (made when absent, a fresh folder by default). Texts whose
    digest it lacks are encoded once each and appended, so a rerun encodes
    nothing. Null texts count as empty; repeated rows each get their row; an
    empty table gives an empty result; other columns are left out.
    """
    spark = docs.sparkSession
    with open(path, "rb") as f:
        content = f.read()
    kind, version = path.rsplit(".", 1)[-1], hashlib.sha256(content).hexdigest()
    cache = cache or f"{run_folder(spark, 'token-counts')}/cache"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def counts() -> DataFrame:  # two runs at once may have stored the same digest
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(kind, content, version)
        for part in slices(batches, "text"):
            n = counter(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array([version] * len(n)), pa.array(n, pa.int64())],
                                             ["digest", "tokenizer", "n_tokens"])

    # Copies are dropped before anything is joined, so a text that many documents share is sent once per task.
    misses = rows.select("digest", "text").dropDuplicates(["digest"]).join(counts(), "digest", "left_anti")
    misses.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)

    stored = f"{run_folder(spark, 'token-counts')}/sizes"
    rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).write.parquet(stored)
    sized = spark.read.parquet(stored)
    # Fewer than 1,000 texts can each be held by over a thousandth of all rows; their counts go to every task.
    common = sized.groupBy("digest").count().where(F.col("count") > sized.count() / 1000).join(counts(), "digest")
    common = F.broadcast(spark.createDataFrame(common.select("digest", "n_tokens").collect(), "digest binary, n_tokens bigint"))
    rest = sized.join(common, "digest", "left_anti").join(counts(), "digest")
    return sized.join(common, "digest").unionByName(rest).select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
