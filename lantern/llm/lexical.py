"""Ranked lexical search of a whole corpus, scoring documents of equal word bags once.

A score depends only on how often a document holds the words that are asked for
and on its length norm. So every document is cut down to its *bag*: those words
with their counts. Documents of equal bag and norm form a class. They are brought
together by a hash and compared in full, scored once, and the class is then
expanded into its members by ascending id. As no question wants more than ``k``
documents, a class keeps its ``k`` smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text
from lantern.session import run_folder

# Questions answered in one pass over the documents: their words go to every task.
BLOCK_ITEMS, BLOCK_BYTES = 1024, 4 << 20
# Rows and words of one matrix product. Sums over so many words are exact in doubles.
ROWS, TERMS = 1024, 4096
# ASCII letters in lower case and digits stay, other ASCII characters part words; all else belongs to words.
_FOLDED = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    """The words of a whole text in UTF-8: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(_FOLDED).split()


def _blocks(items: Iterable[Row]) -> Iterator[list[Row]]:
    block, held = [], 0
    for item in items:
        size = len((item.text or "").encode())
        if block and (len(block) == BLOCK_ITEMS or held + size > BLOCK_BYTES):
            yield block
            block, held = [], 0
        block.append(item)
        held += size
    if block:
        yield block


class _Best:
    """The ``k`` best documents of every question among those seen so far."""

    def __init__(self, n_items: int, k: int) -> None:
        self.k, self.floor = k, np.zeros(n_items, np.int64)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def _first(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Places of each question's ``k`` best, equal scores by ascending id."""
        order = np.lexsort((doc, -score, item))
        starts = np.flatnonzero(np.concatenate([[True], item[order][1:] != item[order][:-1]])[: len(order)])
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
        return order[rank < self.k]

    def add(self, scores: np.ndarray, members: list[np.ndarray]) -> None:
        """Add classes: a row of ``scores`` and the ascending ids of each."""
        row, item = np.nonzero((scores > 0) & (scores >= self.floor))
        first = np.array([ids[0] for ids in members])
        best = self._first(item, scores[row, item], first[row])
        row, item = row[best], item[best]
        sizes = np.array([len(members[r]) for r in row], np.int64)
        self.item = np.concatenate([self.item, np.repeat(item, sizes)])
        self.score = np.concatenate([self.score, np.repeat(scores[row, item], sizes)])
        self.doc = np.concatenate([self.doc, *(members[r] for r in row)])
        best = self._first(self.item, self.score, self.doc)
        self.item, self.score, self.doc = self.item[best], self.score[best], self.doc[best]
        full = np.flatnonzero(np.bincount(self.item, minlength=len(self.floor)) == self.k)
        lowest = np.full(len(self.floor), np.iinfo(np.int64).max)
        np.minimum.at(lowest, self.item, self.score)
        self.floor[full] = lowest[full]


def _search_block(texts: DataFrame, block: list[Row], k: int, folder: str) -> DataFrame:
    spark = texts.sparkSession
    asked = [sorted(set(terms(item.text or ""))) for item in block]
    number = {term: i for i, term in enumerate(sorted({t for words in asked for t in words}))}
    # Which question asks for which word, ordered by word.
    pairs = np.array(sorted((number[t], i) for i, words in enumerate(asked) for t in words), np.int64).reshape(-1, 2)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, held = [], []
            for text in part.column("text").to_pylist():
                words = terms(text)
                known = np.array([n for n in map(number.get, words) if n is not None], np.int32)
                sizes.append(len(words))
                held.append(np.stack(np.unique(known, return_counts=True), 1).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(held, pa.binary())], ["id", "n", "bag"])

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(number), np.int64)
        for batch in batches:
            for bag in batch.column("bag").to_pylist():
                counts[np.frombuffer(bag, "<i4")[::2]] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "df"])

    texts.mapInArrow(bags, "id bigint, n bigint, bag binary").write.parquet(f"{folder}/bags")
    stored = spark.read.schema("id bigint, n bigint, bag binary").parquet(f"{folder}/bags")
    n_docs, n_words = stored.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(number), np.int64)
    for term, df in stored.select("bag").mapInArrow(document_counts, "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Best(len(block), k)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                held = [np.frombuffer(b, "<i4").reshape(-1, 2) for b in part.column("bag").to_pylist()]
                row = np.repeat(np.arange(len(held)), [len(h) for h in held])
                term, tf = np.concatenate(held).astype(np.int64).T
                norm = part.column("m").to_numpy()[row]
                worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
                scores = np.zeros((len(held), len(block)), np.int64)
                for low in range(0, len(number), TERMS):
                    asks = pairs[np.searchsorted(pairs[:, 0], low) : np.searchsorted(pairs[:, 0], low + TERMS)]
                    wanted, given = np.zeros((TERMS, len(block))), np.zeros((len(held), TERMS))
                    wanted[asks[:, 0] - low, asks[:, 1]] = 1
                    here = (term >= low) & (term < low + TERMS)
                    given[row[here], term[here] - low] = worth[here]
                    scores += (given @ wanted).astype(np.int64)
                found.add(scores, [np.array(ids, np.int64) for ids in part.column("members").to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array(found.item), pa.array(found.doc), pa.array(found.score)], ["item", "doc", "score"])

    norm = F.expr(f"10 + (90 * n * {n_docs}L) div {n_words or 1}L").alias("m")
    rows = stored.where("id is not null and length(bag) > 0").select("id", norm, "bag").withColumn("code", F.xxhash64("m", "bag"))
    # The window's limit takes effect before its shuffle too, so a class of any size sends k rows a task.
    alike = ["code", "m", "bag"]
    smallest = rows.withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy("id"))).where(F.col("place") <= k)
    classes = smallest.groupBy(*alike).agg(F.sort_array(F.collect_list("id")).alias("members"))
    found = classes.select("m", "bag", "members").mapInArrow(best, "item bigint, doc bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item.id) for i, item in enumerate(block)], "item bigint, id bigint")
    return ranked.join(names, "item").select("id", "rank", "doc", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: item column, ``rank`` from 1, id column, ``score``.

    Every document is ranked for every item; documents without any of an item's
    words have no score and no rank. The score is an integer form of BM25 with the
    length norm 0.1 + 0.9 * length / mean length. Equal scores go by ascending id.

    Null texts have no words. Documents without an id count in the statistics but
    can't be found; documents that repeat an id are ranked each on their own, as
    are repeated items. Empty tables give an empty result; other columns are
    ignored. Items are taken in blocks of bounded size, each answered by one pass
    over the documents.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lexical-search")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), whole_text(text_col).alias("text"))
    wanted = items.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).alias("text"))
    schema = "id bigint, rank int, doc bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for number, block in enumerate(_blocks(wanted.toLocalIterator())):
        _search_block(texts, block, k, f"{folder}/{number}").write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(schema).parquet(f"{folder}/found").select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
