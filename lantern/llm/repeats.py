"""Passages that stand more than once in a corpus, found by comparing groups of neighbouring windows.

A window is a run of consecutive words of one document. Of the half windows inside
a window the one of smallest hash speaks for it. Equal windows choose equal halves,
so windows can only repeat where their speaker does. Two steps find those that do:

* neighbouring windows with the same speaker form a group. A group whose words all
  stand elsewhere too repeats as a whole, which settles the inner part of every
  repeated passage with one row for about eight windows;
* where a speaker stands among different words, as at the ends of a repeated
  passage, the windows of one group of each wording are looked up one by one.

:func:`without_repeats` removes windows of the wanted length. The same two steps
over its doubles, within what repeats, measure how long the repeated passages are.

Within a slice of documents repeats are settled on the spot and sent on as runs.
However common a passage is, the task that counts it sees at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text
from lantern.session import run_folder

SLICE_BYTES = 8 << 20
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUNS = "id bigint, starts array<int>, ends array<int>"
_SPANS = "length int, id bigint, first int, last int"


class Words:
    """The words of a slice of documents, one after the other, as 64-bit hashes."""

    def __init__(self, texts: list[str]) -> None:
        words = [text.encode().split() for text in texts]  # bytes split at the six ASCII blanks only
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.hashes = np.frombuffer(b"".join(xxhash.xxh64_digest(w) for ws in words for w in ws), "<u8")
        self.ends = np.repeat(self.offsets[1:], self.sizes)

    def fits(self, length: int) -> np.ndarray:
        """For each word, whether ``length`` words from it on lie in its document."""
        return np.arange(len(self.hashes)) + length <= self.ends

    def spans(self, first: np.ndarray | slice, last: np.ndarray | slice, base: np.uint64) -> np.ndarray:
        """Hash of the words from each of ``first`` to before the like one of ``last``."""
        n = len(self.hashes)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * np.multiply.accumulate(np.full(n, base)))])
        # Dividing by the base's power at i makes equal words give equal sums wherever they stand.
        inverse = np.multiply.accumulate(np.full(n, np.uint64(pow(int(base), -1, 1 << 64))))
        out = (sums[last] - sums[first]) * inverse[first]
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(32))

    def windows(self, length: int, base: np.uint64 = _BASES[0]) -> np.ndarray:
        """Hash of the ``length`` words from each word on; only those that fit mean anything."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        if n >= length:
            out[: n - length + 1] = self.spans(slice(0, n - length + 1), slice(length, n + 1), base)
        return out

    def speakers(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of half windows, and for each window of ``length`` words the first of its halves with the smallest hash."""
        half = (length + 1) // 2
        hashes = self.windows(half)
        at, span, width = np.arange(len(hashes)), 1, length - half + 1

        def smaller(step: int) -> np.ndarray:
            right = np.concatenate([at[step:], at[len(at) - step :]]) if len(at) > step else at
            return np.where(hashes[at] <= hashes[right], at, right)

        while span * 2 <= width:
            at, span = smaller(span), span * 2
        return hashes, smaller(width - span) if width > span else at


def _covered(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` places lies from one of ``first`` to before the like one of ``last``."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1))[:size] > 0


def _placed(words: Words, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The runs in ``starts`` and ``ends`` of a slice's documents as places in the slice."""
    doc = np.repeat(np.arange(part.num_rows), part.column("starts").value_lengths().to_numpy(zero_copy_only=False))
    # Another text of the same id may be longer than this one.
    return tuple(words.offsets[doc] + np.minimum(part.column(c).flatten().to_numpy(), words.sizes[doc]) for c in ("starts", "ends"))


def _runs(flags: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last place of each run of set flags within one group."""
    same = flags[1:] & flags[:-1] & (groups[1:] == groups[:-1])
    return np.flatnonzero(flags & ~np.concatenate([[False], same])), np.flatnonzero(flags & ~np.concatenate([same, [False]])) + 1


def _groups(words: Words, length: int, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring wanted windows with one speaker.

    Gives the speaker's hash, the hash of all the group's words, the first and one
    past the last place at which its windows start, and whether it is crowded out:
    of the wordings around one speaker only two in a slice go by the speaker's
    hash, which shows that there are several, and the others by their own. No group
    is as long as two windows, so wordings found for doubled lengths never mix.
    """
    hashes, chosen = words.speakers(length)
    groups = np.where(wanted, chosen, -1)
    first = np.flatnonzero((groups >= 0) & (np.concatenate([[-1], groups[:-1]]) != groups))
    last = np.flatnonzero((groups >= 0) & (np.concatenate([groups[1:], [-1]]) != groups)) + 1
    speaker, wording = hashes[groups[first]], words.spans(first, last - 1 + length, _BASES[1])
    _, where, back = np.unique(wording, return_index=True, return_inverse=True)
    order = np.lexsort((wording[where], speaker[where]))
    third = np.zeros(len(where), bool)
    third[order[2:]] = speaker[where][order[2:]] == speaker[where][order[:-2]]
    crowded = third[back]
    return np.where(crowded, wording, speaker), wording, first, last, crowded


def _single(words: Words, length: int, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every wanted window as a group of its own, known by two hashes."""
    at = np.flatnonzero(wanted)
    return words.windows(length)[at], words.windows(length, _BASES[1])[at] >> np.uint64(33), at, at + 1, np.zeros(len(at), bool)


def _sightings(words: Words, ids: pa.Array, length: int, key: np.ndarray, tag: np.ndarray, first: np.ndarray, last: np.ndarray,
               crowded: np.ndarray) -> pa.RecordBatch:
    """One row per group of windows new to the slice, and one per run of windows that the slice itself repeats."""
    _, where, back, counts = np.unique(key ^ (tag * _BASES[0]), return_index=True, return_inverse=True, return_counts=True)
    known = counts[back] > 1
    begin, end = _runs(_covered(len(words.hashes), first[known], last[known]), words.ends)
    doc = np.searchsorted(words.offsets, begin, "right") - 1
    # Settled runs need no company: each gets a key of its own and already counts as repeated.
    own = np.array([xxhash.xxh64_intdigest(f"{i}:{s}:{length}") for i, s in zip(ids.take(pa.array(doc)).to_pylist(), (begin - words.offsets[doc]).tolist())], np.uint64)
    settled = np.ones(len(own), bool)
    pieces = [(key[where], tag[where], first[where], last[where], known[where], crowded[where]), (own, own, begin, end, settled, ~settled)]
    key, tag, begin, end, many, crowded = (np.concatenate(column) for column in zip(*pieces))
    doc = np.searchsorted(words.offsets, begin, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(tag.view(np.int64)), pa.array(np.full(len(key), length, np.int32)), ids.take(pa.array(doc)),
         pa.array((begin - words.offsets[doc]).astype(np.int32)), pa.array((end - words.offsets[doc]).astype(np.int32)), pa.array(many), pa.array(crowded)],
        ["key", "tag", "length", "id", "first", "last", "many", "crowded"])


def _seen(docs: DataFrame, groups: Callable, wanted: Callable[[Words, pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Sightings of the groups of windows that ``wanted`` names, length by length, for each slice."""
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part.column("text").to_pylist())
            for length, flags in wanted(words, part) if len(words.hashes) else ():
                if flags.any():
                    yield _sightings(words, part.column("id"), length, *groups(words, length, flags))

    return docs.mapInArrow(seen, f"key bigint, tag bigint, {_SPANS}, many boolean, crowded boolean")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's runs in order, those that overlap or touch as one."""
    for batch in batches:
        starts, ends = [], []
        for runs in batch.column("runs"):
            first, last = (runs.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(first, kind="stable")
            reach = np.maximum.accumulate(last[order])
            cut = np.flatnonzero(first[order][1:] > reach[:-1])
            starts.append(first[order][np.concatenate([[0], cut + 1])])
            ends.append(reach[np.concatenate([cut, [len(reach) - 1]])])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))],
                                         ["id", "starts", "ends"])


def repeated_windows(docs: DataFrame, words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows of ``words`` words that stand more than once, per document that has some.

    ``starts`` and ``ends`` (exclusive) are runs of places, counted in words, at
    which such windows start. ``longest`` is the greatest length, of ``words``
    doubled again and again, at which a window of the document repeats.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), whole_text(text_col).alias("text"))

    def stored(found: DataFrame, name: str) -> DataFrame:
        # A step is read back from its files, so what it shuffled needs no disk any longer.
        before = spark.conf.get(_DROP_SHUFFLES, "false")
        spark.conf.set(_DROP_SHUFFLES, "true")
        try:
            found.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(_DROP_SHUFFLES, before)
        return spark.read.schema(found.schema).parquet(f"{folder}/{name}")

    def within(runs: DataFrame) -> DataFrame:
        runs = runs.withColumnRenamed("id", "run_id")
        return texts.join(runs, F.col("id").eqNullSafe(F.col("run_id"))).drop("run_id")

    def every(text: Words, _: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        yield words, text.fits(words)

    def doubles(text: Words, part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        first, last = _placed(text, part)
        length = 2 * words
        # A longer window can repeat only if all windows inside it do.
        while (long := last - first > length - words).any():
            yield length, _covered(len(text.hashes), first[long], last[long] - (length - words)) & text.fits(length)
            length *= 2

    def unsettled(text: Words, part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        first, last = _placed(text, part)
        lengths = part.column("lengths").flatten().to_numpy()
        for length in np.unique(lengths).tolist():
            yield length, _covered(len(text.hashes), first[lengths == length], last[lengths == length]) & text.fits(length)

    span = ["length", "id", "first", "last"]

    def repeated(docs: DataFrame, wanted: Callable, name: str) -> DataFrame:
        """Runs of wanted windows that stand more than once; ``name`` is for the folder of their groups."""
        alike, turns = Window.partitionBy("key", "tag"), Window.partitionBy("key", "tag").orderBy("id", "first")
        total = F.sum(F.when(F.col("many"), 2).otherwise(1))
        groups = _seen(docs, _groups, wanted).repartition("key") \
            .withColumns({"turn": F.row_number().over(turns), "n": total.over(turns.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))}) \
            .withColumn("wordings", F.count_if(F.col("turn") == 1).over(Window.partitionBy("key")))
        # Of equal groups one is looked up, for the others of its speaker to find.
        groups = stored(groups.select(*span, F.expr("n > 1").alias("settled"), F.expr("turn = 1 and (crowded or wordings > 1)").alias("open"))
                        .where("settled or open"), name)
        spans = groups.where("open").groupBy("id").agg(F.collect_list(F.struct("length", "first", "last")).alias("spans")) \
            .select("id", F.col("spans.length").alias("lengths"), F.col("spans.first").alias("starts"), F.col("spans.last").alias("ends"))
        single = _seen(within(spans), _single, unsettled).withColumn("n", total.over(alike))
        return groups.where("settled").select(*span).union(single.where("n > 1").select(*span))

    runs = repeated(texts, every, "groups").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    runs = stored(runs.mapInArrow(_merged, _RUNS), "runs")
    long = runs.where(F.exists(F.arrays_zip("starts", "ends"), lambda run: run["ends"] - run["starts"] > words))
    longest = repeated(within(long), doubles, "long_groups").groupBy("id").agg(F.max("length").alias("longest")).withColumnRenamed("id", "long_id")
    found = runs.join(longest, F.col("id").eqNullSafe(F.col("long_id")), "left")
    # Stored, the runs have a known size, by which Spark chooses how to join them to the texts.
    return stored(found.select("id", "starts", "ends", F.coalesce("longest", F.lit(words)).alias("longest")), "found")


def without_repeats(docs: DataFrame, words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words that a repeated window covers.

    Returns the id column, ``n_words``, ``n_removed``, ``kept`` (the other words,
    joined by one space) and ``longest_repeat`` (see :func:`repeated_windows`; 0
    without repeats). Words are what lies between ASCII blanks, unchanged. Every
    copy of a repeated passage goes, the first one too. Null texts have no words;
    texts shorter than a window stay whole; repeated rows each get their row and
    count as copies of each other. Different texts that share an id, null
    included, lose what any of them would lose at the same places. An empty table
    gives an empty result; other columns are left out.
    """
    runs = repeated_windows(docs, words, id_col, text_col).withColumnRenamed("id", "run_id")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), whole_text(text_col).alias("text")) \
        .join(runs, F.col("id").eqNullSafe(F.col("run_id")), "left").drop("run_id")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            sizes, removed, left = [], [], []
            for text, starts, ends in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                tokens, rest, at = text.encode().split(), [], 0
                for first, last in zip(starts or (), ends or ()):
                    rest += tokens[at:first]
                    at = max(at, last + words - 1)
                rest += tokens[at:]
                sizes.append(len(tokens))
                removed.append(len(tokens) - len(rest))
                left.append(b" ".join(rest).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string()),
                 part.column("longest").fill_null(0)], [id_col, "n_words", "n_removed", "kept", "longest_repeat"])

    return rows.mapInArrow(kept, f"`{id_col}` bigint, n_words bigint, n_removed bigint, kept string, longest_repeat int")
