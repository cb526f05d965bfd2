"""Language identification with error-correcting output codes over binary n-gram classifiers.

Each language has a codeword. One linear classifier per bit, over byte trigrams,
predicts whether a text's language has that bit set; the language whose codeword
costs least, weighing every bit by the classifier's confidence, is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text

UNKNOWN = "und"
SLOTS = 1 << 16
WINDOW = 1 << 18


def _blanks() -> bytes:
    """Translation table that turns every ASCII character but letters into a space."""
    return bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


_TABLE = _blanks()


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Slots of the byte trigrams of a whole text, a window at a time."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_TABLE) + b" ", np.uint8)
    for start in range(0, len(data) - 2, WINDOW):
        part = data[start:start + WINDOW + 2].astype(np.uint32)
        yield ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def codewords(classes: int, least_bits: int = 15) -> np.ndarray:
    """Rows of +1 and -1, one per class, far apart from each other.

    Up to five classes get every way to part them in two; more get random
    columns, at least three per doubling of the classes, drawn until all rows
    differ in a quarter of the bits.
    """
    if classes <= 5:
        columns = [[1 - 2 * (n >> c & 1) for c in range(classes)] for n in range(2 ** max(1, classes)) if not n & 1]
        return np.array([c for c in columns if len(set(c)) > 1] or [[1] * classes]).T
    bits, draw = max(least_bits, 6 * int(classes).bit_length()), np.random.default_rng(7)
    while True:
        words = draw.choice([-1, 1], (classes, bits))
        apart = (bits - words @ words.T) // 2 + bits * np.eye(classes, dtype=int)
        if apart.min() >= bits // 4 and all(len(set(c)) == 2 for c in words.T):
            return words


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords and a weight per bit for every trigram slot."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a whole text; ``und`` and 0 without letters or without any language learned."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        margins = sum(self.weights[slots].sum(axis=0, dtype=np.float64) for slots in trigrams(text))
        costs = np.logaddexp(0, -self.words * margins).sum(axis=1)
        odds = np.exp(costs.min() - costs)
        return self.languages[int(costs.argmin())], float(1 / odds.sum())


def train(docs: DataFrame, per_language: int = 5000, text_col: str = "text", lang_col: str = "lang",
          id_col: str = "doc_id") -> LanguageModel:
    """Learn from labelled rows; null texts and null languages teach nothing.

    About ``per_language`` documents of each language are read, chosen by a hash
    of their id: enough for trigram statistics, and the only bound here. The
    counts are added up per language before they reach the driver, SLOTS numbers
    for each.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([], np.ones((0, 1)), np.zeros((SLOTS, 1), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.where(draw < shares[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                total = held.setdefault(lang, np.zeros(SLOTS, "<i8"))
                for slots in trigrams(text):
                    total += np.bincount(slots, minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array([v.tobytes() for v in held.values()], pa.binary())], ["lang", "held"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column("lang").to_pylist(), batch.column("held").to_pylist()):
                held[lang] = held.get(lang, 0) + np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array([v.tobytes() for v in held.values()], pa.binary())], ["lang", "held"])

    schema = "lang string, held binary"
    counts = {r.lang: np.frombuffer(r.held, "<i8") for r in chosen.mapInArrow(count, schema).repartition("lang").mapInArrow(add, schema).collect()}
    languages = sorted(sizes)
    held = np.array([counts.get(lang, np.zeros(SLOTS)) for lang in languages]) + 0.1
    share, words = held / held.sum(axis=1, keepdims=True), codewords(len(languages))
    sides = [[share[words[:, bit] == side].mean(axis=0) if (words[:, bit] == side).any() else share.mean(axis=0) for side in (1, -1)]
             for bit in range(words.shape[1])]
    return LanguageModel(languages, words, np.log(np.array([a / b for a, b in sides])).T.astype(np.float32))


def detected(model: LanguageModel, text_col: str = "text") -> Column:
    """``struct<lang, score, ambiguous>`` for a text column.

    Null texts and texts without letters are ``und``. ``ambiguous`` marks texts
    whose best codeword is barely nearer than the others.
    """
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
        return rows.assign(ambiguous=rows["score"] < 0.6)

    return predict(whole_text(text_col))
