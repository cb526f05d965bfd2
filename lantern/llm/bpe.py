"""Byte-level BPE encoding and decoding with segment trees over adjacent pair ranks.

Every pre-token (a word with its leading space, a number, a run of signs) owns a
segment tree whose leaves are the merge ranks of its adjacent symbol pairs. The
root names the leftmost pair of lowest rank; merging it changes three leaves,
which are updated in logarithmic time, until no leaf holds a known pair. Trees
of many pre-tokens are kept side by side in arrays and advance together.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices, whole_text

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_TWO_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Below this code point every Unicode version agrees on letters, numbers and spaces.
_SETTLED = "\u0250"
_CLOSING = (".", ",", ";", ":", "!", "?")
_NONE = np.int64(1 << 62)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def _settled(text: str) -> bool:
    """Whether a text is Latin-1."""
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False


class ByteBpe:
    """Encoder and decoder for one byte-level BPE ``tokenizer.json``.

    Gives the ids that the ``tokenizers`` library gives without added special
    tokens, truncation and padding; special strings inside a text keep their
    own id. Results for chunks between single spaces are kept up to
    ``cache_bytes`` and forgotten all at once beyond that.
    """

    def __init__(self, spec: str, cache_bytes: int = 160 << 20):
        parts = json.loads(spec)
        model, split = parts["model"], parts["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                 and split.get("use_regex", True) and not parts.get("normalizer") and not model.get("ignore_merges")
                 and not model.get("dropout"))
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("only byte-level BPE tokenizers without a normaliser are supported")
        vocab = model["vocab"]
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in parts["added_tokens"]}
        self._special_rx = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        symbols = byte_symbols()
        self._byte_of = {c: b for b, c in enumerate(symbols)}
        self._byte_ids = np.array([vocab[c] for c in symbols], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._stride = max(vocab.values()) + 3
        keys = self._pair(np.array([vocab[a] for a, _ in merges], np.int64), np.array([vocab[b] for _, b in merges], np.int64))
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64) << 32
        self.token_bytes = {i: bytes(self._byte_of[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        self._limit, self._held = cache_bytes, 0
        self._heads: dict[str, bytes] = {}
        self._rest: dict[str, bytes] = {}
        self._library = self._compiled = None
        self._in_order = bool((np.diff(self._merged) > 0).all() and self._byte_ids.max() < self._merged[0])
        self._sign_ids = dict(zip(_CLOSING, self.merge([c.encode() for c in _CLOSING])))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + 1) * self._stride + right + 1

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position of each pair, or _NONE; a missing neighbour is symbol -1."""
        wanted = self._pair(left, right)
        found = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where((self._keys[found] == wanted) & (left >= 0) & (right >= 0), self._ranks[found] | at, _NONE)

    def _merge_block(self, words: list[bytes], leaves: int) -> list[bytes]:
        n, width = len(words), leaves + 1  # the last slot of a row stands for "no neighbour"
        sizes = np.fromiter(map(len, words), np.int64, n)
        places = np.arange(width)
        real = places < sizes[:, None]
        symbol = np.full((n, width), -1, np.int64)
        symbol[real] = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.where(places + 1 < sizes[:, None], places + 1, leaves).ravel()
        before = np.where(places > 0, places - 1, leaves) + np.zeros((n, 1), np.int64)
        before = before.ravel()
        tree = np.full((n, 2 * leaves), _NONE, np.int64)
        tree[:, leaves:] = self._leaf(symbol[:, :-1], symbol[:, 1:], places[:-1])
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        tree, symbol = tree.ravel(), symbol.ravel()
        rows = np.arange(n)
        while True:
            root = tree[rows * 2 * leaves + 1]
            live = root < _NONE
            rows, root = rows[live], root[live]
            if not len(rows):
                break
            base = rows * width
            i, new = root & 0xFFFFFFFF, self._merged[root >> 32]
            j = after[base + i]
            k, p = after[base + j], before[base + i]
            symbol[base + i], symbol[base + j] = new, -1
            after[base + i], before[base + k] = k, i
            first = p == leaves
            p = np.where(first, j, p)  # without a left neighbour the dead leaf is written twice
            nodes = np.concatenate([j, i, p]) + leaves
            offset = np.tile(rows * 2 * leaves, 3)
            right = np.where(k == leaves, -1, symbol[base + k])
            left = np.where(first, -1, symbol[base + p])
            tree[offset + nodes] = np.concatenate([np.full(len(rows), _NONE), self._leaf(new, right, i), self._leaf(left, new, p)])
            for _ in range(leaves.bit_length() - 1):
                nodes >>= 1
                child = offset + 2 * nodes
                tree[offset + nodes] = np.minimum(tree[child], tree[child + 1])
        symbol = symbol.reshape(n, width)[:, :leaves]
        kept = symbol >= 0
        ids, ends = symbol[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each non-empty pre-token as little-endian unsigned 32-bit numbers."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        leaves = 1 << np.maximum(1, np.ceil(np.log2(sizes))).astype(np.int64)
        order = np.argsort(leaves, kind="stable")
        out = np.empty(len(words), object)
        start = 0
        while start < len(order):
            width = int(leaves[order[start]])
            same = int(np.searchsorted(leaves[order], width, side="right"))
            block = order[start:min(same, start + max(1, (1 << 19) // width))]
            out[block] = self._merge_block([words[i] for i in block.tolist()], width)
            start += len(block)
        return out.tolist()

    def _words(self, chunk: str) -> list[bytes]:
        if chunk.isascii() or max(chunk) < _SETTLED:
            return [w.encode() for w in _WORDS.findall(chunk)]
        if self._library is None:
            from tokenizers.pre_tokenizers import ByteLevel

            self._library = ByteLevel(add_prefix_space=False)
        return [bytes(self._byte_of[c] for c in w) for w, _ in self._library.pre_tokenize_str(chunk)]

    def _learn(self, chunks: Iterable[str], lead: str, known: dict[str, bytes]) -> None:
        """Encode chunks not seen before; most are one word, or a word and a closing sign."""
        single, signed, mixed = [], [], {}
        for chunk in chunks:
            plain = chunk.isascii() or max(chunk) < _SETTLED
            if plain and chunk.isalpha():
                single.append(chunk)
            elif plain and chunk[-1:] in _CLOSING and chunk[:-1].isalpha():
                signed.append(chunk)
            else:
                mixed[chunk] = self._words(lead + chunk) if lead + chunk else []
            self._held += 200 + 5 * len(chunk)
        words = {lead + c for c in single}
        words.update([lead + c[:-1] for c in signed])
        coded = [w.encode() for w in words]
        coded += {w for ws in mixed.values() for w in ws}.difference(coded)
        ids = dict(zip(coded, self.merge(coded)))
        for chunk in single:
            known[chunk] = ids[(lead + chunk).encode()]
        for chunk in signed:
            known[chunk] = ids[(lead + chunk[:-1]).encode()] + self._sign_ids[chunk[-1]]
        for chunk, ws in mixed.items():
            known[chunk] = b"".join([ids[w] for w in ws])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if self._held > self._limit:
            self._heads, self._rest, self._held = {}, {}, 0
        parts: list[list[str] | bytes] = []
        ends = []
        for text in texts:
            pieces = self._special_rx.split(text) if any(s in text for s in self.special) else [text]
            for at, piece in enumerate(pieces):
                if at % 2:
                    parts.append(self.special[piece])
                else:
                    parts.append(_LONE_SPACE.split(piece) if _TWO_SPACES.search(piece) else piece.split(" "))
            ends.append(len(parts))
        heads, rest = set(), set()
        for part in parts:
            if isinstance(part, list):
                heads.add(part[0])
                rest.update(part[1:])
        self._learn(heads - self._heads.keys(), "", self._heads)
        self._learn(rest - self._rest.keys(), " ", self._rest)
        known = self._rest.__getitem__
        done = [p if isinstance(p, bytes) else self._heads[p[0]] + b"".join(map(known, p[1:])) for p in parts]
        return [done[a] if b == a + 1 else b"".join(done[a:b]) for a, b in zip([0, *ends], ends)]

    def encode_fast(self, texts: list[str]) -> list[bytes]:
        """The same ids through a compiled encoder, for jobs that only need them.

        It merges by the rank of the merged token, so it serves vocabularies whose
        ids follow their merges, and Latin texts, on which all Unicode versions
        agree. Other texts, and very long ones, take the way of ``encode``.
        """
        if self._compiled is None:
            import tiktoken

            ranks = {t: i for i, t in self.token_bytes.items() if t.decode("utf-8", "replace") not in self.special}
            self._compiled = tiktoken.Encoding("ranks", pat_str=_WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        out: list[bytes | None] = [None] * len(texts)
        for at, text in enumerate(texts):
            if self._in_order and len(text) < 1 << 20 and _settled(text) and not any(s in text for s in self.special):
                out[at] = self._compiled.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
        rest = [at for at, ids in enumerate(out) if ids is None]
        for at, ids in zip(rest, self.encode([texts[i] for i in rest]) if rest else ()):
            out[at] = ids
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """Text of a sequence of ids; special tokens are kept, broken UTF-8 is replaced."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_encoders: dict[str, ByteBpe] = {}


def encoder(spec: str) -> ByteBpe:
    """The process-wide encoder of a tokenizer file's content, so that tasks share its cache."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteBpe(spec)
    return _encoders[key]


def read_spec(path: str) -> str:
    """Content of a tokenizer file, which travels to the tasks with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``ids array<int>``.

    A null or empty text has no ids. Repeated rows stay separate rows, an empty
    table gives an empty result, and other input columns are left out.
    """
    spec = read_spec(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec)
        for part in slices(batches, "text"):
            ids = bpe.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of every id sequence: the id column and ``text``; a null or empty sequence gives the empty text."""
    spec = read_spec(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [bpe.decode(ids or ()) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)
