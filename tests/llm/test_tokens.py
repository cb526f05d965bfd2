"""Coding, counting and packing against the tokenizers library."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from lantern.llm.bpe import ByteBpe, decode_documents, encode_documents, read_spec
from lantern.llm.packing import pack_documents, sweep
from lantern.llm.token_counts import count_tokens
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def wanted(bpe_path, odd_texts):
    library = Tokenizer.from_file(bpe_path)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(odd_texts)}


def test_encoding_equals_the_library_and_decodes_to_the_text(odd_docs, odd_texts, wanted, bpe_path):
    encoded = encode_documents(odd_docs, bpe_path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == wanted
    assert {r.doc_id: r.text for r in decode_documents(encoded, bpe_path).collect()} == {i: t or "" for i, t in enumerate(odd_texts)}


def test_compiled_encoder_agrees(odd_texts, bpe_path):
    bpe = ByteBpe(read_spec(bpe_path))
    texts = [t or "" for t in odd_texts]
    assert bpe.encode_fast(texts) == bpe.encode(texts)


def test_broken_utf8_is_replaced(bpe_path):
    bpe = ByteBpe(read_spec(bpe_path))
    ids = np.frombuffer(bpe.encode(["é"])[0] + bpe.merge([b"\xc3"])[0], "<u4").tolist()
    assert bpe.decode(ids) == Tokenizer.from_file(bpe_path).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_come_from_the_cache_on_a_rerun(spark, odd_docs, odd_texts, tmp_path, bpe_path, name):
    path, cache = bpe_path.replace("byte_bpe_50k.json", name), f"file://{tmp_path}/cache"
    texts = [t or "" for t in odd_texts]
    if name.endswith("json"):
        count = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    else:
        from sentencepiece import SentencePieceProcessor

        count = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)]
    for _ in range(2):
        rows = count_tokens(odd_docs, path, cache).collect()
        assert {(r.doc_id, r.n_bytes, r.n_tokens) for r in rows} == {(i, len(t.encode()), n) for i, (t, n) in enumerate(zip(texts, count))}
        assert len(rows) == len(texts) and spark.read.parquet(cache).count() == len(set(texts))


def test_packing_keeps_every_token_once(odd_docs, wanted, bpe_path):
    pieces = pack_documents(odd_docs, bpe_path, capacity=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) <= 64 and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        documents[p.doc_id].append((p.piece, p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, ids in wanted.items():
        parts = sorted(documents[doc_id])
        assert [i for _, _, part in parts for i in part] == ids + [2]
        assert all(len(part) == 64 for _, _, part in parts[1:])
        assert [start for _, start, _ in parts] == [sum(len(x) for *_, x in parts[:n]) for n in range(len(parts))]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64


def test_sweep_places_by_best_fit():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 3000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    gaps: list[int] = []  # one gap per sequence, longest piece first into the smallest gap that holds it
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    places = sweep(counts, 100)
    used = set()
    for row, (length, rank, first, _) in enumerate(places.tolist()):
        last = places[row + 1][1] if row + 1 < len(places) and places[row + 1][0] == length else counts[length]
        used.update(range(first, first + last - rank))
    assert len(used) <= len(gaps) * 1.01


def test_empty_tables(no_docs, bpe_path):
    assert encode_documents(no_docs, bpe_path).count() == count_tokens(no_docs, bpe_path).count() == pack_documents(no_docs, bpe_path).count() == 0


def test_counts_of_a_text_that_many_documents_share(spark, bpe_path):
    texts = ["the same text"] * 700 + [f"text {i}" for i in range(1300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    library = Tokenizer.from_file(bpe_path)
    counted = {r.doc_id: r.n_tokens for r in count_tokens(docs, bpe_path).collect()}
    assert counted == {i: len(e.ids) for i, e in enumerate(library.encode_batch(texts, add_special_tokens=False))}
