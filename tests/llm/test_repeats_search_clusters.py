"""Repeated passages, lexical search and clustering against plain versions over small made-up rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from lantern.llm import centroids, lexical, queries, repeats


def plain_without_repeats(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("size", [2, 11])
def test_repeats_match_a_plain_count(spark, odd_texts, size):
    rng = np.random.default_rng(size)
    prose = lambda n: " ".join(rng.choice(["a", "b", "c", "dé", "e\x1cf", "g h"], n))
    passage = prose(40)
    texts = odd_texts + [prose(n) for n in rng.integers(0, 60, 40)] + [f"{prose(9)}\t{passage}\n{prose(5)}" for _ in range(6)] + [passage] * 3
    rows = [(i, t, 1, [0]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, starts array<int>").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs, size).collect()}
    assert found == dict(enumerate(plain_without_repeats(texts, size)))


def test_longest_repeat_grows_with_the_shared_passage(spark, no_docs):
    fresh = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [fresh("a", 20), fresh("b", 100) + " x", fresh("b", 100) + " y", fresh("c", 10) + " " + fresh("d", 12), fresh("d", 12), None]
    rows = [(i if i < 5 else None, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r.longest_repeat for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), 10).collect()}
    assert found == {0: 0, 1: 80, 2: 80, 3: 10, 4: 10, None: 0}
    assert repeats.without_repeats(no_docs).count() == 0


def test_repeated_text_sends_far_fewer_rows_than_it_has_words(spark, monkeypatch):
    fresh = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    texts = [f"{fresh(f'left{i}', 60)} {fresh(f'shared{i % 3}', 400)} {fresh(f'right{i}', 60)}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(20)
    made, plain = [], type(docs).mapInArrow

    def noted(*args, **kwargs):
        made.append(plain(*args, **kwargs))
        return made[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", noted)
    found = repeats.without_repeats(docs, 35).collect()
    assert {(r.n_words, r.n_removed, r.longest_repeat) for r in found} == {(520, 400, 280)} and len(found) == 40
    sent = sum(frame.count() for frame in made if "key" in frame.columns)
    assert 0 < sent < 40 * 520 / 2


def test_repeats_of_texts_that_share_an_id_stay_within_each_text(spark):
    fresh = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, fresh("a", 90)), (2, "x " + fresh("a", 90)), (1, fresh("b", 12)), (3, fresh("c", 30))]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), 10)
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found.collect()) == [(1, 12, 12), (1, 90, 90), (2, 91, 90), (3, 30, 0)]


def test_longest_repeat_counts_passages_of_just_that_length(spark):
    passages = [" ".join(f"p{k}w{i}" for i in range(n)) for k, n in enumerate([19, 20, 20, 20, 20, 39, 40, 40, 40, 40])]
    rows = [(2 * k + side, f"left{k}{side} {text} right{k}{side}") for k, text in enumerate(passages) for side in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r.longest_repeat for r in repeats.without_repeats(docs, 10).collect()}
    assert found == {2 * k + side: n for k, n in enumerate([10, 20, 20, 20, 20, 20, 40, 40, 40, 40]) for side in (0, 1)}


def plain_search(texts, items, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    bags = {i: Counter(words(t)) for i, t in texts}
    sizes = {i: sum(b.values()) for i, b in bags.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 10 + 90 * sizes[i] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(words(text)) if t in bag)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_matches_plain_scores(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(lexical, "TERMS", 4)
    rng = np.random.default_rng(3)
    prose = lambda n: " ".join(rng.choice(["Alpha", "beta", "GAMMA-delta", "é1", "ÀB", "zeta", "the", "the", "the"], n))
    texts = list(enumerate(odd_texts + [prose(n) for n in rng.integers(0, 30, 60)] + ["the beta"] * 30))
    items = [(i, t) for i, t in enumerate([prose(4), "beta the", "the", None, "", "unknown words", "É1 alpha alpha", "twice text", "à àb"])]
    docs = spark.createDataFrame([(*t, 0, 0) for t in texts], "doc_id bigint, text string, score int, bag int").repartition(5)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted(tuple(r) for r in lexical.search(docs, asked, 4).collect())
    assert found == sorted(plain_search(texts, items, 4))
    assert lexical.search(docs.where("false"), asked).count() == 0 == lexical.search(docs, asked.where("false")).count()


def plain_clusters(vectors, order, k, rounds):
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centres = [vectors[i] for i in sorted(vectors, key=order)[:k]]
    for last in [False] * rounds + [True]:
        nearest = {i: min((distance(v, c), n) for n, c in enumerate(centres)) for i, v in vectors.items()}
        if last:
            return {i: (n, d) for i, (d, n) in nearest.items()}, centres
        for n in range(len(centres)):
            own = [vectors[i] for i in vectors if nearest[i][1] == n]
            centres[n] = [sum(column) // len(own) for column in zip(*own)] if own else centres[n]


@pytest.mark.parametrize("bits", [2, 8])
def test_clusters_match_plain_rounds(spark, bits):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(4, 64))
    vectors = [(i, (middles[i % 4] + rng.normal(size=64) * (0.2 if i < 200 else 2)).astype(np.float32).tolist()) for i in range(400)]
    vectors += [(i, vectors[7][1]) for i in range(400, 420)]
    odd = [(900, None), (901, []), (902, [0.0] * 63), (903, [None] + [0.0] * 63), (904, [math.nan] * 64), (905, [math.inf] * 64)]
    frame = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id bigint, embedding array<float>, cluster int")
    found, centres = centroids.cluster_vectors(frame, queries.F.col("vec_id") * 7 % 101, k=5, rounds=4, bits=bits)
    expected, middles = plain_clusters(vectors, lambda i: (i * 7 % 101, i), 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected and centres == middles
    none, centres = centroids.cluster_vectors(frame.where("vec_id >= 900"), queries.F.col("vec_id"))
    assert none.count() == 0 and centres == []
    few, centres = centroids.cluster_vectors(frame.where("vec_id < 3"), queries.F.col("vec_id"))
    assert few.where("distance = 0").count() == 3 == len(centres)


def test_registered_jobs_match_plain_versions(spark, tmp_path):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 300, 50)) for _ in range(20)]
    texts += [f"{texts[0]} tail", None, texts[1]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[3][:60]), (2, "w1 w2")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    vectors = [(i, v) for i, v in enumerate(rng.normal(size=(60, 64)).tolist())]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    left = [(i, n, gone, digest(kept)) for i, (n, gone, kept) in enumerate(plain_without_repeats(texts, 35))]
    assert sorted(tuple(r)[:4] for r in queries.repeated_passages(spark, str(tmp_path)).collect()) == left
    found = sorted(tuple(r) for r in queries.benchmark_search(spark, str(tmp_path)).collect())
    assert found == plain_search(list(enumerate(texts)), [(1, texts[3][:60]), (2, "w1 w2")], 10)

    expected, centres = plain_clusters(vectors, lambda i: digest(f"3:{i}"), 8, 10)
    inertia = Counter()
    for n, d in expected.values():
        inertia[n] += d
    rows = {(i, n, d, inertia[n], sum(inertia.values()), digest(",".join(map(str, centres[n])))) for i, (n, d) in expected.items()}
    assert {tuple(r) for r in queries.embedding_clusters(spark, str(tmp_path)).collect()} == rows
