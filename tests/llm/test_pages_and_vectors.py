"""Archives by round trip, and neighbour search against brute force."""

import base64
import gzip
import hashlib
import math

import numpy as np
from lantern.llm import neighbours
from lantern.llm.neighbours import nearest
from lantern.llm.warc import LoserTree, archive_pages


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://b.example/x", b"same"), (2, "http://a.example/", b"same"), (3, None, None), (4, "no url\r\nat all", b""),
             (5, "http://a.example/", "é\r\n\r\nWARC/1.1\r\n".encode() * 1000), (None, "http://a.example/", b"other")]
    rows = spark.createDataFrame([(*p, None, "x") for p in pages], "page_id bigint, url string, payload binary, captured_at timestamp, archive string")
    index = archive_pages(rows.repartition(3), f"file://{tmp_path}/warc").collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in index} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    for r in index:
        payload = dict((p[0], p[2] or b"") for p in pages)[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        with open(f"{tmp_path}/warc/archives/{r.archive}", "rb") as f:
            f.seek(r.offset)
            assert gzip.GzipFile(fileobj=f).read(8) == b"WARC/1.1"
    keys = [(r.url_key, r.captured_at) for r in index]
    assert keys == sorted(keys) and archive_pages(rows.where("false")).count() == 0


def test_loser_tree_merges_sorted_runs():
    rng = np.random.default_rng(0)
    for runs in ([], [[]], [[1]], *[[sorted(rng.integers(0, 50, n).tolist()) for n in rng.integers(0, 20, k)] for k in (2, 3, 7, 16)]):
        assert list(LoserTree([((x,) for x in run) for run in runs])) == sorted((x,) for run in runs for x in run)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[99]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(2000, None), (2020, [0.0] * 12), (2040, [math.nan] * 12), (2060, [None] * 12), (2080, [math.inf] * 12), (2100, [])]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, embedding array<double>, rank int")
    found = {}
    for r in nearest(frame, frame.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        hits += len(set(best) & set(got))
    assert hits >= 0.95 * 10 * len(found)
    assert nearest(frame.where("false"), frame, 5).count() == 0


def test_neighbours_over_several_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 300)
    monkeypatch.setattr(neighbours, "QUERIES", 16)
    vectors = np.random.default_rng(8).normal(size=(1500, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=10).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    wanted = {(q, int(i)) for q in range(0, 1500, 20) for i in np.argsort(-scores[q])[:10]}
    assert len(found) == len(wanted) and len({(r.query_id, r.vec_id) for r in found} & wanted) >= 0.9 * len(wanted)
