"""The text, page and embedding jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm import bpe, centroids, imatch, language, lexical, licences, neighbours, packing, repeats, secrets, simhash, token_counts, warc
from lantern.llm.batches import tokenizer_path
from lantern.llm.edits import compare_edits
from lantern.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and digest both results."""
    path = tokenizer_path(BYTE_BPE)
    spec = bpe.read_spec(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.encoder(spec)
        decimal = [str(i) for i in range(max(coder.token_bytes) + 1)].__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, ends = part.column("ids").flatten().to_numpy(), part.column("ids").offsets.to_numpy()
                rows = [ids[a:b].tolist() for a, b in zip(ends - ends[0], ends[1:] - ends[0])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, rows), pa.int64()),
                     pa.array(hashlib.sha256(",".join(map(decimal, row)).encode()).hexdigest() for row in rows),
                     pa.array(hashlib.sha256(coder.decode(row).encode()).hexdigest() for row in rows)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = bpe.encode_documents(read_table(spark, root, "documents"), path)
    return encoded.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_path(BYTE_BPE))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their place in 1024-token training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path(BYTE_BPE), SEQUENCE_TOKENS,
                                  with_ids=False)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), words=3, radius=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """I-Match fingerprint of every document, and how like it is to an edited copy and to the next document."""
    docs = read_table(spark, root, "documents")
    return compare_edits(docs, imatch.lexicon(docs))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern and digests of where they lie."""
    found = secrets.scan_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "named")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("named"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document, and the licence sentences that show them."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def held_out() -> Column:
    """Whether a document is kept out of training, by a quarter of its id's checksums."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters of them."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.detected(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, one second of crawl time after the page before it, and return the merged capture index."""
    pages = read_table(spark, root, "pages")
    return warc.archive_pages(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload"),
                                           F.timestamp_seconds(F.lit(1_700_000_000) + F.col("page_id")).alias("captured_at")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the words of 35-word windows that stand elsewhere too, with a digest of what is kept."""
    left = repeats.without_repeats(read_table(spark, root, "documents"), words=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "longest_repeat")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that best match each benchmark item by its words."""
    return lexical.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings in 8 clusters, each vector with its squared distance, the inertia and its centroid's digest."""
    draw = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    clustered, centres = centroids.cluster_vectors(read_table(spark, root, "embeddings"), draw, k=8, rounds=10)
    inertia = {r[0]: r[1] for r in clustered.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centres)]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return clustered.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
