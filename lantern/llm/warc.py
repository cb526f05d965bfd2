"""WARC archives of web pages, and one capture index merged from the archives' own.

Each task writes archives whose records are sorted by URL key and capture time,
so an archive's index is a sorted run. The runs are merged by a loser tree, one
range of keys per task, into capture histories in global order.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import slices
from lantern.session import run_folder

ARCHIVE_BYTES = 1 << 30
RANGE_ENTRIES = 100_000  # index entries that one task merges
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
          ("refers_to", pa.int64()), ("url", pa.string()), ("url_key", pa.string()), ("captured_at", pa.string()), ("archive", pa.string()), ("offset", pa.int64())]
INDEX = pa.schema(FIELDS)
INDEX_SCHEMA = ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'string'}" for name, kind in FIELDS)


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's labels from the top level down, then path and query; lower case."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lower(url), F.lit(""))


def _record(row: dict[str, Any], payload: bytes) -> bytes:
    """One compressed WARC record; a revisit holds the response's headers without its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    again = row["revisit"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if again else http + payload
    name = "" if row["page_id"] is None else row["page_id"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {row['captured_at']}", f"WARC-Target-URI: {_one_line(row['url'])}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if again:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _one_line(url: str | None) -> str:
    """A URL without the line breaks that would end its header field."""
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def read_records(stream: Any) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an archive, read in portions."""
    data, offset = b"", 0
    while True:
        unpack, parts, used = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not data:
                data = stream.read(1 << 20)
                if not data:
                    if used:
                        raise ValueError(f"the record at {offset} is cut short")
                    return
            parts.append(unpack.decompress(data))
            used += len(data) - len(unpack.unused_data)
            data = unpack.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, fields, rest[:int(fields["Content-Length"])]
        offset += used


class LoserTree:
    """Merges sorted runs; each step replays one path of the tree, log2(runs) comparisons."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.size = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(1, self.size)
        for run in range(self.size):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` wins against ``b``; an empty run loses, an unset one wins while the tree is filled."""
        if a < 0 or b < 0:
            return a < 0
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return (self.heads[a], a) < (self.heads[b], b)

    def _replay(self, run: int) -> None:
        node = (run + self.size) // 2
        while node:
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.size and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page into ``.warc.gz`` archives under ``folder``; returns their names.

    ``pages`` has page_id, url, payload (binary) and captured_at (timestamp).
    Of equal payloads, the one with the largest page id is a response and the
    others revisit it; equal rows of that id are all responses. The list of
    archives is stored first, so files of lost task attempts are never read.
    """
    spark = pages.sparkSession
    rows = pages.select(
        "page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), url_key(F.col("url")).alias("url_key"),
        F.date_format(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("refers_to")).where("n > 1")
    repeated.select("digest", "refers_to").write.parquet(f"{folder}/repeated")
    repeated = spark.read.schema("digest string, refers_to bigint").parquet(f"{folder}/repeated")
    rows = rows.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") < F.col("refers_to"), F.col("refers_to").isNotNull()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(path, recursive=True)
        out, names = None, []
        for part in slices(batches, "payload"):
            for row in part.to_pylist():
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
                out.write(_record(row, row["payload"]))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    sorted_rows = rows.drop("digest").sortWithinPartitions("url_key", "captured_at", "page_id")
    sorted_rows.mapInArrow(write, "archive string").write.parquet(f"{folder}/written")
    return spark.read.schema("archive string").parquet(f"{folder}/written")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Index entries of every record of the archives, each archive a sorted run; payload digests are checked."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archives")
        for archive in (name for batch in batches for name in batch.column("archive").to_pylist()):
            with store.open_input_stream(f"{path}/{archive}", compression=None) as stream:
                entries = []
                for offset, fields, block in read_records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{archive} at {offset}: the payload doesn't match its digest")
                    number = lambda field: int(n) if (n := fields.get(field, "<urn:page:>")[10:-1]) and n != "None" else None
                    entries.append({"page_id": number("WARC-Record-ID"), "payload_bytes": int(head.rpartition(b": ")[2]), "payload_digest": digest,
                                    "record_type": kind, "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
                                    "captured_at": fields["WARC-Date"], "archive": archive, "offset": offset})
                    if len(entries) == 5000:
                        yield pa.RecordBatch.from_pylist(entries, schema=INDEX)
                        entries = []
                yield pa.RecordBatch.from_pylist(entries, schema=INDEX)

    spread = archives.repartition(max(1, archives.count()), F.xxhash64("archive"))
    return spread.mapInArrow(read, INDEX_SCHEMA).withColumn("url_key", url_key(F.col("url")))


def merge_index(entries: DataFrame) -> DataFrame:
    """Merge the archives' sorted runs into one index ordered by URL key, capture time and page id.

    Every task merges one range of keys from all runs, about RANGE_ENTRIES at most; a URL captured very often
    is spread over ranges by time and page.
    """
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), schema=INDEX)
        keys = list(zip(*(rows.column(c).to_pylist() for c in ("archive", *order))))
        runs, start = [], 0
        for at in range(1, len(keys) + 1):
            if at == len(keys) or keys[at][0] != keys[start][0]:
                runs.append(((key[1], key[2], key[3] is not None, key[3], place) for place, key in enumerate(keys[start:at], start)))
                start = at
        merged = pa.array([entry[-1] for entry in LoserTree(runs)], pa.int64())
        yield from rows.take(merged).combine_chunks().to_batches(max_chunksize=10_000)

    ranges = max(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-entries.count() // RANGE_ENTRIES))
    return entries.select(*INDEX.names).repartitionByRange(ranges, *order).sortWithinPartitions("archive", "offset").mapInArrow(merge, INDEX_SCHEMA)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive pages under ``folder``, read the archives back and return the merged capture index.

    One row per page with its payload's size and digest, record type, the page a
    revisit refers to, and where the record lies. Null payloads are empty ones;
    null URLs and null ids are kept as empty and null; null capture times are
    the epoch. An empty table gives an empty index; other columns are left out.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")
    read_archives(write_archives(pages, folder), folder).write.parquet(f"{folder}/entries")
    return merge_index(pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/entries"))
