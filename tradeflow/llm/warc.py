"""Web archives (WARC) with a two-level capture index.

Archives are ``.warc.gz`` streams with one gzip member per record, written by
Spark's own writer, so they can lie in any store that Spark reaches. The index
lists every capture under its URL with the host reversed, sorted, in compressed
blocks; a sparse directory holds the first key of each block. A look-up
searches the directory, unpacks one block, searches that, and reads only the
byte range of the record.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.staging import staged
from tradeflow.plans.tables import read_table
from tradeflow.session import new_state_dir

#: An empty gzip member. Spark's text writer puts a separator after each row;
#: this one leaves the stream a valid series of gzip members.
EMPTY_MEMBER = b"\x1f\x8b\x08" + bytes(6) + b"\xff\x03" + bytes(9)
#: Captures in one index block, blocks' captures in one shard, and records in one archive file.
BLOCK_CAPTURES, SHARD_CAPTURES, FILE_RECORDS = 1000, 500_000, 10_000

CAPTURE = "key string, record_id string, file string, start long, size long"
RECORD = "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string"


def target_uri(url: str) -> str:
    """``url`` with white space, control and non-ASCII characters percent-encoded."""
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]|")


def url_key(url: str) -> str:
    """Sort key of a URL: host labels reversed, no scheme, user, ``www`` or port, then path and query."""
    url = target_uri(url)
    if url.startswith("urn:"):
        return url
    try:
        parts = urlsplit(url if "://" in url else f"//{url}")
        host = parts.hostname or ""
    except ValueError:
        return url
    labels = host.removeprefix("www.").split(".")[::-1]
    return ",".join(labels) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def archive_record(
    record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, captured_at: str
) -> bytes:
    """One record as a gzip member; a revisit (``refers_to`` given) carries no payload."""
    block = b""
    if refers_to is None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri(url) if url else f"urn:page:{record_id}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record; the payload of a revisit is empty."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``id, digest, refers_to`` of the pages whose payload another page already holds.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is the original; rows without an id are never revisits.
    """
    large = pages.where(F.octet_length("payload") >= least_bytes).select("id", "digest")
    originals = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("copies"))
    return large.join(originals.where("copies > 1"), "digest").where("id < refers_to").distinct().drop("copies")


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_revisit_bytes: int = 1000,
) -> None:
    """Write one record per row of ``pages`` to archive files in the new ``folder``.

    The payload is the page's HTML in UTF-8; null counts as empty. Equal
    payloads are stored once, see :func:`revisits`. An empty table makes an
    archive without records; other columns are ignored.
    """
    captured_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    rows = rows.join(revisits(rows, least_revisit_bytes), ["id", "digest"], "left")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "value": [
                        archive_record(i or "", url, bytes(body), digest, original, captured_at)
                        for i, url, body, digest, original in batch.itertuples(index=False, name=None)
                    ]
                }
            )

    (
        rows.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
        .mapInPandas(records, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", FILE_RECORDS)
        .option("encoding", "ISO-8859-1")
        .text(folder, lineSep=EMPTY_MEMBER.decode("latin-1"))
    )


def _members(content: bytes) -> Iterator[tuple[int, int]]:
    """Byte ranges of the gzip members of ``content``, without the empty ones."""
    at, view = 0, memoryview(content)
    while at < len(content):
        start, unpacker = at, zlib.decompressobj(31)
        while not unpacker.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a record")
            unpacker.decompress(view[at : at + 65536])
            at = min(at + 65536, len(content)) - len(unpacker.unused_data)
        if at - start > len(EMPTY_MEMBER):
            yield start, at - start


def list_captures(archives: DataFrame) -> DataFrame:
    """Every record of the archive files (``path, content``) with its URL key and byte range."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for start, size in _members(content):
                    fields, _ = parse_record(content[start : start + size])
                    rows.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Record-ID"][10:-1], path, start, size))
                yield pd.DataFrame(rows, columns=["key", "record_id", "file", "start", "size"])

    return archives.select("path", "content").mapInPandas(scan, CAPTURE)


def build_index(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The capture index: compressed blocks of sorted captures, ``shard, block, first_key, data``.

    Without ``data`` it is the sparse directory. Captures are sorted by key and
    record over all shards, so one URL with very many captures spreads too.
    """
    captures = staged(spark, list_captures(archives), "warc-captures")
    shards = 1 + captures.count() // SHARD_CAPTURES

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, block = pd.DataFrame(), 0
        for batch in batches:
            left = pd.concat([left, batch], ignore_index=True)
            while len(left) >= BLOCK_CAPTURES:
                yield packed(left[:BLOCK_CAPTURES], block)
                left, block = left[BLOCK_CAPTURES:], block + 1
        if len(left):
            yield packed(left, block)

    def packed(rows: pd.DataFrame, block: int) -> pd.DataFrame:
        lines = "\n".join("\t".join(map(str, row)) for row in rows.itertuples(index=False, name=None))
        return pd.DataFrame({"block": [block], "first_key": [rows["key"].iloc[0]], "data": [zlib.compress(lines.encode())]})

    ordered = captures.repartitionByRange(shards, "key", "record_id").sortWithinPartitions("key", "record_id", "start")
    blocks = ordered.mapInPandas(pack, "block int, first_key string, data binary")
    return staged(spark, blocks.withColumn("shard", F.spark_partition_id()), "warc-index")


def find_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the URLs in the only column of ``urls``, by binary search in the index.

    The driver holds the first key of each shard, one for every half million
    captures; blocks are searched in the tasks that hold their shard.
    """
    firsts = index.groupBy("shard").agg(F.min("first_key").alias("first_key")).orderBy("first_key", "shard").collect()
    keys, shards = [r["first_key"] for r in firsts], [r["shard"] for r in firsts]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = [url_key(u) for u in batch.iloc[:, 0].dropna()]
            rows = [
                (shards[k], key)
                for key in wanted
                for k in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key))
            ]
            yield pd.DataFrame(rows, columns=["shard", "key"])

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        directory, data = blocks["first_key"].tolist(), blocks["data"].tolist()
        opened: tuple[int, list[list[str]]] = (-1, [])
        found = []
        for key in sorted(set(wanted["key"])):
            for k in range(max(0, bisect_left(directory, key) - 1), bisect_right(directory, key)):
                if opened[0] != k:
                    opened = k, [line.split("\t") for line in zlib.decompress(data[k]).decode().split("\n")]
                lines = opened[1]
                low = bisect_left(lines, key, key=lambda line: line[0])
                found += lines[low : bisect_right(lines, key, lo=low, key=lambda line: line[0])]
        out = pd.DataFrame(found, columns=["key", "record_id", "file", "start", "size"])
        return out.astype({"start": "int64", "size": "int64"})

    wanted = urls.distinct().mapInPandas(assign, "shard int, key string")
    return wanted.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(search, CAPTURE)


def read_records(archives: DataFrame, captures: DataFrame) -> DataFrame:
    """Read the byte ranges in ``captures`` from their archive files: one row per record."""

    def read(files: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(files):
            content = memoryview(files["content"].iloc[0])
            for start, size in zip(wanted["start"], wanted["size"], strict=True):
                fields, payload = parse_record(content[start : start + size])
                original = fields.get("WARC-Refers-To")
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if original is None and hashlib.sha1(payload, usedforsecurity=False).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
                size_now = len(payload) if original is None else None
                rows.append((fields["WARC-Record-ID"][10:-1], fields["WARC-Type"], size_now, digest, original and original[10:-1]))
        out = pd.DataFrame(rows, columns=["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to"])
        return out.astype({"payload_bytes": "Int64"})

    files = archives.select(F.col("path").alias("file"), "content")
    return files.groupBy("file").cogroup(captures.groupBy("file")).applyInPandas(read, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, index the archives, and read each record back through the index.

    One row per page: its payload's size and SHA-1, and whether its record
    holds the payload (``response``) or points to the page that does (``revisit``).
    """
    pages = read_table(spark, tables_dir, "pages")
    folder = new_state_dir(spark, "warc")
    write_archives(spark, pages, folder)
    archives = spark.read.format("binaryFile").load(folder)
    index = build_index(spark, archives)
    own_name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    urls = pages.select(F.coalesce(F.nullif("url", F.lit("")), own_name))
    records = staged(spark, read_records(archives, find_captures(index, urls)), "warc-records")
    sizes = records.where("record_type = 'response' and record_id != ''").groupBy(F.col("record_id").alias("refers_to"))
    sizes = sizes.agg(F.max("payload_bytes").alias("original_bytes"))
    id_type = pages.schema["page_id"].dataType
    return records.join(sizes, "refers_to", "left").select(
        F.nullif("record_id", F.lit("")).cast(id_type).alias("page_id"),
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )
