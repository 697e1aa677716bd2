"""Write web pages as sharded WARC archives and read them back.

Records are sorted by address into ranges, one range per task, and each task starts a new file when the
compressed one is full.  A payload that several pages share is stored once; the others are revisits of it.
Tasks write under temporary names and report their files in a manifest.  Only files of the manifest are
moved to their final names, so what a lost or repeated task leaves behind never enters an archive.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
from base64 import b32encode
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.session import fresh_dir
from gridpanel.sources.tables import read_table

#: A file is closed once its compressed records reach this size.
FILE_BYTES = 32 << 20
#: Pages carry no fetch time, so archives of equal pages are equal byte for byte.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "temporary string, name string, records long, bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record with an HTTP response block; a revisit keeps the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Profile", PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in headers if value is not None]]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def _pack(batches):
    """The same rows with compressed payloads."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        html = pa.array([compress(h.as_py()) for h in batch["html"]], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("html"), "html", html)


def _write(batches, folder: str, file_bytes: int):
    """Write a task's records, in order, to files of about ``file_bytes`` and report them."""
    store, root = _folder(folder)
    task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
    store.create_dir(posixpath.join(root, "_temporary"), recursive=True)
    files, out, unpack = [], None, zstandard.ZstdDecompressor().decompress

    for batch in batches:
        for page_id, url, html, refers_to, revisit in zip(*[c.to_pylist() for c in batch.columns]):
            if out is None or files[-1][3] >= file_bytes:
                if out:
                    out.close()
                number = len(files)
                files.append([f"_temporary/{attempt}-{number}", f"pages-{task:06d}-{number:04d}.warc.gz", 0, 0])
                out = store.open_output_stream(posixpath.join(root, files[-1][0]), compression=None)
            member = gzip.compress(record(page_id, url, unpack(html), refers_to, revisit), 6, mtime=0)
            out.write(member)
            files[-1][2] += 1
            files[-1][3] += len(member)
    if out:
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], names=["temporary", "name", "records", "bytes"])


def _commit(batches, folder: str):
    """Give the reported files their final names; a repeated task finds them moved already."""
    store, root = _folder(folder)
    for batch in batches:
        for row in batch.to_pylist():
            source = posixpath.join(root, row["temporary"])
            if store.get_file_info(source).type != fs.FileType.NotFound:
                store.move(source, posixpath.join(root, row["name"]))
        yield batch


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below the new folder ``folder``; returns the manifest.

    Among pages of equal payload, that with the largest id is stored as a response and the others refer
    to it; repeated rows of that id are responses too, and a page without an id counts as the smallest.
    A null html is an empty payload.  The manifest (``name``, ``records``, ``bytes``) is written last, as
    Parquet in ``folder``/_manifest: an archive without it is not complete.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    packed = rows.mapInArrow(_pack, rows.schema)  # the payloads move twice, so they travel compressed
    marked = packed.join(shared, "digest", "left").select(
        "page_id", "url", "html", "refers_to",
        (F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))).alias("revisit"))
    ordered = marked.repartitionByRange("url", "page_id").sortWithinPartitions("url", "page_id")
    ordered.mapInArrow(lambda b: _write(b, folder, file_bytes), MANIFEST).write.parquet(f"{folder}/_pending")
    spark.read.parquet(f"{folder}/_pending").mapInArrow(lambda b: _commit(b, folder), MANIFEST).select(
        "name", "records", "bytes").write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def records(content: bytes):
    """(WARC headers, HTTP content length, payload) of each record of a compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := stream.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            http, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
            yield headers, int(http.rpartition(b"Content-Length: ")[2]), payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every archive file in ``folder``, one row each; revisits have a null payload.

    The digest of a response is computed from its payload, and a damaged payload raises an error.
    """
    def number(uri: str | None) -> int | None:
        own = (uri or "").removeprefix("<urn:page:").rstrip(">")
        return int(own) if own else None

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, size, payload in records(content.as_py()):
                    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
                    rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest,
                                 headers["WARC-Type"], number(headers.get("WARC-Refers-To")), None if revisit else payload))
                    held += len(payload)
                    if held > FILE_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in RECORD.split(", "))])
    names = schema.names
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")
    return files.mapInArrow(parse, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from the written files."""
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
