"""WARC archives: writing them, giving each record its own gzip member, reading them by offset.

Archives often come as one gzip stream for the whole file, in which no record
can be reached without inflating all before it.  The normaliser inflates such a
stream once, writes every record again as a member of its own and lists the
members' offsets in an index file beside the archive.

Files are written under names of their own for each attempt of a task and only
count once the task has returned the name, so a lost executor leaves no half
archive in the result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satstack.llm.steps import finished
from satstack.session import new_run_dir

CHUNK = 1 << 20
GZIP = 31
DATE = "2025-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload that another record holds."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": DATE, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from the inflated bytes of an archive, holding one record at a time."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (head := held.find(b"\r\n\r\n")) >= 0:
            size = int(re.search(rb"\r\ncontent-length: *(\d+)", held[:head], re.IGNORECASE)[1])
            end = head + 4 + size + 4
            if len(held) < end:
                break
            yield bytes(held[:end])
            del held[:end]
    if held:
        raise ValueError("the archive ends within a record")


def parse_record(raw: bytes) -> dict:
    """The fields of a record's headers, and the length and digest of its payload."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    page = lambda field: int(re.search(r"-?\d+(?=>$)", fields[field])[0]) if field in fields else None
    found = {
        "page_id": page("WARC-Record-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
    }
    if found["record_type"] == "response" and (len(payload), payload_digest(payload)) != (found["payload_bytes"], found["payload_digest"]):
        raise ValueError(f"the payload of record {found['page_id']} isn't what its headers say")
    return found


def _inflated(file) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members."""
    inflate = zlib.decompressobj(GZIP)
    while data := file.read(CHUNK):
        while data:
            yield inflate.decompress(data, CHUNK)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(GZIP)


def _with_scheme(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the file system that Spark takes it to be on, so that tasks write to the same one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)) if folder.startswith("file:") else fs.FileSystem.from_uri(folder)


def _write(folder: str):
    """Arrow function that writes (page_id, url, html, refers_to) to one archive, a single gzip stream, per task."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        name, out, pack = f"{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, zlib.DEFLATED, GZIP)
        for batch in batches:
            for i in range(len(batch)):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                page_id, url, html, refers_to = (batch.column(k)[i].as_py() for k in range(4))
                out.write(pack.compress(record(page_id, url, html.encode(), refers_to)))
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``page_id``, ``url``, ``html`` as archives of one gzip stream each; returns their names.

    Of equal payloads the one with the largest id is kept as a response and the
    others are revisits of it.  A null ``html`` counts as empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = finished(pages.select("page_id", F.sha2("html", 256).alias("digest")))
    last = finished(digests.groupBy("digest").agg(F.max("page_id").alias("response")))  # so that Spark can split the join at a very common payload
    revisits = digests.join(last.hint("merge"), "digest").filter("page_id <> response").select("page_id", F.col("response").alias("refers_to"))
    rows = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return finished(rows.mapInArrow(_write(_with_scheme(rows.sparkSession, folder)), "archive string"))


def _normalise(folder: str):
    """Arrow function from archive names to normalised ones with an index beside each."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                name = f"{uuid.uuid4().hex}.members.warc.gz"
                at = 0
                with (
                    store.open_input_stream(f"{path}/{archive}", compression=None) as source,
                    store.open_output_stream(f"{path}/{name}", compression=None) as out,
                    store.open_output_stream(f"{path}/{name}.idx", compression=None) as index,
                ):
                    for raw in read_records(_inflated(source)):
                        pack = zlib.compressobj(1, zlib.DEFLATED, GZIP)
                        member = pack.compress(raw) + pack.flush()
                        out.write(member)
                        record_id = re.search(rb"WARC-Record-ID: *(\S+)", raw)[1].decode()
                        index.write(json.dumps({"id": record_id, "offset": at, "length": len(member)}).encode() + b"\n")
                        at += len(member)
                yield pa.RecordBatch.from_pydict({"archive": [name]})

    return normalise


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each named archive with one gzip member per record and an offset index; returns the new names."""
    return finished(archives.mapInArrow(_normalise(_with_scheme(archives.sparkSession, folder)), "archive string"))


def _read(folder: str):
    """Arrow function from archive names to the records that their indexes list, each inflated by itself."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with store.open_input_file(f"{path}/{archive}") as file, store.open_input_stream(f"{path}/{archive}.idx", compression=None) as index:
                    entries = map(json.loads, index.read().splitlines())
                    rows = []
                    for entry in entries:
                        file.seek(entry["offset"])
                        rows.append(parse_record(zlib.decompress(file.read(entry["length"]), GZIP)))
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives: id, payload length and digest, type and what it refers to."""
    return archives.mapInArrow(_read(_with_scheme(archives.sparkSession, folder)), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes pages to archives in a fresh folder of the shared one, normalises them and reads them back.

    The archives stay there.  An empty table gives no archives and no rows;
    other columns are not read; ids must be integers and unique.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_archives(normalise_archives(write_archives(pages, folder), folder), folder)
