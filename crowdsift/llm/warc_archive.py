"""Web archives of Zstandard-compressed WARC records that share one dictionary.

A dictionary is trained on records that are to be archived and stored in a skippable frame at the start
of every archive. Each record is a frame of its own, so a reader can decompress any record alone. Pages
of equal payload are stored once: that with the largest `page_id` is a `response` record, the others are
`revisit` records that refer to it and hold only its headers.

Tasks write archives side by side, each under a name of its own, and report what they wrote. Only
reported archives are read, so an archive that a lost or repeated task left behind does no harm.

Defined cases: a null payload is empty; rows that repeat the id and payload of a response are responses
too; a null id is kept as such; an empty table writes no archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import tables
from crowdsift.session import checkpoint_dir, materialize

ARCHIVE_BYTES = 256_000_000
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 100_000
DICTIONARY_BYTES = 64_000
_DICTIONARY_FRAME = 0x184D2A5D
_ROW = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool) -> bytes:
    """A response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if is_revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload of a record; a response's payload must agree with its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    told = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or digest(payload) != told):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not agree with its headers")
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:") : -1]) else None
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": length, "payload_digest": told,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload,
    }


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most `SAMPLE_PAGES` pages; empty if there are too few to train on."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [make_record(0, u, (h or "").encode(), None, False) for b in batches for u, h in zip(b["url"].to_pylist(), b["html"].to_pylist())]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            made = b""
        yield pa.record_batch([pa.array([made], pa.binary())], ["dictionary"])

    sample = pages.select("url", "html").where(F.octet_length("html") <= SAMPLE_BYTES).limit(SAMPLE_PAGES).coalesce(1)
    row = sample.mapInArrow(train, "dictionary binary").first()
    return row["dictionary"] if row else b""


def _write(batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    store, path = _open(folder)
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True).compress
    out, name, held, records, done = None, "", 0, 0, []
    for batch in batches:
        for page_id, url, html, largest in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "largest"))):
            if out is None:
                name, held, records = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                if dictionary:
                    out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
            frame = compress(make_record(page_id, url, (html or "").encode(), largest, largest is not None and largest != page_id))
            out.write(frame)
            held, records = held + len(frame), records + 1
            if held >= ARCHIVE_BYTES:
                out.close()
                out = None
                done.append((name, records))
    if out is not None:
        out.close()
        done.append((name, records))
    yield pa.record_batch([pa.array([n for n, _ in done], pa.string()), pa.array([r for _, r in done], pa.int64())], ["archive", "records"])


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write all pages below `folder`; returns the archives' names and record counts.

    Payloads of fewer than `revisit_from` bytes are always stored as responses.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).alias("size"))
    repeated = pages.where(F.col("size") >= revisit_from).groupBy("sha1").agg(F.max("page_id").alias("largest"), F.count("*").alias("n"))
    placed = pages.join(repeated.where("n > 1").select("sha1", "largest"), "sha1", "left").drop("sha1", "size")
    dictionary = train_dictionary(pages)
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    return materialize(placed.mapInArrow(lambda batches: _write(batches, folder, dictionary), "archive string, records long"))


def records_of(source) -> Iterator[bytes]:
    """The records of an open archive, one frame at a time."""
    dictionary, held = None, source.read(8)
    if len(held) == 8 and struct.unpack("<II", held)[0] == _DICTIONARY_FRAME:
        dictionary, held = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", held)[1])), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = decompressor.decompressobj(), []
    while held or (held := source.read(1 << 20)):
        parts.append(frame.decompress(held))
        held = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(parts)
            frame, parts = decompressor.decompressobj(), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named archives."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for name in batch["archive"].to_pylist():
                rows: list[dict] = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for record in records_of(source):
                        rows.append({k: v for k, v in parse_record(record).items() if k != "payload"})
                        if len(rows) == 10_000:
                            yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)
                            rows = []
                yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    parts = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive").repartition(parts, "archive").mapInArrow(read, _ROW)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page and report the records as they are read back."""
    target = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    return read_archives(write_archives(tables.read(spark, folder, "pages"), target), target)
