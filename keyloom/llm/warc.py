"""Web archives (WARC) compressed with Zstandard and a shared dictionary.

A ``.warc.zst`` archive starts with a skippable frame that holds the dictionary;
one frame per record follows.  Archives are written by the tasks that hold the
pages, straight into a folder that all executors share, and read back with
Spark's reader for binary files.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.components import join_by_hash

SKIPPABLE = (0x184D2A5D).to_bytes(4, "little")
#: How a compressed dictionary begins; a plain one has a mark of its own.
FRAME = (0xFD2FB528).to_bytes(4, "little")
VERSION, VERSIONS = b"WARC/1.1", (b"WARC/1.0", b"WARC/1.1")
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
#: An archive is closed after this many bytes of records before compression.
ARCHIVE_BYTES = 32 << 20
#: The dictionary is trained on this many bytes of records at the head of each archive.
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 16 << 10
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


class CorruptArchive(ValueError):
    """An archive or record that breaks the format, or whose lengths or digests disagree."""


def _id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One record: an HTTP response with its payload, or a revisit whose payload stands in another record.

    Control characters of a URL are percent-encoded, as a header line can't hold them.
    """
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _id(page_id), "WARC-Date": date,
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if page_id is not None:
        head["Page-ID"] = page_id
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": _id(refers_to), "Refers-To-Page-ID": refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _check_digest(payload: bytes, stated: str) -> None:
    """Raises CorruptArchive if the payload has another digest; SHA-1 and SHA-256, in hex or base 32, are checked."""
    kind, _, value = stated.partition(":")
    if (kind := kind.lower().replace("-", "")) in ("sha1", "sha256"):
        digest = hashlib.new(kind, payload)
        plain = base64.b32encode(digest.digest()).decode().rstrip("=")
        if value.lower() != digest.hexdigest() and value.upper().rstrip("=") != plain:
            raise CorruptArchive("the payload differs from its digest")


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` of one record; raises CorruptArchive if headers, lengths or digest are wrong.

    The payload of an HTTP record is what follows its HTTP headers, that of any
    other record (such as warcinfo or metadata) its whole block.  Lengths and
    digests are checked where a record states them; ids of pages are null in
    archives that don't number them.  A revisit has the length and SHA-256 that
    its headers state, or null.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or version not in VERSIONS:
        raise CorruptArchive("not a record of WARC 1.0 or 1.1")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode(errors="replace").partition(":") for x in lines)}
    if missing := [name for name in REQUIRED if not fields.get(name)]:
        raise CorruptArchive(f"header without {', '.join(missing)}")
    length = int(fields["content-length"]) if fields["content-length"].isdigit() else -1
    if length != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        raise CorruptArchive(f"Content-Length is {fields['content-length']}, the block has {len(rest) - 4} bytes")
    http, payload = b"", rest[:-4]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", http)
    stated = fields.get("warc-payload-digest", "")
    number = lambda name: int(fields[name]) if name in fields else None
    found = {"page_id": number("page-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
             "refers_to": number("refers-to-page-id")}
    if fields["warc-type"] == "revisit":
        return found | {"payload_bytes": int(size[1]) if size else None, "payload": None,
                        "payload_digest": stated[7:] if re.fullmatch("sha256:[0-9a-f]{64}", stated) else None}
    if size and int(size[1]) != len(payload) and fields["warc-type"] == "response" and "warc-truncated" not in fields:
        raise CorruptArchive(f"the HTTP length is {size[1].decode()}, the payload has {len(payload)} bytes")
    _check_digest(payload, stated)
    return found | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def pack_archive(records: list[bytes]) -> bytes:
    """An archive of records, with a dictionary trained on its head.

    Archives too small or too uniform to train on have none; the format allows that.
    """
    out, samples, size = io.BytesIO(), [], 0
    for record in records:
        if size >= SAMPLE_BYTES:
            break
        samples.append(record[:SAMPLE_BYTES // 8])
        size += len(samples[-1])
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, samples) if len(samples) >= 16 else None
    except zstandard.ZstdError:
        words = None
    if words:
        data = words.as_bytes()
        out.write(SKIPPABLE + len(data).to_bytes(4, "little") + data)
    compress = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True).compress
    for record in records:
        out.write(compress(record))
    return out.getvalue()


def read_archive(archive: bytes) -> Iterator[dict]:
    """Decodes an archive frame by frame and yields its records."""
    view, at, words = memoryview(archive), 0, None
    if view[:4] == SKIPPABLE:
        at = 8 + int.from_bytes(view[4:8], "little")
        if at > len(view):
            raise CorruptArchive("the dictionary frame is cut off")
        data = bytes(view[8:at])
        if data[:4] == FRAME:
            try:
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            except zstandard.ZstdError as error:
                raise CorruptArchive(f"the dictionary can't be unpacked: {error}") from error
        words = zstandard.ZstdCompressionDict(data)
    context = zstandard.ZstdDecompressor(dict_data=words)
    while at < len(view):
        frame, parts, step = context.decompressobj(), [], 1 << 13
        while not frame.eof:
            if at >= len(view):
                raise CorruptArchive("the last frame is cut off")
            part = view[at:at + step]
            try:
                parts.append(frame.decompress(part))
            except zstandard.ZstdError as error:
                raise CorruptArchive(f"a frame can't be decoded: {error}") from error
            at += len(part) - len(frame.unused_data)
            step = min(2 * step, 1 << 20)
        yield parse_record(b"".join(parts))


def mark_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "payload") -> DataFrame:
    """Adds payload_digest and refers_to, the smallest page with an equal payload if that is another page.

    Payloads under LEAST_SHARED_BYTES refer to nothing.  Rows that repeat the
    smallest page id are responses too; a null page id refers like any other.
    """
    hashed = pages.withColumn("payload_digest", F.sha2(payload, 256))
    shared = (hashed.where(F.length(payload) >= LEAST_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.min(page_id).alias("_first"), F.count("*").alias("_n")).where("_n > 1 and _first is not null"))
    first = F.col("_first")
    return (join_by_hash(hashed, shared, ["payload_digest"], "left")
            .withColumn("refers_to", F.when(~F.col(page_id).eqNullSafe(first), first)).drop("_first", "_n"))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Writes page_id, url and payload (binary) of every row as a record into archives in ``folder``.

    The folder must be one that all executors reach, as a path or a URI.  Null
    payloads are stored as empty.  Each task writes under a name of its own
    attempt and renames the file when it is complete, so a repeated task
    replaces its own archives.  An empty table writes no archive.
    """
    uri = folder if ":" in folder else f"file://{folder}"
    target, base = fs.FileSystem.from_uri(uri)
    target.create_dir(base, recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = mark_revisits(rows).sortWithinPartitions("page_id", "payload_digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(uri)
        task, records, size, count = TaskContext.get(), [], 0, 0

        def close() -> None:
            name = f"part-{task.partitionId():06d}-{count:05d}"
            partial = f"{base}/_{name}-{task.taskAttemptId()}"
            with store.open_output_stream(partial) as file:
                file.write(pack_archive(records))
            store.move(partial, f"{base}/{name}.warc.zst")

        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "payload_digest", "refers_to")]):
                records.append(build_record(*row, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    close()
                    records, size, count = [], 0, count + 1
        if records:
            close()
            count += 1
        yield pa.RecordBatch.from_pydict({"archives": pa.array([count], pa.int64())})

    rows.mapInArrow(write, "archives long").agg(F.sum("archives")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder`` with the columns of ``RECORDS``; payload is null for revisits.

    Raises CorruptArchive on the first record with broken headers, lengths or digests.
    """
    names = [n.split()[0] for n in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                found, size = [], 0
                for record in read_archive(archive.as_buffer()):
                    found.append(record)
                    size += len(record["payload"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n.split()[0], kinds[n.split()[1]]) for n in RECORDS.split(", ")])
    archives = (spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
                .option("pathGlobFilter", "*.warc.zst").load(folder))
    return archives.select("content").mapInArrow(read, RECORDS).select(*names)
