"""Web archives (WARC) compressed with Zstandard: one frame per record, the dictionary in a leading skippable frame.

Archives are written and read inside tasks as streams.  A task names its files uniquely and reports them as
rows, so files of tasks that were lost or repeated are never read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame that holds the dictionary
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SAMPLES = 400  # records at the start of each archive that its dictionary is trained on
DICTIONARY_BYTES = 1 << 15
ARCHIVE_BYTES = 1 << 28  # compressed size at which a task starts the next archive
READ_BYTES = 1 << 16

RECORD = ("type string, id string, target string, date string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, problem string")


def _record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers if value), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _uri(url: str | None) -> str:
    """The address with white space and control characters escaped, as a header must be one line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(id, url, payload, digest, bytes, refers_to)`` below ``folder``: (path, records) per archive.

    ``id`` is a URI.  A row with ``refers_to`` (the id of the record that holds the same payload) becomes a revisit record
    without payload.  ``folder`` has to be shared by all executors.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for i in range(len(batch)):
                page = {name: batch.column(name)[i].as_py() for name in ("id", "url", "payload", "digest", "bytes", "refers_to")}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n"
                revisit = page["refers_to"] is not None
                yield _record([
                    ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{page['id']}>"),
                    ("WARC-Date", date), ("WARC-Target-URI", _uri(page["url"])),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
                    ("WARC-Refers-To", f"<{page['refers_to']}>" if revisit else None),
                    ("WARC-Payload-Digest", f"sha1:{page['digest']}"), ("Content-Type", "application/http; msgtype=response"),
                ], http.encode() + (b"" if revisit else page["payload"] or b""))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = records(batches)
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        while True:
            head, size = [], 0
            for record in source:
                head.append(record)
                size += len(record)
                if len(head) == SAMPLES or size > 64 * DICTIONARY_BYTES:
                    break
            if not head:
                return
            name, written = f"{uuid.uuid4().hex}.warc.zst", 0
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                try:
                    trained = zstandard.train_dictionary(DICTIONARY_BYTES, [x[:8192] for x in head], k=256, d=8)
                except zstandard.ZstdError:  # too few or too short records
                    packer = zstandard.ZstdCompressor()
                else:
                    raw = trained.as_bytes()
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
                    packer = zstandard.ZstdCompressor(dict_data=trained)
                for record in head:
                    out.write(packer.compress(record))
                    written += 1
                head.clear()
                while out.tell() < ARCHIVE_BYTES and (record := next(source, None)) is not None:
                    out.write(packer.compress(record))
                    written += 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [written]})

    return pages.mapInArrow(write, "path string, records long")


def frames(stream) -> Iterator[bytes]:
    """The decompressed frames of an open archive, one by one; a leading skippable frame holds the dictionary."""
    data = stream.read(READ_BYTES)
    reader = zstandard.ZstdDecompressor()
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        length = 8 + struct.unpack("<I", data[4:8])[0]
        while len(data) < length:
            more = stream.read(length - len(data))
            if not more:
                raise ValueError("the archive ends within its dictionary")
            data += more
        raw, data = data[8:length], data[length:]
        if raw.startswith(FRAME_MAGIC):  # dictionaries may be compressed themselves
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    while data := data or stream.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(raw: bytes) -> dict:
    """Fields of a record; ``problem`` says what is wrong with its headers, lengths or digest, if anything."""
    out = dict.fromkeys(("type", "id", "target", "date", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"))
    head, split, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out |= {"type": headers.get("warc-type"), "id": headers.get("warc-record-id", "").strip("<>") or None,
            "target": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if not headers.get(x)]
    if not split or not version.startswith("WARC/1.") or missing:
        return out | {"problem": "bad version line" if not version.startswith("WARC/1.") else f"no {', '.join(missing) or 'block'}"}
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "wrong length"}
    block = rest[:-4]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length: *(\d+)", http)
        out["payload_bytes"] = int(stated[1]) if stated else None
    if out["type"] == "revisit":
        return out
    if out["payload_bytes"] not in (None, len(block)):
        return out | {"problem": "wrong payload length"}
    if out["payload_digest"] not in (None, hashlib.sha1(block).hexdigest()):
        return out | {"problem": "wrong payload digest"}
    return out | {"payload_bytes": len(block), "payload": block}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives at ``path``, with its type, id, target, date, refers_to, payload_digest,
    payload_bytes, payload and problem.

    A record that breaks the format is returned with what could be read of it and ``problem`` set.  Digests are
    hexadecimal SHA-1; ``payload_bytes`` of a revisit is the length its headers state.
    """
    schema = pa.schema([(x.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(x.split()[1], pa.string()))
                        for x in RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for raw in frames(stream):
                        row = parse_record(raw)
                        rows.append(row if with_payload else row | {"payload": None})
                        size += len(raw) if with_payload else 500
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Archive every row of ``pages(page_id, url, html, ...)`` and read the archives back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and problem.  Of pages with equal payloads of
    ``least_bytes`` or more, the one with the largest page_id (of repeated rows, one of them) is the response and the
    others revisit it.  A NULL html is an empty payload; a NULL page_id counts as the smallest.
    """
    store = Store(spark, "archives")
    text = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = store(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                              text.alias("payload")).withColumn("row", F.monotonically_increasing_id()), "pages")
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    name = lambda page, row: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row)
    first = store(rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
                  .agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("copies"))
                  .where("copies > 1").select("digest", "first"), "responses")
    revisits = store(rows.where(F.col("bytes") >= least_bytes).select("row", "digest").join(first, "digest")
                     .where(F.col("row") != F.col("first.row"))
                     .select("row", name(F.col("first.page_id"), F.col("first.row")).alias("refers_to")), "revisits")
    pages = rows.join(revisits, "row", "left").select(
        name(F.col("page_id"), F.col("row")).alias("id"), "url", "digest", "bytes", "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    archives = store(write_archives(pages, store.path("warc")), "written")
    page = lambda uri: F.nullif(F.split(uri, ":")[2], F.lit("")).cast("long")
    return (read_archives(archives.repartition(max(archives.count(), 1)), with_payload=False)
            .select(page(F.col("id")).alias("page_id"), "payload_bytes", "payload_digest",
                    F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"), "problem"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page, written to Zstandard web archives and read back."""
    return archive_pages(spark, spark.read.parquet(f"{base}/pages.parquet"))
