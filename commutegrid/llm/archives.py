"""Web archives that can be read from any record on.

A bundle is a file of Zstandard frames.  Each frame holds some WARC records and can be decompressed alone; the seek table
at the end of the file lists the sizes of all frames.  The index gives the bundle, frame and offset in the frame of each
record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers of the seekable format: the frame that decoders skip, and the end of the seek table.
SKIPPED, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES, FRAMES_PER_TASK = 1 << 20, 256 << 20, 64
EPOCH = "1970-01-01T00:00:00Z"
INDEX = "page_id long, record_id string, bundle string, frame int, offset long, length long"


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page: int | None) -> str:
    """A WARC record identifier for a page number."""
    return f"<urn:page:{'' if page is None else page}>"


def record(page: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that keeps the HTTP header alone and names the response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_name(page),
              "WARC-Date": EPOCH, "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_name(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"{head}\r\n".encode() + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def records(frame: bytes):
    """The records of a decompressed frame: offset, length, WARC fields, HTTP fields and payload."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = _fields(frame[at:end])
        body = frame[end + 4:end + 4 + int(fields["Content-Length"])]
        http, _, payload = body.partition(b"\r\n\r\n")
        length = end + 4 + len(body) + 4 - at
        yield at, length, fields, _fields(http), payload
        at += length


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class Bundle:
    """Writes one file.  Its name is new for each attempt of a task, and only the index of a finished one names it."""

    def __init__(self, folder: str, part: int):
        store, root = _store(folder)
        store.create_dir(root)
        self.name = f"part-{part:05d}-{uuid.uuid4().hex}.warc.zst"
        self.file, self.sizes, self.bytes = store.open_output_stream(f"{root}/{self.name}", compression=None), [], 0

    def add(self, content: bytes) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(content)
        self.file.write(frame)
        self.sizes.append((len(frame), len(content)))
        self.bytes += len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPED, len(table)) + table)
        self.file.close()


def frames(folder: str, name: str) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the end of the file alone."""
    store, root = _store(folder)
    with store.open_input_file(f"{root}/{name}") as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, size - 9 - 8 * count))[::2]
    starts = [0]
    for length in sizes:
        starts.append(starts[-1] + length)
    return list(zip(starts, sizes, strict=False))


def read_frame(folder: str, name: str, start: int, size: int) -> bytes:
    """One decompressed frame."""
    store, root = _store(folder)
    with store.open_input_file(f"{root}/{name}") as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, start))


def record_at(folder: str, name: str, frame: int, offset: int, length: int) -> bytes:
    """One record by its place in the index; reads the seek table and a single frame."""
    return read_frame(folder, name, *frames(folder, name)[frame])[offset:offset + length]


def with_originals(pages: DataFrame, least: int = 0, key: str = "page_id", text: str = "html") -> DataFrame:
    """Adds ``refers_to``: the smallest key among equal payloads of at least that many bytes, null for that row itself.

    A null text is an empty payload.  Rows without a key refer to the smallest one; rows that share the smallest key are
    responses all.
    """
    payload = F.coalesce(text, F.lit(""))
    pages = pages.withColumns({"_digest": F.sha2(payload.cast("binary"), 256), "_bytes": F.octet_length(payload)})
    firsts = (pages.where(F.col("_bytes") >= least).groupBy(F.col("_digest").alias("_same")).agg(F.min(key).alias("_first")))
    refers = F.when((F.col("_bytes") >= least) & ~F.col(key).eqNullSafe(F.col("_first")), F.col("_first"))
    return pages.join(firsts, F.col("_digest") == F.col("_same"), "left").withColumn("refers_to", refers)


def written(pages: DataFrame, folder: str, least: int = 0, key: str = "page_id", url: str = "url",
            text: str = "html") -> DataFrame:
    """Writes all pages to bundles below ``folder``, a shared one, and returns the index of their records.

    The index is lazy and writes when it is evaluated: save it once, then read it as often as needed.
    """
    def run(batches):
        part, bundle, buffer, held, size = TaskContext.get().partitionId(), None, [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 64):
                for page, link, html, original in zip(*(x.to_pylist() for x in batch.slice(at, 64).columns), strict=True):
                    if bundle is None:
                        bundle = Bundle(folder, part)
                    content = record(page, link or "", (html or "").encode(), original)
                    held.append((page, record_name(page), bundle.name, len(bundle.sizes), size, len(content)))
                    buffer.append(content)
                    size += len(content)
                    if size >= FRAME_BYTES:
                        bundle.add(b"".join(buffer))
                        buffer, size = [], 0
                        if bundle.bytes >= BUNDLE_BYTES:
                            bundle.close()
                            bundle = None
            if held:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*held, strict=True), types, strict=True)], names)
                held = []
        if bundle is not None:
            if buffer:
                bundle.add(b"".join(buffer))
            bundle.close()

    types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in INDEX.split(", ")]
    return with_originals(pages, least, key, text).select(key, url, text, "refers_to").mapInArrow(run, INDEX)


def read(index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed bundles, one task's share of frames at a time.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload.  They are measured on a response; a revisit
    states them in its headers.
    """
    def number(name: str | None) -> int | None:
        digits = (name or "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    def listed(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = frames(folder, name)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), *(pa.array(x, pa.int64()) for x in zip(*found, strict=True))],
                                                 ["bundle", "start", "size"])

    def opened(batches):
        for batch in batches:
            for name, start, size in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                rows = []
                for _, _, fields, http, payload in records(read_frame(folder, name, start, size)):
                    whole = fields["WARC-Type"] == "response"
                    rows.append((number(fields["WARC-Record-ID"]), len(payload) if whole else int(http["Content-Length"]),
                                 digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)], shown)

    shown = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    # A row names much work, so the number of tasks follows the counts, not the bytes of these small tables.
    bundles, held = index.select("bundle").distinct(), index.select("bundle", "frame").distinct().count()
    spread = bundles.repartition(held // 10_000 + 1).mapInArrow(listed, "bundle string, start long, size long")
    return spread.repartition(held // FRAMES_PER_TASK + 1, "bundle", "start").mapInArrow(
        opened, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
