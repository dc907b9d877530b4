"""Web archives (WARC) that can be read from any record on.

Records are grouped into frames, each compressed on its own with Zstandard.  A skippable
frame at the end of a file lists the sizes of all frames (the seekable format), so that a
reader fetches and unpacks only the frame it wants.  An index gives, for each record, its
file, its frame and the place within the frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tables import quoted, written
from flowsieve.session import run_dir

#: A frame ends with the record that brings it to this size; a larger one compresses better,
#: a smaller one is quicker to reach into.
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 30
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_DATE = "2026-01-01T00:00:00Z"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames given as (compressed, uncompressed) sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """(offset, compressed, uncompressed size) of each frame of an open, seekable file."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    sizes, at, frames = struct.unpack(f"<{2 * count}I", file.read(8 * count)), 0, []
    for packed, plain in zip(sizes[::2], sizes[1::2]):
        frames.append((at, packed, plain))
        at += packed
    return frames


def _header(line: str) -> str:
    """A header value: line ends and control characters would start a new header."""
    return re.sub(r"[\x00-\x1f\x7f]+", " ", line or "").strip()


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    """A response record, or a revisit of ``original``, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if original else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {_DATE}", f"WARC-Target-URI: {_header(url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if original:
        lines += [f"WARC-Refers-To: <{original}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(data: bytes, at: int) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """The record at ``at``: WARC headers, HTTP headers, payload, and where the next begins."""
    def headers(begin: int, end: int) -> dict[str, str]:
        lines = data[begin:end].decode().split("\r\n")[1:]
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}

    end = data.index(b"\r\n\r\n", at)
    own = headers(at, end)
    stop = end + 4 + int(own["content-length"])
    http_end = data.index(b"\r\n\r\n", end + 4)
    return own, headers(end + 4, http_end), data[http_end + 4:stop], stop + 4


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: str) -> str:
    return f"urn:page:{quote(key, safe='')}"


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        pack = zstandard.ZstdCompressor(level=3)
        file, name, frames, frame, rows = None, "", [], bytearray(), []

        def end_frame() -> None:
            packed = pack.compress(bytes(frame))
            file.write(packed)
            frames.append((len(packed), len(frame)))
            frame.clear()

        def end_file() -> pa.RecordBatch:
            if frame:
                end_frame()
            file.write(seek_table(frames))
            file.close()
            out = pa.RecordBatch.from_pylist([dict(zip(_INDEX.names, row)) for row in rows], _INDEX)
            frames.clear()
            rows.clear()
            return out

        for batch in batches:
            for key, url, html, original in zip(*(column.to_pylist() for column in batch.columns)):
                if not rows:
                    # A task that runs again writes files of its own; the index names those of the run that counts.
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    file = store.open_output_stream(f"{base}/{name}", compression=None)
                payload = (html or "").encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                rows.append((key, name, len(frames), len(frame)))
                frame += warc_record(_record_id(key), url, payload, digest, original and _record_id(original))
                if len(frame) >= FRAME_BYTES:
                    end_frame()
                    if sum(size for size, _ in frames) >= BUNDLE_BYTES:
                        yield end_file()
        if rows:
            yield end_file()
    return write


_INDEX = pa.schema([("key", pa.string()), ("file", pa.string()),
                    ("frame", pa.int64()), ("offset", pa.int64())])


def write_archives(pages: DataFrame, folder: str | None = None, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> tuple[str, DataFrame]:
    """Write a record for each page; give the folder and the index of the records
    (``key``: the page's id as text, ``file``, ``frame``, ``offset`` within it).

    ``folder`` must be one that all executors see, as a URI or path; by default it is a new
    one in the shared folder.  Of pages with equal payloads that with the largest id has
    the payload; the others are revisit records that refer to it.  A null page is an
    empty one.  A page without id gets the key "" and no revisits refer to it; rows that
    repeat an id each get a record, and of such with equal payloads all have it.
    """
    spark = pages.sparkSession
    folder = folder or run_dir(spark, "archives")
    html = F.coalesce(quoted(html_column), F.lit(""))
    rows = pages.select(quoted(id_column).alias("id"), quoted(url_column).alias("url"), html.alias("html"),
                        F.sha1(html).alias("digest"))
    # Only payloads that occur again need a look at others.
    originals = (rows.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
                 .filter("n > 1").drop("n"))
    other = F.when(F.coalesce(F.col("original") != F.col("id"), F.lit(False)), F.col("original").cast("string"))
    records = rows.join(originals, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("key"), "url", "html", other.alias("original"))
    index = records.mapInArrow(_write(folder), "key string, file string, frame long, offset long")
    return folder, written(index, "archive-index")


_RECORD = pa.schema([("key", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])


def _read(folder: str, with_payload: bool):
    def read(table: pa.Table) -> pa.Table:
        store, base = fs.FileSystem.from_uri(folder)
        unpack, out = zstandard.ZstdDecompressor(), []
        wanted = sorted(zip(*(table.column(c).to_pylist() for c in ("file", "frame", "offset", "key"))))
        file = frames = data = None
        at = (None, None)
        for name, frame, offset, key in wanted:
            if name != at[0]:
                file = store.open_input_file(f"{base}/{name}")
                frames = read_seek_table(file)
            if (name, frame) != at:
                begin, packed, plain = frames[frame]
                file.seek(begin)
                data, at = unpack.decompress(file.read(packed), plain), (name, frame)
            own, http, payload, _ = read_record(data, offset)
            size, digest = int(http["content-length"]), own["warc-payload-digest"].removeprefix("sha1:")
            if own["warc-type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                raise ValueError(f"the payload of record {key!r} in {name} differs from its headers")
            out.append((key, own["warc-type"], own["warc-target-uri"], payload if with_payload else None,
                        size, digest,
                        unquote(own["warc-refers-to"][len("<urn:page:"):-1]) if "warc-refers-to" in own else None))
        return pa.Table.from_pylist([dict(zip(_RECORD.names, row)) for row in out], _RECORD)
    return read


def read_archives(folder: str, index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` lists, read from their frames: ``key``, ``record_type``,
    ``url``, ``payload``, ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``refers_to`` (the key of the record that has it).  A revisit's own payload is empty.
    A payload whose length or digest differs from its headers is an error."""
    # One task reads a stretch of frames of a file.
    found = index.groupBy("file", F.floor(F.col("frame") / 64).alias("stretch")).applyInArrow(
        _read(folder, with_payload),
        "key string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string")
    return found
