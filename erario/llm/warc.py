"""WARC records in seekable Zstandard bundles.

Each task writes bundles of independent frames. A frame holds the records of
about a megabyte, and a seek table in the last, skippable frame gives every
frame's compressed and full size, as Zstandard's seekable format lays it down.
The index maps each record to its file, frame and offset in the frame, so one
record can be read by fetching one frame. A payload of a thousand bytes or
more is stored once; other records with the same payload revisit it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.storage import new_file, open_store, spread, stored

FRAME, BUNDLE = 1 << 20, 1 << 30
#: Payloads shorter than this are stored each time.
SHARED_FROM = 1000
SEEK_TABLE_FRAME, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, page_id long, file string, frame int, frame_start long, frame_bytes long, offset long, n_bytes long"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> tuple[str, bytes]:
    """One WARC/1.1 record and its id: a response with the page's HTTP message, or a revisit without payload."""
    name = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
    ]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        first = uuid.uuid5(uuid.NAMESPACE_URL, f"page:{refers_to}:{digest}")
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:uuid:{first}>", f"X-Refers-To-Page: {refers_to}"]
    return name, "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The record at ``offset``: its headers, its payload, and where the next record begins."""
    end = data.index(b"\r\n\r\n", offset)
    headers = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
    size = int(headers["Content-Length"])
    http, _, payload = data[end + 4 : end + 4 + size].partition(b"\r\n\r\n")
    headers["Payload-Length"] = http.rpartition(b": ")[2].decode()
    return headers, payload, end + 4 + size + 4


class Bundle:
    """One seekable file being written."""

    def __init__(self, folder: str):
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        self.name = new_file("", "pages", ".warc.zst")
        self.file = store.open_output_stream(f"{root}/{self.name}", compression=None)
        self.compressor, self.frames, self.size = zstandard.ZstdCompressor(level=6), [], 0
        self.records, self.rows, self.filled = [], [], 0

    def add(self, page_id: int | None, name: str, data: bytes) -> None:
        self.rows.append((name, page_id, self.filled, len(data)))
        self.records.append(data)
        self.filled += len(data)

    def end_frame(self) -> pd.DataFrame:
        """Write what has gathered as a frame; returns its index rows."""
        data = self.compressor.compress(b"".join(self.records))
        self.file.write(data)
        place = (self.name, len(self.frames), self.size, len(data))
        rows = pd.DataFrame([(name, page, *place, at, n) for name, page, at, n in self.rows], columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)
        self.frames.append((len(data), self.filled))
        self.size += len(data)
        self.records, self.rows, self.filled = [], [], 0
        return rows.assign(page_id=pd.array(rows["page_id"], dtype="Int64"))

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SEEK_TABLE_FRAME, len(table)) + table)
        self.file.close()


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the stored index.

    Of rows with equal payloads of at least 1000 bytes, those with the largest
    page_id are responses and the others revisit them. NULL html is an empty
    payload. Rows with a NULL page_id count as smaller than all others; if a
    payload has no other rows, all are responses. Other columns are not read.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    large = rows.filter(F.octet_length("html") >= SHARED_FROM)
    # Few payloads repeat; stored, this table has a known size, by which Spark decides whether the pages need a shuffle.
    repeated = stored(large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null").drop("n"), folder, "repeated")
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # As text, since pandas would turn a column of integers and NULLs into floats.
    todo = rows.join(repeated, "digest", "left").select(F.col("page_id").cast("string"), "url", "html", "digest", revisits.cast("string").alias("refers_to"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            for page_id, url, html, digest, first in batch.itertuples(index=False):
                bundle = bundle or Bundle(folder)
                page_id, first = (None if x is None else int(x) for x in (page_id, first))
                name, data = record(page_id, url, html.encode("utf-8"), digest, first)
                bundle.add(page_id, name, data)
                if bundle.filled >= FRAME:
                    yield bundle.end_frame()
                    if bundle.size >= BUNDLE:
                        bundle.close()
                        bundle = None
        if bundle:
            if bundle.rows:
                yield bundle.end_frame()
            bundle.close()

    return stored(todo.mapInPandas(written, INDEX), folder, "index")


def read_frames(store, path: str) -> Iterator[bytes]:
    """The frames of a bundle, found by its seek table."""
    with store.open_input_file(path) as file:
        size = file.size()
        count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table, start = file.read_at(8 * count, size - 9 - 8 * count), 0
        for packed, full in struct.iter_unpack("<II", table):
            yield zstandard.ZstdDecompressor().decompress(file.read_at(packed, start), max_output_size=full)
            start += packed


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Every record of an archive, read from its files: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The digest of a response is taken from the payload as read and must equal
    the one in its header.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch["file"]:
                for data in read_frames(store, f"{root}/{name}"):
                    rows, at = [], 0
                    while at < len(data):
                        headers, payload, at = parse(data, at)
                        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: {headers['WARC-Record-ID']} does not match its digest")
                        page_id, first = (int(headers[x]) if x in headers else None for x in ("X-Page-ID", "X-Refers-To-Page"))
                        rows.append((page_id, int(headers["Payload-Length"]), digest, kind, first))
                    out = pd.DataFrame(rows, columns=[c.split()[0] for c in READ.split(", ")], dtype=object)
                    yield out.assign(**{c: pd.array(out[c], dtype="Int64") for c in ("page_id", "refers_to")})

    return spread(index.select("file").distinct()).mapInPandas(read, READ)


def read_record(index_row, folder: str) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, from its frame alone."""
    store, root = open_store(folder)
    with store.open_input_file(f"{root}/{index_row['file']}") as file:
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(index_row["frame_bytes"], index_row["frame_start"]))
    return parse(frame, index_row["offset"])[:2]
