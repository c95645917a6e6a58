"""Token ids as length-delimited binary records, with an index for reading in any order.

Each document is one record: its length as 8 bytes, the masked CRC-32C of
those, the ids, and the masked CRC-32C of the ids, all little-endian. That is
the TFRecord framing. Ids take two bytes where the vocabulary allows it. The
index is a table with each record's file, offset and place in the whole
sequence of ids, so a reader can shuffle records without scanning files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.bpe import encode_text
from erario.llm.storage import new_file, open_store, spread, stored
from erario.llm.vocabulary import Vocabulary

#: Bytes that one step of the checksum takes from each record; any power of two gives the same sums.
LANE = 256
INDEX = "doc_id string, file string, part int, row long, offset long, n_tokens long, part_start long"
READ = "doc_id string, start long, n_tokens long, ids_crc32 long"


@lru_cache(maxsize=1)
def _byte_steps() -> np.ndarray:
    """What each byte adds to a CRC-32C (reflected polynomial 0x82F63B78)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> 1) ^ np.where(steps & 1, np.uint32(0x82F63B78), np.uint32(0))
    return steps


@lru_cache(maxsize=64)
def _skip(size: int) -> np.ndarray:
    """For each of a sum's four bytes and its values: what it becomes when ``size`` (a power of two) zero bytes follow."""
    values = np.arange(256, dtype=np.uint32)
    sums = np.stack([values << (8 * i) for i in range(4)])
    if size == 1:
        return _byte_steps()[sums & 0xFF] ^ (sums >> 8)
    half = _skip(size // 2)
    return _skipped(_skipped(sums, half), half)


def _skipped(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][sums & 0xFF] ^ table[1][(sums >> 8) & 0xFF] ^ table[2][(sums >> 16) & 0xFF] ^ table[3][sums >> 24]


def masked_crc32c(buffers: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each buffer.

    All buffers advance together, a byte of every lane at a time. Zeros in
    front leave a sum that starts at 0 unchanged, so each buffer is padded
    there to whole lanes; the first four bytes carry the usual start value.
    """
    lanes = [max(1, -(-max(4, len(b)) // LANE)) for b in buffers]
    data = np.zeros((sum(lanes), LANE), dtype=np.uint8)
    flat, end = data.reshape(-1), 0
    short = []
    for i, (buffer, n) in enumerate(zip(buffers, lanes)):
        end += n * LANE
        if len(buffer) < 4:
            short.append(i)
        elif buffer:
            flat[end - len(buffer) : end] = np.frombuffer(buffer, dtype=np.uint8)
            flat[end - len(buffer) : end - len(buffer) + 4] ^= 0xFF
    steps, sums = _byte_steps(), np.zeros(len(data), dtype=np.uint32)
    for column in np.ascontiguousarray(data.T):
        sums = steps[(sums ^ column) & 0xFF] ^ (sums >> 8)
    owner, size = np.repeat(np.arange(len(buffers)), lanes), LANE
    while len(sums) > len(buffers):  # neighbours of one buffer join, counted from its end
        last = np.searchsorted(owner, owner, side="right") - 1
        from_end = last - np.arange(len(sums))
        right = from_end % 2 == 0
        has_left = right & (np.arange(len(sums)) > np.searchsorted(owner, owner))
        joined = sums.copy()
        at = np.flatnonzero(has_left)
        joined[at] ^= _skipped(sums[at - 1], _skip(size))
        sums, owner, size = joined[right], owner[right], size * 2
    sums = sums ^ np.uint32(0xFFFFFFFF)
    for i in short:
        value = 0xFFFFFFFF
        for byte in buffers[i]:
            value = int(steps[(value ^ byte) & 0xFF]) ^ (value >> 8)
        sums[i] = value ^ 0xFFFFFFFF
    return ((sums >> 15) | (sums << 17)) + np.uint32(0xA282EAD8)


def _records(payloads: list[bytes]) -> list[bytes]:
    heads = [struct.pack("<Q", len(p)) for p in payloads]
    sums = masked_crc32c(heads + payloads).tolist()
    return [b"".join((h, struct.pack("<I", a), p, struct.pack("<I", b))) for h, p, a, b in zip(heads, payloads, sums, sums[len(payloads) :])]


def write_records(docs: DataFrame, vocabulary: Vocabulary, folder: str, end_id: int = 0, wide: bool = False, partitions: int | None = None) -> DataFrame:
    """Encode ``docs``, append ``end_id`` to each, write them in doc_id order and return the stored index.

    The index has doc_id, file, offset, n_tokens and start, the number of ids
    before the document. NULL texts hold the end id alone. Rows with a NULL
    doc_id come first; rows with one doc_id stay next to each other, in order
    of their text. Other columns are not read. ``wide`` writes ids of four bytes.
    """
    size = "<u4" if wide else "<u2"

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        encoder, out, row, offset, start = vocabulary.encoder(), None, 0, 0, 0
        for batch in batches:
            if out is None:
                part, name = int(batch["part"].iloc[0]), new_file("", "ids", ".tfrecord")
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            for at in range(0, len(batch), 256):
                some = batch.iloc[at : at + 256]
                payloads = []
                for text in some["text"]:
                    ids = np.append(encode_text(encoder, text or ""), np.uint32(end_id))
                    if not wide and ids.max() > 0xFFFF:
                        raise ValueError("ids above 65535 need wide=True")
                    payloads.append(ids.astype(size).tobytes())
                lengths = np.array([len(p) for p in payloads], dtype=np.int64)
                counts = lengths // np.dtype(size).itemsize
                ends, sums = np.cumsum(lengths + 16), np.cumsum(counts)
                out.write(b"".join(_records(payloads)))
                yield pd.DataFrame({"doc_id": some["doc_id"], "file": name, "part": part, "row": row + np.arange(len(some)), "offset": offset + ends - lengths - 16, "n_tokens": counts, "part_start": start + sums - counts})
                row, offset, start = row + len(some), offset + int(ends[-1]), start + int(sums[-1])
        if out is not None:
            out.close()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranged = texts.repartitionByRange(partitions, "doc_id") if partitions else texts.repartitionByRange("doc_id")
    # Ids travel as text, since pandas would turn a column of integers and NULLs into floats.
    ordered = ranged.sortWithinPartitions("doc_id", "text").select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().alias("part"))
    index = stored(ordered.mapInPandas(written, INDEX), folder, "index-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return index.join(files.select("part", "before"), "part").select(F.col("doc_id").cast("long"), "file", "row", "offset", "n_tokens", (F.col("before") + F.col("part_start")).alias("start"))


def read_records(index: DataFrame, folder: str, wide: bool = False) -> DataFrame:
    """Read every file of an index again and check its sums: doc_id, start, n_tokens and ids_crc32 per record.

    ids_crc32 is the CRC-32 of the ids as unsigned 32-bit little-endian
    integers. A record that does not match its checksum raises an error.
    """
    size = np.dtype("<u4" if wide else "<u2")

    def read(keys: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        store, root = open_store(folder)
        counts, sums, pending = [], [], []
        with store.open_input_stream(f"{root}/{keys[0]}", compression=None) as file:
            while head := file.read(12):
                payload = file.read(struct.unpack("<Q", head[:8])[0])
                pending.append((head, payload, file.read(4)))
                if len(pending) == 256:
                    _check(pending, keys[0])
                    pending = []
                ids = np.frombuffer(payload, dtype=size)
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
        _check(pending, keys[0])
        batch = batch.sort_values("row")
        ends = np.cumsum(counts, dtype=np.int64)
        return pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "start": batch["start"].iloc[0] + ends - counts, "n_tokens": counts, "ids_crc32": sums})

    rows = spread(index.select(F.col("doc_id").cast("string"), "file", "row", "start"), "file")
    return rows.groupBy("file").applyInPandas(read, READ).withColumn("doc_id", F.col("doc_id").cast("long"))


def _check(read: list[tuple[bytes, bytes, bytes]], name: str) -> None:
    found = masked_crc32c([h[:8] for h, _, _ in read] + [p for _, p, _ in read]) if read else np.zeros(0)
    if b"".join([h[8:] for h, _, _ in read] + [s for _, _, s in read]) != found.astype("<u4").tobytes():
        raise ValueError(f"{name} holds a record that does not match its checksum")
