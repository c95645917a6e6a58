"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each shingle of a document sends arrivals of a Poisson process, at a rate that
is its count, to random places of the signature; each place keeps the shingle
that came first. A shingle stops once its next arrival is later than every
place's first. Two signatures then agree in a place with the probability
Jaccard similarity of the documents. Documents that agree in all places of a
band are candidates, and their exact similarity decides.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from erario.llm.shingles import BASE, batches, mixed, shingle_counts
from erario.llm.storage import shared_folder, stored

#: Documents of similarity 0.8 share a band of five places, of 24, with probability 0.9999.
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
#: A similarity is a sum of fractions, which rounding can leave this much short of its true value.
ROUNDING = 1e-9
#: Members of a group that a task compares at once.
BLOCK = 1024
#: The bitmap that :func:`_marked` broadcasts has eight bits for each key in parts of 4 KB, 2 MB at least and 64 MB at most.
PARTS, MOST_PARTS, PART_BITS = 512, 16_384, 32_768
#: Begins a set of shingles whose counts don't fit beside the hashes.
WIDE = np.uint64(2**64 - 1)


def signatures(of: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """The ProbMinHash signature of each text; all shingles of all texts advance together, one arrival a round."""
    first = np.full((texts, PLACES), np.inf)
    kept = np.zeros(texts * PLACES, dtype=np.uint64)
    flat, time, turn = first.reshape(-1), np.zeros(len(of)), 0
    while len(of):
        turn += 1
        draw = mixed(shingles + np.uint64(turn * BASE & (2**64 - 1)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / counts
        place = of * PLACES + (mixed(draw) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(flat, place, time)
        won = flat[place] == time
        kept[place[won]] = shingles[won]
        running = time < first.max(axis=1)[of]
        of, shingles, counts, time = of[running], shingles[running], counts[running], time[running]
    return kept.reshape(texts, PLACES)


def _signed(texts: list[str]) -> Iterator[tuple[bytes | None, np.ndarray | None]]:
    factors = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
    for some in batches(texts):
        of, shingles, counts, words = shingle_counts(some)
        bands = (signatures(of, shingles, counts, len(some)) * factors).reshape(len(some), BANDS, ROWS).sum(axis=2)
        for row, own in zip(mixed(bands).view(np.int64), words):
            yield (hashlib.blake2b(own, digest_size=16).digest(), row) if own else (None, None)


def similarity(a: bytes, b: bytes) -> float:
    """The probability Jaccard similarity of two sets of weighted shingles, as :func:`_packed` stores them.

    The sum over common shingles i of 1 / sum_j max(a_j / a_i, b_j / b_i).
    """
    (x, p), (y, q) = _unpacked(a), _unpacked(b)
    common, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    only_p, only_q, p, q = p.sum() - p[i].sum(), q.sum() - q[j].sum(), p[i], q[j]
    order = np.argsort(p / q, kind="stable")
    p, q = p[order], q[order]
    # For the shingle at i, those with a smaller ratio count by b, the others by a.
    below, above = np.cumsum(q) - q, np.cumsum(p[::-1])[::-1]
    return float((1 / ((only_p + above) / p + (only_q + below) / q)).sum())


def _packed(texts: list[str]) -> Iterator[bytes]:
    """A text's shingles as sorted 64-bit numbers: 44 bits of hash, then the count. Where one takes more than 20 bits, all counts follow apart."""
    for some in batches(texts):
        of, shingles, counts, _ = shingle_counts(some)
        ends = np.searchsorted(of, np.arange(len(some) + 1))
        for a, b in zip(ends, ends[1:]):
            own, n = shingles[a:b], counts[a:b].astype(np.uint64)
            wide = b > a and n.max() >= (1 << 20) - 1
            yield (np.concatenate([[WIDE], own, n]) if wide else (own << np.uint64(20)) | n).astype("<u8").tobytes()


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and counts that :func:`_packed` stored."""
    data = np.frombuffer(packed, dtype="<u8")
    if len(data) and data[0] == WIDE:
        half = len(data) // 2
        return data[1 : half + 1], data[half + 1 :].astype(np.float64)
    return data >> np.uint64(20), (data & np.uint64((1 << 20) - 1)).astype(np.float64)


@F.pandas_udf(StructType([StructField("content", BinaryType()), StructField("bands", ArrayType(LongType()))]))
def _sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame(list(_signed([t or "" for t in batch])), columns=["content", "bands"])


@F.pandas_udf(BinaryType())
def _pack(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series(list(_packed(list(batch))), dtype=object)


@F.pandas_udf(DoubleType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(map(similarity, a, b), dtype="float64")


def _marked(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_text_digest`` and ``_listed``, which is true for every row whose id and digest are in ``keys`` (_id, _digest).

    It is true for some others too, so an exact join must follow. The rest need
    not take part in it, which spares their texts a shuffle.
    """
    parts = min(max(PARTS, math.ceil(keys.count() * 8 / PART_BITS)), MOST_PARTS)
    slot = lambda i, digest: F.pmod(F.xxhash64(i, digest), F.lit(parts * PART_BITS))
    slots = keys.select(slot("_id", "_digest").alias("slot")).select(F.floor(F.col("slot") / PART_BITS).alias("_part"), (F.col("slot") % PART_BITS).alias("place"))
    bitmap = slots.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("place").alias("_bits"))
    rows = docs.withColumn("_text_digest", F.md5(F.coalesce("text", F.lit("")))).withColumn("_slot", slot("doc_id", "_text_digest"))
    place = F.col("_slot") % PART_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    found = rows.join(F.broadcast(bitmap), F.floor(F.col("_slot") / PART_BITS) == F.col("_part"), "left")
    return found.withColumn("_listed", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("_slot", "_part", "_bits")


def classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Per row of ``docs``: doc_id, digest (MD5 of the text), class_id and class_size.

    Documents linked by a similarity of ``least`` or more, directly or through
    others, form a class, named by its smallest doc_id. Case and the kind of
    white space do not count. Texts without words, NULL included, are never
    duplicates. Rows with a NULL or repeated doc_id take part like others.
    """
    folder = shared_folder(docs.sparkSession, "near-duplicates")
    signed = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"), _sign("text").alias("s"))
    rows = stored(signed.select("doc_id", "digest", "s.content", "s.bands"), folder, "signatures")
    links = _links(docs, rows, folder, least)
    named = rows.select("doc_id", "digest", "content").join(_components(links, folder), "content", "left").withColumn("class", F.coalesce("label", "content"))
    ids = named.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return named.join(ids, "class", "left").select("doc_id", "digest", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def _links(docs: DataFrame, rows: DataFrame, folder: str, least: float) -> DataFrame:
    """Links (a, b) between contents of similarity ``least`` or more, enough to connect each class.

    All members of a band's bucket are compared with its hub, the member with
    the most company over all bands; so most buckets of a class share a hub.
    Members unlike their hub are then compared with all others around it, in
    blocks of bounded size, each of which returns at most one link a member.
    """
    texts = rows.filter("content is not null").groupBy("content").agg(F.first("bands").alias("bands"), F.min(F.struct("doc_id", "digest")).alias("row"))
    members = texts.select("content", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(members.join(shared, "bucket"), folder, "members")
    company = members.groupBy("content").agg(F.sum("n").alias("company"))
    hubs = members.join(company, "content").groupBy("bucket").agg(F.max(F.struct("company", "content")).alias("hub")).select("bucket", F.col("hub.content").alias("hub"))
    around = stored(members.join(hubs, "bucket").select("hub", "content").distinct(), folder, "around")

    wanted = stored(around.select("content").distinct().join(texts.select("content", "row.*"), "content").withColumnsRenamed({"doc_id": "_id", "digest": "_digest"}), folder, "wanted")
    given = _marked(docs.select("doc_id", "text"), wanted).filter("_listed")
    found = given.join(wanted, (F.col("_text_digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = stored(found.select("content", _pack("text").alias("shingles")).dropDuplicates(["content"]), folder, "shingles")

    with_sets = around.join(sets, "content")
    of_hub = sets.select(F.col("content").alias("hub"), F.col("shingles").alias("of_hub"))
    known = stored(with_sets.filter("hub != content").join(of_hub, "hub").select("hub", "content", (_similar("shingles", "of_hub") >= least - ROUNDING).alias("linked")), folder, "hub-links")
    links = known.filter("linked").select(F.col("hub").alias("a"), F.col("content").alias("b"))

    # Groups in which someone is unlike the hub, and there are others to compare with.
    sizes = known.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("unlike")).filter("unlike > 0 and n > 1")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    groups = stored(known.join(sizes.select("hub", blocks("n").alias("vs"), blocks("unlike").alias("qs")), "hub"), folder, "groups")
    block = lambda n: F.pmod(F.xxhash64("content"), F.col(n)).cast("int")
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = groups.filter("not linked").join(sets, "content").select("hub", "content", "shingles", "linked", block("qs").alias("q"), copies("vs").alias("v"))
    others = groups.join(sets, "content").select("hub", "content", "shingles", "linked", block("vs").alias("v"), copies("qs").alias("q"))

    def compared(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_block_links(queries, others, least), columns=["a", "b"])

    key, fresh = ("hub", "q", "v"), lambda df: df.toDF(*df.columns)  # both sides come from one table
    return links.union(stored(fresh(queries).groupBy(*key).cogroup(fresh(others).groupBy(*key)).applyInPandas(compared, "a binary, b binary"), folder, "other-links"))


def _block_links(queries: pd.DataFrame, others: pd.DataFrame, least: float) -> list[tuple[bytes, bytes]]:
    """Links from ``queries`` to ``others`` that join what was not joined yet; members linked to the hub are joined already."""
    if queries.empty or others.empty:
        return []
    names, packed, out = others["content"].tolist(), others["shingles"].tolist(), []
    data = [_unpacked(s) for s in packed]
    starts = np.cumsum([0, *(len(x) for x, _ in data[:-1])])
    flat, weights = (np.concatenate(column) for column in zip(*data))
    shingles, places = np.unique(flat, return_inverse=True)
    totals = np.add.reduceat(weights, starts)
    joined = {name: "hub" if linked else name for name, linked in zip(names, others["linked"])}

    def top(name: bytes | str) -> bytes | str:
        while (up := joined.get(name, name)) != name:
            name = up
        return name

    for name, own in zip(queries["content"], queries["shingles"]):
        x, counts = _unpacked(own)
        at = np.searchsorted(shingles, x).clip(max=len(shingles) - 1)
        hit = shingles[at] == x
        weight = np.zeros(len(shingles))
        weight[at[hit]] = counts[hit]
        total = float(counts.sum())
        # Neither side's share of common shingles can be less than the similarity.
        common = np.minimum(weight[places] / total, (weights / np.repeat(totals, np.diff([*starts, len(flat)]))) * (weight[places] > 0))
        for i in np.flatnonzero(np.add.reduceat(common, starts) >= least - ROUNDING):
            if top(names[i]) != top(name) and similarity(own, packed[i]) >= least - ROUNDING:
                joined[top(name)] = top(names[i])
                out.append((name, names[i]))
    return out


def _components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest content (``label``) that each linked ``content`` reaches."""
    both = stored(links.union(links.select("b", "a")).distinct(), folder, "links")
    labels, turn = stored(both.groupBy(F.col("a").alias("content")).agg(F.least(F.min("b"), F.col("a")).alias("label")), folder, "labels-0"), 0
    while True:
        turn += 1
        near = both.join(labels, both["b"] == labels["content"]).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels["content"] == near["a"]).select("content", F.col("label").alias("old"), F.least("label", "near").alias("step"))
        jump = labels.select(F.col("content").alias("step"), F.col("label").alias("far"))
        moved = stored(closer.join(jump, "step").select("content", "old", F.least("step", "far").alias("label")), folder, f"labels-{turn}")
        if moved.filter("old != label").isEmpty():
            return moved.select("content", "label")
        labels = moved.select("content", "label")


def deduplicate(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest doc_id. Texts without words all stay."""
    folder = shared_folder(docs.sparkSession, "deduplicated")
    rows = stored(classes(docs, least), folder, "classes")
    many = rows.filter("class_size > 1")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    kept = many.groupBy("class_id").agg(F.min(order).alias("kept"))
    dropped = many.join(kept, many["class_id"].eqNullSafe(kept["class_id"])).filter(order != F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    again = many.groupBy("doc_id", "digest").count().filter("count > 1").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    dropped, again = stored(dropped, folder, "dropped"), stored(again, folder, "again")
    marked = _marked(docs, dropped.union(again))
    same = (F.col("_text_digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    left = marked.filter("_listed").join(dropped, same, "left_anti")
    if not again.isEmpty():
        # Rows equal in id and text can't be told apart by either, so one of them is taken.
        left = left.join(again, same, "left_anti").unionByName(left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return marked.filter("not _listed").unionByName(left).select(docs.columns)
