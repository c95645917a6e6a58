"""Spelling variants of words: each word, the more frequent word it is probably a misspelling of, and its root.

Words one edit apart are found in three steps. All words go into blocked Bloom
filters, a filter for each word length, which are broadcast. Tasks generate
every edit of a word and look it up there: shortening it by a letter finds the
pairs of different length, putting a later letter of the alphabet in a place
finds those of equal length, each pair once. Only edits that a filter knows
are shuffled, to an exact join with the vocabulary that removes false positives.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from erario.llm.shingles import BASE, mixed
from erario.llm.storage import shared_folder, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Shorter words have too many neighbours by chance.
SHORTEST = 7
#: A word is a variant only of a word at least this many times as frequent.
DOMINANCE = 10
#: Words that the filters of one round hold at most: 32 bits each, 32 MB broadcast at a time.
ROUND = 1 << 23
#: Words from this length on share a filter.
LONG = 64
#: Counts that a task gathers before it hands them on.
HELD = 200_000
#: A block of a filter has eight lanes of 64 bits; a word sets one bit in each. Sixteen words share a block on average.
LANES, PER_BLOCK = 8, 16
#: Blocks that one task builds together, and edits it looks up together.
CHUNK, EDITS = 2048, 1 << 20

_VALUES = mixed(np.arange(5001, 5257, dtype=np.uint64))
_TURNS = mixed(np.arange(7001, 7001 + LANES, dtype=np.uint64)) | np.uint64(1)
_BACK = np.uint64(pow(BASE, -1, 1 << 64))


def one_letter_dropped(doc_id: str, run: str) -> str:
    """``run``, less a letter in one of 31 pairs of document and run: misspellings that are known, to measure by."""
    mark = zlib.crc32(f"{doc_id}:{run}".encode())
    place = mark % len(run)
    return run if mark % 31 else run[:place] + run[place + 1 :]


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(word, n): the words of at least ``shortest`` letters that occur twice or more in whole texts.

    Words are runs of Latin letters; only A to Z are lower-cased. NULL and
    empty texts have none, a NULL doc_id counts as an empty one, and repeated
    rows count as often as they occur.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                runs = Counter(RUN.findall(text.encode("utf-8").translate(LOWER).decode("utf-8")))
                for run, n in runs.items():
                    if len(run) >= shortest and len(word := one_letter_dropped(doc_id, run)) >= shortest:
                        found[word] += n
                if len(found) > HELD:
                    yield pd.DataFrame({"word": found.keys(), "n": found.values()})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": found.keys(), "n": found.values()})

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text").filter("text is not null")
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes, which all are below 256."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, BASE, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _of_equal_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """The words in groups of one length, each of at most :data:`EDITS` letters unless it is a single word."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    for length, group in by_length.items():
        step = max(1, EDITS // length)
        yield from ((length, group[i : i + step]) for i in range(0, len(group), step))


@F.pandas_udf(LongType())
def _hashed(words: pd.Series) -> pd.Series:
    """A word's hash: a sum over its letters and places, from which the sum of any edit follows in one step."""
    found = {}
    for length, group in _of_equal_length(list(dict.fromkeys(words))):
        found.update(zip(group, mixed((_VALUES[_letters(group)] * _powers(length)).sum(axis=1)).view(np.int64)))
    return words.map(found).astype("int64")


def _bits(hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((hashes * _TURNS[lane]) >> np.uint64(58))


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)


def _known(filters: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The places in ``sums`` whose word may be in the filter."""
    hashes = mixed(sums)
    blocks, alive = _block(hashes, len(filters)), np.arange(len(sums))
    for lane in range(LANES):
        hit = (filters[blocks, lane] & _bits(hashes, lane)) != 0
        hashes, blocks, alive = hashes[hit], blocks[hit], alive[hit]
    return alive


def _build(words: DataFrame, shards: dict[int, int]) -> dict[int, np.ndarray]:
    """The Bloom filter of each shard (word length: number of words), built in parts of 128 KB by the tasks."""
    sizes = {shard: math.ceil(n / PER_BLOCK / CHUNK) * CHUNK if n > CHUNK * PER_BLOCK else math.ceil(n / PER_BLOCK) for shard, n in shards.items()}
    of = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    top = F.shiftrightunsigned("hash", 32)
    # In the same way as _block. The product stays below 2**63, as no filter has 2**31 blocks.
    rows = words.select("shard", "hash", F.shiftright(top * of[F.col("shard")], 32).alias("block"))

    def part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits, hashes = np.zeros((CHUNK, LANES), dtype=np.uint64), rows["hash"].to_numpy().view(np.uint64)
        for lane in range(LANES):
            np.bitwise_or.at(bits[:, lane], rows["block"].to_numpy() % CHUNK, _bits(hashes, lane))
        return pd.DataFrame({"shard": [key[0]], "part": [key[1]], "bits": [bits.tobytes()]})

    parts = rows.groupBy("shard", F.floor(F.col("block") / CHUNK).alias("part")).applyInPandas(part, "shard int, part long, bits binary")
    filters = {shard: np.zeros((math.ceil(blocks / CHUNK) * CHUNK, LANES), dtype=np.uint64) for shard, blocks in sizes.items()}
    for row in parts.toLocalIterator():
        filters[row["shard"]][row["part"] * CHUNK : (row["part"] + 1) * CHUNK] = np.frombuffer(row["bits"], dtype=np.uint64).reshape(CHUNK, LANES)
    return {shard: bits[: sizes[shard]] for shard, bits in filters.items()}


def _edits(words: list[str], length: int, letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str]]:
    """(word, edit) for each edit of ``words``, all of one length, that a filter knows."""
    x, powers = _letters(words), _powers(length)
    values = _VALUES[x] * powers
    whole = values.sum(axis=1)[:, None]
    shorter, same = filters.get(min(length - 1, LONG)), filters.get(min(length, LONG))
    if shorter is not None:
        before = np.cumsum(values, axis=1) - values
        sums = before + (whole - before - values) * _BACK
        # Of equal letters in a row it does not matter which one goes.
        row, place = np.nonzero(np.concatenate([np.ones((len(x), 1), dtype=bool), x[:, 1:] != x[:, :-1]], axis=1))
        for i in _known(shorter, sums[row, place]):
            word, at = words[row[i]], place[i]
            yield word, word[:at] + word[at + 1 :]
    if same is not None:
        for letter in letters:
            row, place = np.nonzero(x < letter)
            for i in _known(same, whole[row, 0] - values[row, place] + _VALUES[letter] * powers[place]):
                word, at = words[row[i]], place[i]
                yield word, word[:at] + chr(letter) + word[at + 1 :]


def _rounds(sizes: dict[int, int], most: int) -> list[tuple[dict[int, int], int, int]]:
    """(filters, part, parts) for each round: lengths that fit together, or a part of one length that alone is too large."""
    rounds, now = [], {}
    for shard, n in sorted(sizes.items()):
        parts = math.ceil(n / most)
        if parts > 1:
            rounds += [({shard: math.ceil(n / parts)}, part, parts) for part in range(parts)]
            continue
        if sum(now.values()) + n > most:
            rounds.append((now, 0, 1))
            now = {}
        now = now | {shard: n}
    return rounds + ([(now, 0, 1)] if now else [])


def near_words(words: DataFrame, folder: str, most: int = ROUND) -> DataFrame:
    """(a, b) for each two of the distinct ``words`` that differ by one inserted, deleted or replaced letter, once.

    The filters hold at most about ``most`` words at a time; a larger vocabulary takes several rounds.
    """
    spark = words.sparkSession
    hashed = stored(words.select("word", F.least(F.length("word"), F.lit(LONG)).alias("shard"), _hashed("word").alias("hash")), folder, "hashed")
    sizes = {row["shard"]: row["n"] for row in hashed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    letters = np.array(sorted(ord(row[0]) for row in hashed.select(F.explode(F.split("word", ""))).distinct().collect() if row[0]), dtype=np.uint8)
    found = hashed.select("word", F.col("word").alias("edit")).limit(0)
    for number, (shards, part, parts) in enumerate(_rounds(sizes, most)):
        inside = hashed.filter(F.col("shard").isin(*shards) & (F.pmod("hash", F.lit(parts)) == part))
        filters = spark.sparkContext.broadcast(_build(inside, shards))

        def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, group in _of_equal_length(list(batch["word"])):
                    yield pd.DataFrame(list(_edits(group, length, letters, filters.value)), columns=["word", "edit"])

        reach = hashed.filter(F.col("shard").isin(*shards, *(min(s + 1, LONG) for s in shards))).select("word")
        known = stored(reach.mapInPandas(probed, "word string, edit string"), folder, f"edits-{number}")
        found = found.union(known.join(inside.select(F.col("word").alias("edit")), "edit").select("word", "edit"))
        filters.unpersist()
    return found.toDF("a", "b")


def group_variants(words: DataFrame, dominance: int = DOMINANCE, most: int = ROUND) -> DataFrame:
    """Per distinct word of ``words`` (word, n): its near words, its form and its root.

    ``form`` is the near word of largest n, if that is ``dominance`` times the
    word's own or more (ties go to the smallest), else NULL; ``form_n`` is its n.
    ``root`` is reached by following forms to the last, and is the word itself
    where there is none. ``n_near`` counts all near words.
    """
    folder = shared_folder(words.sparkSession, "spelling")
    words = stored(words.select("word", "n"), folder, "words")
    pairs = near_words(words, folder, most)
    counted = pairs.join(words.withColumnsRenamed({"word": "a", "n": "n_a"}), "a").join(words.withColumnsRenamed({"word": "b", "n": "n_b"}), "b")
    side = lambda own, other: F.struct(F.col(own).alias("word"), F.struct((-F.col(f"n_{other}")).alias("rank"), F.col(other).alias("form")).alias("best"))
    both = counted.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("side")).select("side.*")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("best").alias("best"))
    dominant = -F.col("best.rank") >= F.col("n") * dominance
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, F.col("best.form")).alias("form"), F.when(dominant, -F.col("best.rank")).alias("form_n")
    )
    rows = stored(rows, folder, "forms")
    roots = _roots(rows.filter("form is not null").select("word", F.col("form").alias("root")), folder)
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follow each word's form to the last one; every turn doubles the steps. Each form is more frequent, so there are no rings."""
    turn = 0
    while True:
        turn += 1
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), folder, f"roots-{turn}")
        forms = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return forms
