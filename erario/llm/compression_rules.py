"""Text quality rules on repetition, with compression ratios as the last word.

Repetitive text compresses far better than prose, and encoded or random text
far worse. How well prose compresses depends on its length, so each length has
its own band of ratios. The whole text must lie in its band, and so must every
full chunk of it, which finds a bad stretch inside a long text. The last chunk
ends with the text and may overlap the one before, so that no byte is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = b"\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS, MOST_REPEATED, WINDOW = 20, 0.3, 8
#: From so many bytes on: least and greatest ratio of bytes to Zstandard bytes (level 3).
BANDS = ((0, 0.0, 8.0), (128, 0.8, 2.5), (256, 1.0, 3.0), (512, 1.36, 3.5), (1024, 1.4, 4.0), (2048, 1.4, 4.5), (4096, 1.4, 5.0), (16_384, 1.4, 6.0))
CHUNK, CHUNK_BAND = 4096, (1.4, 5.5)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, least_chunk_ratio double, greatest_chunk_ratio double"


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    """Odd 64-bit factors that tell a window's places apart."""
    return np.random.default_rng(8).integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of 8 words that occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint64)
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    count = len(words) - WINDOW + 1
    windows = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(_factors()):
        windows += mixed[place : place + count] * factor
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(count, dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(twice)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns of :data:`MEASURES` for one text; the ratio of an empty text is 0; without a full chunk both chunk ratios are NaN, which Spark reads as NULL."""
    data = text.encode("utf-8")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    white = len(data) - len(data.translate(None, WHITE))
    starts = [*range(0, len(data) - CHUNK, CHUNK), len(data) - CHUNK] if len(data) >= CHUNK else []
    chunks = [CHUNK / len(compressor.compress(data[i : i + CHUNK])) for i in starts] or [float("nan")]
    return (
        len(words), len(text) - white, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
        len(data) / len(compressor.compress(data)) if data else 0.0, min(chunks), max(chunks),
    )


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, its counts and ratios, base_failed and kept.

    A text fails the base rules with fewer than 20 words, or when more than
    30 % of its words lie in repeated windows. It is kept if it passes them
    and its ratios lie in their bands. NULL counts as a text without words.
    Repeated rows each get their row; other columns are not read.
    """

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [c.split()[0] for c in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame(list(map(measure, (t or "" for t in texts), repeat(compressor))), columns=names)

    n, ratio = F.col("n_bytes"), F.col("ratio")
    least, most = (F.lit(x) for x in BANDS[0][1:])
    for size, low, high in BANDS[1:]:
        least, most = F.when(n >= size, low).otherwise(least), F.when(n >= size, high).otherwise(most)
    chunks_fit = F.col("least_chunk_ratio").isNull() | ((F.col("least_chunk_ratio") >= CHUNK_BAND[0]) & (F.col("greatest_chunk_ratio") <= CHUNK_BAND[1]))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))
    rows = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"), measured("text").alias("m"))
    return (
        rows.select("doc_id", "n_bytes", "m.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ratio.between(least, most) & chunks_fit)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "least_chunk_ratio", "greatest_chunk_ratio")
    )
