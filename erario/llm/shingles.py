"""Hashed words and five-word shingles of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
#: Bytes of text that are hashed together; the arrays for them take some 30 times as much.
BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to a number of its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte its hash and whether it is white space; an odd factor for each word of a shingle."""
    white = np.zeros(256, dtype=bool)
    white[[0x20, *range(0x09, 0x0E)]] = True
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)), white, mixed(np.arange(1001, 1001 + WORDS, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base and of its inverse, modulo 2**64."""
    factors = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, white, _ = _tables()
    powers, inverse = _powers(1 << max(BLOCK.bit_length() - 1, (len(data) - 1).bit_length()))
    gap = np.concatenate([[True], white[data], [True]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values[data] * powers[: len(data)])])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word between ASCII white space, and the byte where it starts."""
    whole, white, at, found = np.frombuffer(data, dtype=np.uint8), _tables()[1], 0, []
    while at < len(whole):
        end = min(at + BLOCK, len(whole))
        if end < len(whole):  # cut at white space: the last in the block, or else the next
            gaps = np.flatnonzero(white[whole[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(whole) and not white[whole[end]]:
                    end += 1
        hashes, starts = _hash_block(whole[at:end])
        found.append((hashes, starts + at))
        at = end
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate([h for h, _ in found]), np.concatenate([s for _, s in found])


def batches(texts: list[str]) -> list[list[str]]:
    """The texts in order, in lists of about a block; a longer text has a list of its own."""
    out, size = [[]], 0
    for text in texts:
        if out[-1] and size + len(text) > BLOCK // 2:
            out.append([])
            size = 0
        out[-1].append(text)
        size += len(text)
    return out


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The distinct shingles of each text: text number, 44-bit hash and count, sorted; and each text's words as hashes.

    Case is ignored. A text of one to four words has one shingle, all of it.
    """
    parts = [t.lower().encode("utf-8") for t in texts]
    hashes, starts = hash_words(b"\n".join(parts))
    bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    first = np.searchsorted(starts, bounds)
    owner, factors = np.repeat(np.arange(len(texts)), np.diff(first)), _tables()[2]
    n = max(0, len(hashes) - WORDS + 1)
    sums = np.zeros(n, dtype=np.uint64)
    for place, factor in enumerate(factors):
        sums += hashes[place : place + n] * factor
    inside = owner[:n] == owner[WORDS - 1 :]
    of, sums = owner[:n][inside], sums[inside]
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    if len(short):
        extra = [int((hashes[first[i] : first[i + 1]] * factors[: counts[i]]).sum()) & (2**64 - 1) for i in short]
        of, sums = np.concatenate([of, short]), np.concatenate([sums, np.array(extra, dtype=np.uint64)])
    keys, weights = np.unique((of.astype(np.uint64) << np.uint64(44)) | (mixed(sums) >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), weights, [hashes[a:b].tobytes() for a, b in zip(first, first[1:])]
