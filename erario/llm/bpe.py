"""Byte-pair encoding and decoding of whole texts of any length.

A long text is encoded by tree concatenation. It is halved until its parts
are short, the parts are encoded on their own, and neighbours are joined
pairwise up the tree. The ids next to a join may differ from those of the
whole text, so a window around it is encoded again, and grows until its outer
ids are those that both sides already had. Each pair of neighbouring ids then
comes from one encoding of text that holds both, which makes the joined ids
those of the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.vocabulary import Encoder, Vocabulary

#: Longest part, in characters, that is encoded in one go.
PART = 16_384
#: Ids on each side of a join in the first window, and how many must agree at each end.
WINDOW, AGREE = 32, 8


def encode_text(encoder: Encoder, text: str, part: int = PART) -> np.ndarray:
    """The ids of ``text``, equal to those of one encoding of the whole."""
    if len(text) <= part or not encoder.joins:
        return encoder.encode(text)
    count = 1 << (-(-len(text) // part) - 1).bit_length()
    cuts = [len(text) * i // count for i in range(count + 1)]
    parts = [encoder.encode(text[a:b]) for a, b in zip(cuts, cuts[1:])]
    while len(parts) > 1:
        parts = [join(encoder, a, b) for a, b in zip(parts[::2], parts[1::2])]
    return parts[0]


def join(encoder: Encoder, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of two neighbouring parts of a text, given the ids of each."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    size = WINDOW
    while True:
        a, b = max(0, len(left) - size), min(len(right), size)
        while a and _inside_character(encoder, left[a]):
            a -= 1
        while b < len(right) and _inside_character(encoder, right[b]):
            b += 1
        known = np.concatenate([left[a:], right[:b]])
        window = encoder.encode(b"".join(map(encoder.token_bytes.__getitem__, known.tolist())).decode("utf-8"))
        starts = a == 0 or np.array_equal(window[:AGREE], known[:AGREE])
        ends = b == len(right) or np.array_equal(window[-AGREE:], known[-AGREE:])
        if starts and ends:
            return np.concatenate([left[:a], window, right[b:]])
        size *= 2


def _inside_character(encoder: Encoder, token: int) -> bool:
    """Whether a token begins within a character's UTF-8 bytes, where text can't be cut."""
    return encoder.token_bytes[int(token)][0] & 0xC0 == 0x80


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the token ids of ``text``.

    NULL counts as the empty text, which has no ids. Rows are kept as they
    are, repeated ones too; an existing column named ``ids`` is replaced.
    Ids stay in flat arrays of four bytes each: as Python numbers, those of
    one batch would take about ten times the memory.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for texts in batches:
            lists = [encode_text(encoder, t.as_py() or "").astype(np.int32, copy=False) for t in texts]
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *lists]))

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text of the token ids; NULL ids give the empty text."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.encoder()
        for lists in batches:
            yield pd.Series([encoder.decode(x) if x is not None else "" for x in lists], dtype=object)

    return docs.withColumn(text, decoded(F.col(ids)))


def roundtrip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every text, and keep digests of both: an audit that a tokenizer loses nothing.

    Per row: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256, and same_text, whether decoding gave the text back.
    One worker does both, a text at a time, so that ids and decoded texts never pile up.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, same_text boolean")
    def audited(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, digest = vocabulary.encoder(), lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode_text(encoder, text).tolist()
                decoded = encoder.decode(ids)
                rows.append((len(ids), digest(",".join(map(str, ids))), digest(decoded), decoded == text))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "same_text"])

    return docs.select("doc_id", audited(F.coalesce("text", F.lit(""))).alias("audit")).select("doc_id", "audit.*")
