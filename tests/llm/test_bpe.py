"""Encoding equals the tokenizers library on whole texts, however they are cut."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from erario.llm import bpe
from erario.llm.vocabulary import Vocabulary

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(FILE)


# Made-up text: pieces that meet badly at a cut.
PIECES = ["the ", "can't", "''s", "  ", " \n\n", "\t", "é", "日本語", "🙂", "👩‍👩‍👧", "<|endoftext|>", "<|endo", "1234", "...", "aaaaaaaa", "Straße", " ", "\x1c", "ﬁ", "ᲊ", "ing"]


def test_joined_parts_equal_one_encoding(vocabulary):
    encoder, library, draw = vocabulary.encoder(), Tokenizer.from_file(FILE), random.Random(5)
    assert encoder.fast is not None
    for n in range(400):
        text = "".join(draw.choices(PIECES[: draw.randint(1, len(PIECES))], k=draw.randint(0, 120)))
        expected = library.encode(text, add_special_tokens=False).ids
        for part in (7, 40, 16_384):
            assert bpe.encode_text(encoder, text, part).tolist() == expected, repr(text)


@pytest.mark.parametrize("text", ["a" * 50_000, " " * 50_000, "ab" * 30_000, "日" * 20_000, "x1" * 20_000, "!" * 40_000, "🙂" * 9_000])
def test_long_text_without_any_split(vocabulary, text):
    expected = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    assert bpe.encode_text(vocabulary.encoder(), text).tolist() == expected


def test_roundtrip_of_odd_rows(spark, vocabulary):
    rows = [(1, None), (2, ""), (3, "<|endoftext|> tail"), (4, "word " * 20_000), (4, "word " * 20_000), (None, "no id")]
    got = bpe.roundtrip(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string"), vocabulary).collect()
    library = Tokenizer.from_file(FILE)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)), True))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_empty_table(spark, vocabulary):
    assert bpe.roundtrip(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


class PeakMemory:
    """Stands for a vocabulary and its encoder: every id of a text is the worker's peak memory in KB until then."""

    joins = False

    def encoder(self):
        with open("/proc/self/clear_refs", "w") as peak:
            peak.write("5")
        return self

    def encode(self, text):
        with open("/proc/self/status") as status:
            return np.full(2_000, int(re.search(r"VmHWM:\s+(\d+)", status.read())[1]), dtype=np.uint32)


def test_ids_of_a_batch_take_few_bytes_each(spark):
    docs = spark.range(0, 10_001, numPartitions=1).select(F.lit("made up").alias("text"))  # a whole batch, and a text after it
    peaks = bpe.encode(docs, PeakMemory()).select(F.size("ids").alias("n"), F.element_at("ids", 1).alias("kb"))
    got = peaks.agg(F.min("n"), F.max("n"), F.max("kb") - F.min("kb")).first()
    assert got[0] == got[1] == 2_000
    assert got[2] * 1024 < 20 * 20_000_000  # 20 million ids


def test_ids_of_odd_rows(spark, vocabulary):
    texts = [None, "", "<|endoftext|> tail", "word " * 20_000, "日本語"]
    got = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), vocabulary).orderBy("n").collect()
    library = Tokenizer.from_file(FILE)
    assert [r["ids"] for r in got] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
