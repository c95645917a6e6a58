"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from erario.llm import spelling_variants as spelling

SCHEMA = "doc_id long, text string, n long, word string"  # the last two clash with columns of the result


def brute_counts(rows) -> dict[str, int]:
    found = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                found[run] += 1
    return {w: n for w, n in found.items() if n > 1}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(counts: dict[str, int]) -> dict[str, tuple]:
    rows, forms = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        forms[w] = form
        rows[w] = (form, n, len(others), counts[form] if form else None)
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {w: (form, root(w), n, k, m) for w, (form, n, k, m) in rows.items()}


@pytest.fixture(scope="module")
def odd_documents() -> list[tuple]:
    rng = random.Random(5)
    base = ["".join(rng.choice("abcéÉñ") for _ in range(rng.choice([7, 8, 9]))) for _ in range(60)] + ["presupuesto", "PRESUPUESTO", "Ejecución", "aaaaaaa", "aaaaaaaa"]
    rows = []
    for i in range(150):
        words = rng.choices(base, weights=[100 / (k + 1) for k in range(len(base))], k=80)
        for k in range(0, 80, 9):  # one letter replaced, dropped or doubled
            w, at = words[k], rng.randrange(len(words[k]))
            words[k] = rng.choice([w[:at] + rng.choice("abcé") + w[at + 1 :], w[:at] + w[at + 1 :], w[:at] + w[at] + w[at:]])
        rows.append((i, " ".join(words), 1, "x"))
    long = "".join(rng.choice("abc") for _ in range(5000))
    rows += [(500, long + " " + long[:-1] + "1" + long, 1, None), (501, long[:-1] + "x", 1, None), (502, long[:-1] + "x", 1, None)]
    # A chain: the rarest spelling is a letter away from a commoner one, and that from the right one.
    rows += [(600 + i, "kilometros " * 10 + "kilometrxs " * (i < 4) * 8 + "kilometrxz " * (i == 0) * 2, None, None) for i in range(40)]
    return rows + [rows[0], (None, "sinidentificador sinidentificador", None, None), (None, None, None, None), (7000, "", None, None)]


def test_counts_and_variants_equal_brute_force(spark, odd_documents):
    counted = spelling.count_words(spark.createDataFrame(odd_documents, SCHEMA)).cache()
    expected = brute_counts(odd_documents)
    assert {r["word"]: r["n"] for r in counted.collect()} == expected
    rows = spelling.group_variants(counted).collect()
    assert rows[0].asDict().keys() == {"word", "form", "root", "n", "n_near", "form_n"}
    assert {r["word"]: tuple(r)[1:] for r in rows} == brute_variants(expected)
    assert any(r["form"] and r["root"] != r["form"] for r in rows) and len(rows) == len(expected)


def test_a_vocabulary_in_several_rounds_loses_no_pair(spark, odd_documents):
    words = list(brute_counts(odd_documents))
    folder = spelling.shared_folder(spark, "spelling-rounds")
    pairs = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), folder, most=100).collect()
    assert sorted(tuple(sorted(p)) for p in pairs) == sorted((a, b) for a in words for b in words if a < b and near(a, b))


def test_no_words_at_all(spark):
    assert spelling.group_variants(spelling.count_words(spark.createDataFrame([], SCHEMA))).count() == 0


def test_filters_know_few_strange_words():
    rng = np.random.default_rng(3)
    inside, outside = rng.integers(0, 2**63, 50_000).astype(np.uint64), rng.integers(0, 2**63, 500_000).astype(np.uint64)
    filters = np.zeros((50_000 // spelling.PER_BLOCK, spelling.LANES), dtype=np.uint64)
    hashes = spelling.mixed(inside)
    for lane in range(spelling.LANES):
        np.bitwise_or.at(filters[:, lane], spelling._block(hashes, len(filters)), spelling._bits(hashes, lane))
    assert len(spelling._known(filters, inside)) == len(inside)
    assert len(spelling._known(filters, outside)) < 100
