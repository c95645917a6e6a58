"""Each operator against a brute-force version or an exact round trip, on small made-up rows that include odd ones."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from erario.llm import compression_rules, mixture, near_duplicates, quality_model, records, secret_scan, token_counts, vector_index, warc
from erario.llm.vocabulary import Vocabulary

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, class string"


def documents(spark, rows):
    """Documents from (doc_id, text) pairs, with a column whose name could clash."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in rows], DOCS)


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def library_ids(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


ODD = [(5, "one two"), (1, None), (3, ""), (3, ""), (None, "no id"), (9, "word " * 5000), (2, "x" * 3000), (7, "<|endoftext|> é\x1c日本")]


def test_token_counts_use_the_cache(spark, tmp_path):
    vocabulary, cache = Vocabulary.read(FILE), str(tmp_path / "cache")
    got = token_counts.count_tokens(documents(spark, ODD), vocabulary, cache, limit=100).collect()
    expected = [(i, len((t or "").encode()), len(library_ids(t)), len(library_ids(t)) > 100) for i, t in ODD]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    # Counts that are stored already are taken as they are, and only the new text is added.
    before = spark.read.parquet(cache).count()
    assert before == len({t or "" for _, t in ODD})
    again = token_counts.count_tokens(documents(spark, [*ODD, (11, "brand new")]), vocabulary, cache).count()
    assert (again, spark.read.parquet(cache).count()) == (len(ODD) + 1, before + 1)


def test_records_come_back_in_order(spark, tmp_path):
    index = records.write_records(documents(spark, ODD), Vocabulary.read(FILE), str(tmp_path), partitions=3)
    got = sorted(records.read_records(index, str(tmp_path)).collect(), key=lambda r: r["start"])
    rows = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))
    start, expected = 0, []
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert [(r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) for r in got] == expected


def test_a_changed_record_is_noticed(spark, tmp_path):
    index = records.write_records(documents(spark, ODD[:1]), Vocabulary.read(FILE), str(tmp_path), partitions=1)
    path = next(tmp_path.glob("*.tfrecord"))
    data = bytearray(path.read_bytes())
    data[13] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="checksum"):
        records.read_records(index, str(tmp_path)).collect()


def test_known_checksum():
    crc = 0xE3069283  # CRC-32C of the digits 1 to 9
    assert records.masked_crc32c([b"123456789"])[0] == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_archive_holds_every_page(spark, tmp_path):
    same, small = "<p>" + "é" * 900, "<p>tiny"
    pages = [(1, same), (7, same), (4, same), (2, small), (3, small), (5, None), (6, ""), (None, same), (8, "a" * 3_000_000)]
    df = spark.createDataFrame([(i, f"http://x.example/{i}", h, "r") for i, h in pages], "page_id long, url string, html string, record_type string")
    index = warc.write_archive(df, str(tmp_path))
    got = warc.read_archive(index, str(tmp_path)).collect()
    expected = []
    for i, html in pages:
        data = (html or "").encode()
        first = 7 if html == same and i != 7 else None
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if first else "response", first))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    row = index.filter("page_id = 2").first()
    headers, payload = warc.read_record(row, str(tmp_path))
    assert (headers["X-Page-ID"], payload) == ("2", small.encode())


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(1500, 16)).astype("float32")
    x[40:60] = x[40]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [1.0], 1), (2020, [None] * 16, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = vector_index.search(df, F.col("vec_id") % 20 == 0).collect()
    scores, hits = x.astype("f8") @ x.astype("f8").T, 0
    for q in range(0, 1500, 20):
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21)) and q not in {r["vec_id"] for r in own}
        assert own == sorted(own, key=lambda r: (-r["score"], r["vec_id"]))
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[q, i], i))[:20]
        hits += len({r["vec_id"] for r in own} & set(best))
    assert len(got) == 75 * 20 and hits / len(got) >= 0.9
    few = vector_index.search(df.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]
    assert vector_index.search(df.filter("vec_id >= 2000 and vec_id != 2003"), F.lit(True)).count() == 0


def test_near_duplicates_against_brute_force(spark):
    texts, draw = [], random.Random(4)
    for seed in range(12):
        words = prose(seed, 150)
        texts.append(" ".join(words))
        for edits in (0, 1, 3, 6, 9, 14):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(150)] = "changed"
            texts.append("  ".join(copy).upper())
    rows = [*enumerate(texts), (900, None), (901, ""), (902, ""), (903, "short one"), (904, "Short  one"), (905, "other one")]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents(spark, rows)).collect()}
    sets = [Counter(zip(*[t.lower().split()[i:] for i in range(5)])) for t in texts]
    top = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            x, y = sets[a], sets[b]
            common = x.keys() & y.keys()
            if common and sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y.keys()) for i in common) >= 0.8:
                old, new = max(top[a], top[b]), min(top[a], top[b])
                top = [new if t == old else t for t in top]
    assert [got[i] for i in range(len(texts))] == top
    assert [got[i] for i in range(900, 906)] == [900, 901, 902, 903, 903, 905]


def test_a_similarity_of_exactly_the_least_is_enough(spark):
    words = prose(3, 19)
    texts = [" ".join(words[:16]), " ".join(words)]  # 12 of 15 shingles are common
    assert [r["class_size"] for r in near_duplicates.classes(documents(spark, enumerate(texts))).collect()] == [2, 2]
    a, b = (pd.DataFrame({"content": [name], "shingles": [s], "linked": [False]}) for name, s in zip((b"a", b"b"), near_duplicates._packed(texts)))
    assert near_duplicates._block_links(a, b, 0.8) == [(b"a", b"b")]


def test_counts_of_any_size_give_the_exact_similarity():
    texts = ["x " * 1_100_000 + "y " * 20_000, "x " * 1_100_000 + "y " * 2_200_000]
    a, b = near_duplicates._packed(texts)
    p, q = (Counter(zip(*(text.split()[i:] for i in range(5)))) for text in texts)
    expected = sum(1 / sum(max(p[s] / p[t], q[s] / q[t]) for s in p | q) for t in p.keys() & q.keys())
    assert near_duplicates.similarity(a, b) == pytest.approx(expected, rel=1e-12)


def test_one_row_of_each_class_stays(spark):
    a, b = " ".join(prose(1, 60)), " ".join(prose(2, 60))
    rows = [(4, a), (2, a), (2, a), (9, b), (None, b), (7, None), (8, "")]
    kept = near_duplicates.deduplicate(documents(spark, rows))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == sorted([(2, a), (9, b), (7, ""), (8, "")])


def test_compression_rules_against_plain_counts(spark):
    repeated = " ".join(prose(5, 8) * 10)
    rows = [(1, " ".join(prose(6, 400))), (2, repeated), (3, "#a\n#a\n \nb | c\x1cd\xa0e"), (4, None), (5, ""), (6, "ab" * 40_000), (6, "ab" * 40_000), (7, " ".join(prose(7, 40) + prose(8, 12) + prose(8, 12)))]
    got = {r["doc_id"]: r for r in compression_rules.judge(documents(spark, rows)).collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        inside = {k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(j, j + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)
        assert tuple(got[i])[1:7] == expected
        assert got[i]["kept"] in ((False,) if failed else (True, False))
    assert got[1]["kept"]


def test_noise_is_found_wherever_it_stands(spark):
    clean = " ".join(prose(9, 2000))[:4096]
    noise = base64.b64encode(random.Random(9).randbytes(3000)).decode()  # made up for the test
    rows = [(1, clean + noise), (2, noise + clean), (3, clean), (4, clean + clean[::-1][:4000])]
    assert {r["doc_id"]: r["kept"] for r in compression_rules.judge(documents(spark, rows)).collect()} == {1: False, 2: False, 3: True, 4: True}


def test_quality_model_on_held_out_rows(spark):
    rows = [(i, " ".join(prose(i, 80)).capitalize() + "." if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 80))) for i in range(300)]
    docs = documents(spark, [*rows, (1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i, _ in rows], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality_model.score_documents(docs, labels).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for i, r in got.items())
    right = [got[i]["predicted"] == int(i % 3 > 0) for i, _ in rows if got[i]["held_out"]]
    assert len(got) == 302 and sum(right) >= 0.97 * len(right)
    assert {r["score"] for r in quality_model.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_secrets_are_told_from_other_words(spark):
    # Made-up credentials.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'some words here token = "{key(i)}" and password={key(-i)[:18]} then 4785380592391139 or ABOMINABLEWORDSHERE end') for i in range(1, 40)]
    docs = documents(spark, [*rows, (50, None), (51, ""), (52, "nothing to see")])
    found = secret_scan.scan(docs).collect()
    assert {(r["doc_id"], r["value"]) for r in found if r["is_secret"]} == {(i, v) for i in range(1, 40) for v in (key(i), key(-i)[:18])}
    clean = {r["doc_id"]: r for r in secret_scan.redact(docs).collect()}
    assert clean[3]["text"] == 'some words here token = "[SECRET]" and password=[SECRET] then 4785380592391139 or ABOMINABLEWORDSHERE end'
    assert clean[3]["n_chars"] == len(clean[3]["text"]) and clean[50]["text"] is None and len(clean) == 42
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_secrets_inside_other_words(spark):
    # All keys, tokens and passwords here are made up for the test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    aws, github, jwt = "AKIA" + key(1)[:16].upper(), "ghp_" + key(2)[:36], f"eyJ{key(3)[:17]}.eyJ{key(4)}.{key(5)}"
    forms = {
        '{"api_key":"%s"}': aws, "AWS_KEY_1=%s": aws, "https://host/v1?token=%s&user=me": github, "see (%s).": jwt, "postgres://user:%s@host/db": "kRz!vw7", "long-path/api-token=%s": "x7#k",
        'token="%s";user="x"': key(6), 'password="%s"': "p@ssW0rd!2024xyz", "password: %s, then": "hunt3r", "Authorization: Bearer %s": key(7), "<a>%s</a>": github, r'{\"pwd\":\"%s\"}': "a&b;c9",
    }
    rows = [(i, f"the a hunt {form % value} end of it") for i, (form, value) in enumerate(forms.items())]
    others = [(i, f"the author: Miller wrote 47853805923911{i} of https://host.example/the/author/wrote/{i} end") for i in range(100, 140)]
    docs = documents(spark, rows + others)
    secrets = {(r["doc_id"], r["value"]) for r in secret_scan.scan(docs).collect() if r["is_secret"]}
    assert secrets == {(i, value) for i, value in enumerate(forms.values())}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert clean == {i: f"the a hunt {form % '[SECRET]'} end of it" for i, form in enumerate(forms)} | dict(others)


def test_checksums_and_ids_are_no_secrets(spark, tmp_path):
    # All values are made up for the test.
    key = lambda i, n=40: hashlib.sha512(str(i).encode()).hexdigest()[:n]
    others = [f"The bug came with {key(1)} and went away", f"sha {key(2, 64)} of the installer matches", f"Ticket {key(3, 8)}-{key(4, 4)}-{key(5, 4)}-{key(6, 4)}-{key(7, 12)} was closed", f"get archive {key(8, 32)}.zip"]
    secrets = ["run mysql -u shop -pS3cr3tPass99 to connect", f"Our access token {key(9)} must be rotated", f'token = "{key(10)}"', "the password for the server is hT7xkq92LmPz9 now"]
    docs = documents(spark, [*enumerate(others + secrets), (8, None), (9, ""), (10, "word " * 50_000 + secrets[1]), (10, "word " * 50_000 + secrets[1])])
    found = secret_scan.scan(docs).collect()
    assert sorted(r["doc_id"] for r in found if r["is_secret"]) == [4, 5, 6, 7, 10, 10]
    assert {r["doc_id"] for r in found} == {*range(8), 10}
    rows = secret_scan.with_features(secret_scan.example_findings(spark), docs, str(tmp_path))
    precision, recall = secret_scan.precision_and_recall(rows)
    assert precision >= 0.9 and recall >= 0.6  # on phrases that the forest has not seen


def test_repeated_values_leave_room_for_others(spark, monkeypatch):
    # Made-up tokens; each of three numbers occurs in 60 texts, more often than the forest has room for.
    monkeypatch.setattr(secret_scan, "MOST_FINDINGS", 40)
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f"order 47853805923{i % 3} sent") for i in range(180)] + [(i, f"token={key(i)} sent") for i in range(200, 203)]
    found = secret_scan.candidates(documents(spark, rows)).withColumn("label", secret_scan.settled_label())
    forest = secret_scan.train(found.withColumn("features", array_to_vector(F.array(F.length("value").cast("double")))))
    assert forest is not None and [forest.predict(Vectors.dense([n])) for n in (12.0, 40.0)] == [0.0, 1.0]


def test_budgets_go_to_siblings_first(spark):
    leaves = [("a", "en", "s1", 100), ("a", "en", "s2", 1000), ("a", "de", "s1", 1000), ("b", None, "s1", 1000)]
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    got = {tuple(r)[:3]: r["budget"] for r in mixture.budgets(df, {("b",): 3.0}, 2000.0, 1).collect()}
    # b can give 1000 of its 1500, so a gets 1000: 500 for each language. s1 has only 100, and s2, its sibling, takes the rest.
    assert {k: round(v) for k, v in got.items()} == {("a", "en", "s1"): 100, ("a", "en", "s2"): 400, ("a", "de", "s1"): 500, ("b", None, "s1"): 1000}


def test_a_weight_of_zero_leaves_a_domain_out(spark):
    docs = documents(spark, [(i, "| " * 30 if i % 2 else "some words of prose") for i in range(40)])
    taken = mixture.mix(docs, {("tables",): 0.0}).collect()
    assert taken and all(r["doc_id"] % 2 == 0 for r in taken)
    assert mixture.mix(docs, {("tables",): 0.0, ("prose",): 0.0}).count() == 0


def test_mixture_takes_prefixes_of_seeded_passes(spark):
    rows = [(i, " ".join(prose(i, 20)), "en" if i % 4 else None, "web", 1, "x") for i in range(400)] + [(900, None, "en", "web", 0, "x"), (901, "", "en", "web", 0, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    first, second = (sorted(map(str, mixture.mix(docs, total=9000, epochs=3).collect())) for _ in range(2))
    assert first == second
    got = mixture.mix(docs, total=9000, epochs=3)
    spent = {r["lang"]: r["n"] for r in got.groupBy("lang").agg(F.sum(mixture.word_tokens()).alias("n")).collect()}
    assert spent == {None: 4500, "en": 4500}  # 2000 words are in the one, so they come two times and a quarter
    assert Counter(r["count"] for r in got.filter("lang is null").groupBy("doc_id").count().collect()) == {2: 75, 3: 25}
    assert got.columns == [*docs.columns, "_epoch"] and mixture.mix(docs.limit(0)).count() == 0


def test_a_long_document_comes_in_if_that_is_nearer_to_the_budget(spark):
    docs = documents(spark, [(1, " ".join(prose(1, 100)))])
    assert [mixture.mix(docs, total=total, epochs=2).count() for total in (40, 80, 140, 180, 900)] == [0, 1, 1, 2, 2]


@pytest.mark.parametrize("run", [
    lambda d, p: near_duplicates.deduplicate(d), lambda d, p: compression_rules.judge(d),
    lambda d, p: token_counts.count_tokens(d, Vocabulary.read(FILE), f"{p}/cache"),
    lambda d, p: records.read_records(records.write_records(d, Vocabulary.read(FILE), f"{p}/r"), f"{p}/r"),
])
def test_empty_tables(spark, tmp_path, run):
    assert run(documents(spark, [(1, "a")]).limit(0), tmp_path).count() == 0
