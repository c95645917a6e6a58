"""The corpus pipeline over small made-up tables that hold odd rows and columns of clashing names."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, label long"


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda: ". ".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() for _ in range(8)) + "."
    junk = lambda: " ".join(rng.choices(["###", "BUY", "$$$", "now!!!", "1234"], k=90))
    texts = {i: prose() if i % 3 else junk() for i in range(90)}
    secret = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))  # made up, of the form of an access key
    texts |= {100: texts[1], 101: texts[2] + " End.", 102: prose() + f" key {secret} in the text"}
    rows = [(i, t, "en", "web", len(t), "mine", None, 7) for i, t in texts.items()] + [(103, None, None, None, None, "mine", None, 7), (None, prose(), None, "web", 5, "mine", None, 7)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(80)] + [(81, None, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, root = spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)
    good = corpus_pipeline.good_documents(spark, docs, root)
    assert good.columns == docs.columns and {(r["score"], r["predicted"], r["label"]) for r in good.collect()} == {("mine", None, 7)}
    kept = {r["doc_id"] for r in good.collect()}
    clean = {i for i in texts if i >= 100 or i % 3}
    assert clean <= kept and not {i for i in range(90) if i % 3 == 0} & kept

    result = corpus_pipeline.run(spark, root).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = {r["doc_id"]: tokenizer.decode(r["ids"], skip_special_tokens=False) for r in result}
    assert not {100, 101} & set(decoded) and len(decoded) > 50  # copies of 1 and 2
    assert all(secret not in text for text in decoded.values())
    assert all(decoded[i] == texts[i] for i in decoded if i in texts and i != 102)
