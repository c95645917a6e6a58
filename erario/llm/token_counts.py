"""Token counts of texts, with a cache that lasts between runs.

The cache is a Parquet table of text digest, tokenizer digest and count. A run
joins its texts to it by digest, encodes each distinct text that is missing
once, and appends the new counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.bpe import encode_text
from erario.llm.storage import shared_folder, stored
from erario.llm.vocabulary import Vocabulary

CACHE = "digest binary, tokenizer string, n_tokens long"


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts; none where the cache folder does not exist yet."""
    try:
        return spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def digest(text: str = "text"):
    """A text's identity. NULL counts as the empty text; nothing else is normalised, since any change of bytes may change the count."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Repeated rows stay, each with its count. Columns other than doc_id and
    text are not read. Two runs may append the same text at the same time;
    equal counts are read as one.
    """
    spark, version = docs.sparkSession, vocabulary.digest()
    folder = shared_folder(spark, "token-counts")
    rows = stored(docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), digest().alias("digest")), folder, "digests")
    known = read_cache(spark, cache).filter(F.col("tokenizer") == version).select("digest", "n_tokens")

    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"), F.count(F.lit(1)).alias("copies"))
    state = stored(firsts.join(known.select("digest").distinct().withColumn("hit", F.lit(True)), "digest", "left"), folder, "distinct")
    missing = state.filter("hit is null")

    # Texts are encoded where they are read. The join lists the documents to encode or those to leave out, whichever are
    # fewer. It holds ids alone, to be small; where rows share an id, one of them may be encoded without need.
    chosen = missing.select("digest", F.col("first.doc_id").alias("doc_id"))
    few = missing.count() < state.count() / 2
    listed = stored(chosen.select("doc_id").distinct() if few else _others(rows, chosen), folder, "listed")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest().alias("digest"))
    wanted = texts.join(listed, texts["doc_id"].eqNullSafe(listed["doc_id"]), "left_semi" if few else "left_anti")
    new = wanted.select("digest", F.lit(version).alias("tokenizer"), _counter(vocabulary)("text").alias("n_tokens"))
    new.write.mode("append").parquet(cache)

    counts = read_cache(spark, cache).filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _others(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ids of which no row is a chosen one."""
    best = chosen.select("digest", F.struct("doc_id").alias("chosen"))
    is_chosen = F.coalesce(F.struct("doc_id").eqNullSafe(F.col("chosen")), F.lit(False))
    return rows.join(best, "digest", "left").groupBy("doc_id").agg(F.max(is_chosen).alias("any")).filter("not any").select("doc_id")


def _counter(vocabulary: Vocabulary):
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = vocabulary.encoder()
        for texts in batches:
            yield pd.Series([len(encode_text(encoder, t)) for t in texts], dtype="int64")

    return counted
