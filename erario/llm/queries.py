"""The operators over stored tables, each with its production settings: (session, folder of tables) to a DataFrame."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import bpe, compression_rules, mixture, near_duplicates, page_text, quality_model, records, secret_scan, token_counts, vector_index, warc, whitening
from erario.llm import spelling_variants as spelling
from erario.llm.storage import shared_folder
from erario.llm.vocabulary import Vocabulary

#: Fewer tables of words, which say little in running text, and more English prose.
WEIGHTS = {("tables",): 0.25, ("prose", "en"): 2.0}


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, f"{table}.parquet"))


def byte_vocabulary() -> Vocabulary:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a training mix takes, and in which pass over their source."""
    mixed = mixture.mix(read(spark, root, "documents"), WEIGHTS)
    return mixed.select("doc_id", mixture.content_domain().alias("domain"), "lang", "source", F.col("_epoch").alias("epoch"), mixture.word_tokens().alias("n_words"))


def warc_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC bundles and list what the archives hold."""
    folder = shared_folder(spark, "warc")
    return warc.read_archive(warc.write_archive(read(spark, root, "pages"), folder), folder)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Every word that may be a credential, and whether it is one."""
    return secret_scan.report(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return vector_index.search(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def bpe_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.roundtrip(read(spark, root, "documents"), byte_vocabulary())


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.classes(read(spark, root, "documents")).select("doc_id", "class_id", "class_size")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, through a new cache; a lasting cache is an argument of the operator."""
    return token_counts.count_tokens(read(spark, root, "documents"), byte_vocabulary(), posixpath.join(shared_folder(spark, "token-cache"), "counts"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_model.score_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token records and read them back with checksums."""
    folder = shared_folder(spark, "token-records")
    return records.read_records(records.write_records(read(spark, root, "documents"), byte_vocabulary(), folder), folder)


def compression_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the repetition and compression rules keep."""
    return compression_rules.judge(read(spark, root, "documents"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the documents with the more frequent word it is probably a misspelling of."""
    return spelling.group_variants(spelling.count_words(read(spark, root, "documents")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whiten(read(spark, root, "embeddings"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(read(spark, root, "pages"))
