"""From raw documents to token ids, in stages that each read what the one before has written.

A stage takes the session, the documents so far and the folder of the raw
tables. All but the last return the columns of documents.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from erario.llm import bpe, mixture, near_duplicates, quality_model, queries, secret_scan
from erario.llm.storage import shared_folder, stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    model = quality_model.fit_on_labels(quality_model.document_statistics(docs), queries.read(spark, root, "labels"))
    return quality_model.good(docs, model)


def single_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.deduplicate(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secret_scan.redact(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix domains, languages and sources to their weights; a document in several passes comes several times."""
    return mixture.mix(docs, queries.WEIGHTS).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, ready for training."""
    return bpe.encode(docs, queries.byte_vocabulary()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", single_documents),
    ("secrets", clean_documents),
    ("mixture", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each result is stored before the next stage reads it."""
    folder = shared_folder(spark, "corpus")
    docs = spark.read.parquet(posixpath.join(root, "documents.parquet"))
    for number, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), folder, f"{number}-{name.replace(' ', '-')}")
    return docs
