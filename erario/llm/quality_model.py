"""A document quality score by regularised quadratic discriminant analysis.

Each document is described by a few statistics of its whole text, transformed
so that their spread is roughly even. Each class has a mean and a covariance,
shrunk towards the diagonal of the covariance within classes. The score
compares the two classes' Gaussian log-densities at the document, each from a
Mahalanobis distance through the inverse Cholesky factor, which is computed
once. Spark computes the statistics and sums; only a small matrix for each class reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from erario.llm.storage import shared_folder, stored


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


NAMES = ("length", "word_length", "upper", "signs", "marks", "stops", "digits", "variety", "runs", "repeated_lines")


def with_statistics(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``, an array of the statistics in :data:`NAMES`. NULL counts as the empty text; both have defined values."""
    known = F.coalesce(F.col(text), F.lit(""))
    # The words and lines get a projection of their own, so that Spark splits a text once.
    parts = docs.withColumn("_words", F.filter(F.split(known, r"\s+"), lambda w: w != "")).withColumn("_lines", F.filter(F.split(known, "\n"), lambda s: s != ""))
    words, lines = F.col("_words"), F.col("_lines")
    n, n_words = F.length(known) + 1.0, F.size(words) + 1.0
    share = lambda count, of: F.log(count / (of + 50) + 0.002)  # short texts say little, so their shares count less
    runs = F.aggregate(words, F.struct(F.lit("").alias("last"), F.lit(0).alias("n")), lambda s, w: F.struct(w.alias("last"), (s["n"] + (s["last"] == w).cast("int")).alias("n")), lambda s: s["n"])
    return parts.withColumn(name, F.array(
        F.log(n),
        F.log((n - _count(known, r"\s") + 50) / (n_words + 10)),
        share(_count(known, r"\p{Lu}"), n),
        share(_count(known, r"[#*$%&|<>{}\\~^=_@+]"), n),
        share(_count(known, r"[!?;:]"), n),
        share(_count(known, r"[.,]"), n),
        share(_count(known, r"\d"), n),
        F.log((F.size(F.array_distinct(words)) + 10.0) / (n_words + 10)) / F.log(n_words + 10),
        share(runs, n_words),
        share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines) + 1.0),
    )).drop("_words", "_lines")


@dataclass(frozen=True)
class Gaussian:
    """A class: its mean, the inverse Cholesky factor of its covariance, and the constant of its log-density with its prior."""

    mean: np.ndarray
    factor: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x``, up to a constant that all classes share."""
        return self.constant - np.square((x - self.mean) @ self.factor.T).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    low: Gaussian
    high: Gaussian


def fit(rows: DataFrame, shrinkage: float = 0.2, floor: float = 0.02) -> QualityModel | None:
    """Fit both classes on ``rows`` (label, x: the statistics); rows whose label is not 0 or 1 are left out.

    ``shrinkage`` is the weight of the diagonal target, ``floor`` the least
    variance of a statistic. A class of fewer than two documents can't be
    described: the result is then None.
    """
    rows = rows.filter(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("int"))
    d = len(NAMES)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each class's count, sums and sums of products, one value a row."""
        for batch in batches:
            for k, of_class in batch.groupby("label"):
                x = np.column_stack([np.ones(len(of_class)), np.stack(of_class["x"])])
                yield pd.DataFrame({"label": k, "place": np.arange((d + 1) ** 2), "value": (x.T @ x).ravel()})

    sums = rows.select("label", "x").mapInPandas(moments, "label int, place int, value double").groupBy("label", "place").agg(F.sum("value").alias("value")).toPandas()
    found = {k: of_class.sort_values("place")["value"].to_numpy().reshape(d + 1, d + 1) for k, of_class in sums.groupby("label")}
    if len(found) < 2 or min(m[0, 0] for m in found.values()) < 2:
        return None
    counts = {k: m[0, 0] for k, m in found.items()}
    means = {k: m[0, 1:] / m[0, 0] for k, m in found.items()}
    spreads = {k: m[1:, 1:] / m[0, 0] - np.outer(means[k], means[k]) for k, m in found.items()}
    total = sum(counts.values())
    within = sum(counts[k] * np.diag(spreads[k]) for k in found) / total
    classes = {}
    for k in found:
        lower = np.linalg.cholesky((1 - shrinkage) * spreads[k] + np.diag(shrinkage * within + floor))
        classes[k] = Gaussian(means[k], np.linalg.inv(lower), float(np.log(counts[k] / total) - np.log(np.diag(lower)).sum()))
    return QualityModel(classes[0], classes[1])


def score(model: QualityModel | None, statistics: str) -> Column:
    """The probability of label 1 by the statistics in a column; 0.5 without a model (too few labels), so that nothing is rejected."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf(DoubleType())
    def likelier(rows: pd.Series) -> pd.Series:
        x = np.stack(rows)
        difference = model.high.log_density(x) - model.low.log_density(x)
        return pd.Series(1 / (1 + np.exp(-np.clip(difference, -30, 30))))

    return likelier(statistics)


def good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, all columns as they were."""
    scored = with_statistics(docs, "text", "_statistics").withColumn("_score", score(model, "_statistics"))
    return scored.filter("_score >= 0.5").select(docs.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(statistics: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on the ``statistics`` (doc_id, x) of all documents labelled in ``labels`` (doc_id, quality) that are not held out."""
    known = labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit(statistics.join(known, "doc_id"))


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) for each row of ``docs``, stored: a few numbers for each text, so that no text is ever shuffled or read again."""
    return stored(with_statistics(docs.select("doc_id", "text"), "text", "x").select("doc_id", "x"), shared_folder(docs.sparkSession, "quality"), "statistics")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted."""
    rows = document_statistics(docs)
    scored = rows.select("doc_id", held_out().alias("held_out"), score(fit_on_labels(rows, labels), "x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
