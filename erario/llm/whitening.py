"""Whitening of embeddings, with a covariance from exact sums of squares.

The covariance of two dimensions follows from three variances: that of their
sum is theirs together plus twice the covariance. So Spark only adds up
squares of centred values, for every dimension and every sum of two. The
values are integers and so are the sums, however the rows are dealt; only the
small matrix reaches the driver, which finds its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from erario.llm.storage import shared_folder, stored

#: Steps that one unit of an embedding is divided into.
STEPS = 256
#: Entries of this size or more count as infinite; the squares of smaller ones fit the exact sums.
LARGEST = 2.0**40
COMPONENTS = 4
#: Up to this size, 64-bit sums over a batch of rows can't overflow; larger values take Python's integers.
SMALL = 1 << 20
#: The sums travel as decimals of 38 digits, as much as Spark has.
EXACT = "decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: how many they are, the sums of each dimension, and the first components."""

    n: int
    sums: list[int]
    directions: np.ndarray  # a column for each component: a unit eigenvector over the root of its eigenvalue
    explained: list[float | None]

    def apply(self, x: np.ndarray) -> np.ndarray:
        """A column for each component. The centre comes off first, so that no digits are lost to it."""
        return (x - np.array([s / self.n for s in self.sums])) @ self.directions


def with_steps(vectors: DataFrame, embedding: str = "embedding", name: str = "x") -> DataFrame:
    """``vectors`` with the whole steps of each entry as ``name``, without rows whose vector is NULL or holds NULL, NaN or too large entries."""
    c = F.col(embedding)
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    return vectors.filter(c.isNotNull() & usable).withColumn(name, F.transform(c, lambda v: F.floor(v.cast("double") * STEPS)))


def _integers(x: pd.Series, centre: list[int]) -> np.ndarray:
    """The vectors ``x`` less ``centre`` as rows of integers: of 64 bits where their squares can be added up in that, else Python's own."""
    rows, centre = np.stack(x), np.array(centre, dtype=np.int64)
    rows = rows.astype(np.int64) - centre
    return rows if np.abs(rows).max(initial=0) < SMALL else rows.astype(object)


def _added(fit: DataFrame, of_rows: Callable[[pd.Series], np.ndarray]) -> list[int]:
    """The exact sums over ``fit`` (x) of what ``of_rows`` gives for some of its rows; empty without rows."""

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + of_rows(batch["x"]).astype(object)
        if np.ndim(total):
            yield pd.DataFrame({"place": range(len(total)), "value": [Decimal(int(v)) for v in total]})

    rows = fit.select("x").mapInPandas(added, f"place int, value {EXACT}").groupBy("place").agg(F.sum("value").cast(EXACT).alias("value"))
    return [int(r["value"]) for r in sorted(rows.collect())]


def covariance(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of the dimensions of the ``n`` rows of ``fit`` (x), divisor ``n``, each entry rounded once.

    Values are centred at the whole step next to the mean before they are
    squared, so the squares stay small; the rest, less than a step, is taken
    off the exact sums.
    """
    d, centre = len(sums), [(2 * s + n) // (2 * n) for s in sums]

    def squares(x: pd.Series) -> np.ndarray:
        z = _integers(x, centre)
        return np.concatenate([np.square(z[:, i:] + z[:, i : i + 1]).sum(axis=0) for i in range(d)])

    rest = [s - n * c for s, c in zip(sums, centre)]
    # For dimensions i <= j, n * n times the variance of their sum; of a dimension with itself that is four times its own.
    spread = {(i, j): n * square - (rest[i] + rest[j]) ** 2 for i, j, square in zip(*np.triu_indices(d), _added(fit, squares))}
    v = np.zeros((d, d))
    for (i, j), of_sum in spread.items():
        v[i, j] = v[j, i] = (of_sum - spread[i, i] // 4 - spread[j, j] // 4) / (2 * n * n)
    return v


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors ``fit`` (x), all of one length; None without any."""
    n, *sums = _added(fit, lambda x: np.concatenate([[len(x)], _integers(x, [0] * len(x.iloc[0])).sum(axis=0)])) or [0]
    if not sums:
        return None
    v = covariance(fit, n, sums)
    values, vectors = np.linalg.eigh(v)
    order = np.argsort(-values)[:components]
    # Rounding leaves a direction without any spread a tiny eigenvalue of either sign.
    e = np.where(values[order] > np.trace(v) * 1e-13, values[order], np.nan)
    return Whitening(n, sums, vectors[:, order] / np.sqrt(e), [None if np.isnan(k) else float(k / np.trace(v)) for k in e])


def identity_error(fit: DataFrame, whitening: Whitening) -> float | None:
    """How far the covariance of the whitened distinct vectors is from the identity: its largest entry less that."""
    used = [k for k, share in enumerate(whitening.explained) if share is not None]

    def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(used) + 1, len(used) + 1))
        for batch in filter(len, batches):
            w = np.column_stack([np.ones(len(batch)), whitening.apply(np.stack(batch["x"]))[:, used]])
            total += w.T @ w
        yield pd.DataFrame({"place": range(total.size), "value": total.ravel()})

    if not used:
        return None
    rows = fit.select("x").mapInPandas(multiplied, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    m = np.array([r["value"] for r in sorted(rows)]).reshape(len(used) + 1, -1) / whitening.n
    return float(np.abs(m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]) - np.eye(len(used))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable row of ``vectors`` (vec_id, embedding) and component: its whitened value.

    Entries count in whole steps of 1/256. The whitening is fitted on each
    distinct vector once, so copies have no weight. Columns: vec_id, component
    (from 1, by falling eigenvalue), n (distinct vectors), deviation (n * n
    times the squared distance from the mean), whitened, explained (the
    component's share of all variance) and identity_error.

    Rows whose vector is NULL or holds NULL, NaN or infinite entries (2**40 or
    more counts as infinite) are left out, and so are those whose length isn't
    the commonest (the longest of several). Rows with a repeated or NULL vec_id
    stay. A component without any variance has NULL for whitened and explained;
    a deviation beyond 64 bits is NULL.
    """
    folder = shared_folder(vectors.sparkSession, "whitening")
    steps = with_steps(vectors.select("vec_id", "embedding"))
    fit = stored(steps.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), folder, "distinct")
    lengths = fit.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).collect()
    length = max(lengths, key=lambda r: (r["rows"], r["length"]))["length"] if lengths else 0
    fit = fit.filter(F.size("x") == length)
    whitening = fit_whitening(fit, components) or Whitening(0, [], np.zeros((0, 0)), [])
    n, sums = whitening.n, whitening.sums

    @F.pandas_udf(StructType([StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]))
    def placed(x: pd.Series) -> pd.DataFrame:
        rows = np.stack(x)
        small = length * (n * int(np.abs(rows).max()) + max(map(abs, sums))) ** 2 < 2**63
        wide = np.int64 if small else object
        distances = np.square(rows.astype(wide) * n - np.array(sums, dtype=wide)).sum(axis=1).tolist()
        return pd.DataFrame({"deviation": pd.array([v if v < 2**63 else None for v in distances], dtype="Int64"), "whitened": list(whitening.apply(rows))})

    rows = steps.filter(F.size("x") == length).filter(F.lit(n > 0)).select("vec_id", placed("x").alias("placed"))
    shares = F.array(*[F.lit(share).cast("double") for share in whitening.explained]).cast("array<double>")
    return rows.select("vec_id", "placed.deviation", F.posexplode("placed.whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.when(F.get(shares, "place").isNotNull(), F.col("value")).alias("whitened"),
        F.get(shares, "place").alias("explained"),
        F.lit(identity_error(fit, whitening)).cast("double").alias("identity_error"),
    )
