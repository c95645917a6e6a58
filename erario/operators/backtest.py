"""The linear forecast judged year by year, each time trained on earlier years alone.

Least squares needs only counts, means and covariances of its columns. Those
are taken for each year in one pass and merged over the years, which gives the
model of every year without reading the rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.marts import FACT_KEYS
from erario.operators.ml import FORECAST_FEATURES, FORECAST_LABEL, forecast_features
from erario.operators.quantiles import values_at_ranks

COLUMNS = [*FORECAST_FEATURES, FORECAST_LABEL]
#: Features whose correlation matrix has a smaller eigenvalue depend on each other: their weights are not unique.
LEAST_EIGENVALUE = 1e-10


@dataclass(frozen=True)
class Moments:
    """What least squares needs to know of some rows: count, means, products of deviations, smallest and largest values."""

    n: int
    means: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.means - self.means
        products = self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, self.means + apart * (other.n / n), products, np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def weights(self) -> np.ndarray | None:
        """Intercept and weights, 0 for a constant feature; None where several sets of weights fit equally."""
        used = np.flatnonzero(self.low[:-1] != self.high[:-1])
        weights = np.zeros(len(COLUMNS))
        if len(used):
            scale = np.sqrt(np.diag(self.products)[used])
            correlation = self.products[np.ix_(used, used)] / np.outer(scale, scale)
            if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
                return None
            weights[used + 1] = np.linalg.solve(correlation, self.products[used, -1] / scale) / scale
        weights[0] = self.means[-1] - weights[1:] @ self.means[:-1]
        return weights


def yearly_moments(features: DataFrame) -> dict[int, Moments]:
    """The moments of each year's training rows: one pass, and one small row for each year."""
    column = lambda c: F.col(c).cast("double")
    pairs = [(i, j) for i in range(len(COLUMNS)) for j in range(i, len(COLUMNS))]
    rows = features.groupBy(F.col("fiscal_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(column(c)) for c in COLUMNS]).alias("means"),
        F.array(*[F.covar_pop(column(COLUMNS[i]), column(COLUMNS[j])) for i, j in pairs]).alias("covariances"),
        F.array(*[F.min(column(c)) for c in COLUMNS]).alias("low"),
        F.array(*[F.max(column(c)) for c in COLUMNS]).alias("high"),
    )
    found = {}
    for row in rows.collect():
        products = np.zeros((len(COLUMNS), len(COLUMNS)))
        for (i, j), covariance in zip(pairs, row["covariances"]):
            products[i, j] = products[j, i] = covariance * row["n"]
        found[row["year"]] = Moments(row["n"], *(np.array(v) for v in (row["means"], products, row["low"], row["high"])))
    return found


def execution_forecast_backtest(fact: DataFrame) -> DataFrame:
    """Per year of the fact that follows another: the forecast's errors if it knows only earlier years.

    ``fact`` is read several times, so it should be stored. Each fact row of
    the year before gives a prediction, which counts if the year has a row of
    the same agency, name and category with a credit total. Errors are NULL
    without such pairs and where the weights are not unique.
    """
    spark = fact.sparkSession
    years = {row[0] for row in fact.select("fiscal_year").filter("fiscal_year is not null").distinct().collect()}
    moments, models = yearly_moments(forecast_features(fact).filter("fiscal_year is not null")), []
    for year in sorted(y for y in years if y - 1 in years):
        known = None
        for earlier in sorted(y for y in moments if y < year):
            known = known.merged(moments[earlier]) if known else moments[earlier]
        weights = known.weights() if known else None
        models.append((year, known.n if known else 0, None if weights is None else weights.tolist()))
    models = spark.createDataFrame(models, "fiscal_year bigint, n_training bigint, weights array<double>")

    keys = F.struct(*FACT_KEYS[1:])
    features = ["_year", "inciso", F.coalesce("avg_credito_yoy_pct_change", F.lit(0.0)), F.coalesce("avg_execution_rate_pct", F.lit(0.0))]
    before = fact.filter(F.col(FORECAST_LABEL).isNotNull()).withColumn("_year", F.col("fiscal_year") + 1).select("_year", keys.alias("_key"), F.array(F.lit(1.0), *[(F.col(c) if isinstance(c, str) else c).cast("double") for c in features]).alias("x"))
    actual = fact.filter(F.col(FORECAST_LABEL).isNotNull()).select("fiscal_year", keys.alias("key"), F.col(FORECAST_LABEL).alias("y"))
    # The keys are structs, which are never NULL, so parts that are NULL match each other.
    pairs = actual.join(before, (F.col("fiscal_year") == F.col("_year")) & (F.col("key") == F.col("_key"))).join(F.broadcast(models), "fiscal_year")
    predicted = F.aggregate(F.zip_with("x", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, v: total + v)
    scored = pairs.select("fiscal_year", "y", (F.col("y") - predicted).alias("e"))
    error = F.col("e")
    sums = scored.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error * error).alias("mean_squared_error"),
        F.when(F.min("y") < F.max("y"), F.try_divide(F.avg(error * error), F.var_pop("y"))).alias("unexplained"),
    )
    middle = values_at_ranks(
        scored.select("fiscal_year", F.abs(error).alias("ae")), ["fiscal_year"], "ae", {"lo": lambda n: F.floor((n + 1) / 2), "hi": lambda n: F.floor(n / 2) + 1}
    ).select("fiscal_year", ((F.col("lo") + F.col("hi")) / 2).alias("median_absolute_error"))
    return models.join(sums, "fiscal_year", "left").join(middle, "fiscal_year", "left").select(
        "fiscal_year", "n_training", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "mean_absolute_error", "mean_squared_error", "median_absolute_error", (1 - F.col("unexplained")).alias("r2_score"),
    )
