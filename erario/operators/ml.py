"""Budget forecast (linear regression) and agency clustering (k-means) on MLlib.

Fitting is distributed by MLlib; only coefficients and centroids reach the
driver. Scoring, metrics and cluster profiles stay DataFrame jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import truncate_label
from erario.operators.quantiles import values_at_ranks

FORECAST_FEATURES = ["fiscal_year", "inciso", "yoy_change", "exec_rate"]
FORECAST_LABEL = "total_credito_vigente"
CLUSTER_FEATURES = ["inciso", "avg_budget", "avg_execution", "avg_exec_rate", "avg_yoy_change", "years_active"]
CLUSTERS = 5
SEED = 42
PROFILE_LABELS = 5
LABEL_WIDTH = 30


def forecast_features(fact: DataFrame) -> DataFrame:
    """Fact rows with positive credit: year, agency code, change and rate features, and the label."""
    return fact.filter(F.col("total_credito_vigente") > 0).select(
        "fiscal_year",
        "inciso",
        F.coalesce(F.col("avg_credito_yoy_pct_change"), F.lit(0.0)).alias("yoy_change"),
        F.coalesce(F.col("avg_execution_rate_pct"), F.lit(0.0)).alias("exec_rate"),
        "total_credito_vigente",
    )


def fit_forecast(features: DataFrame, feature_cols: list[str] | None = None) -> PipelineModel:
    """Ordinary least squares with intercept, no regularisation, all rows weighted equally."""
    cols = FORECAST_FEATURES if feature_cols is None else feature_cols
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LinearRegression(
        featuresCol="features",
        labelCol=FORECAST_LABEL,
        predictionCol="prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
    )
    return Pipeline(stages=[assembler, lr]).fit(features.select(*cols, FORECAST_LABEL))


def forecast_terms(model: PipelineModel) -> list[str]:
    return ["intercept"] + list(model.stages[0].getInputCols())


def forecast_coefficients(model: PipelineModel) -> DataFrame:
    """One row per term: the intercept and each feature's weight."""
    lr = model.stages[-1]
    weights = [float(lr.intercept)] + [float(w) for w in lr.coefficients]
    session = SparkSession.getActiveSession()
    return session.createDataFrame(list(zip(forecast_terms(model), weights)), "term string, weight double")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``prediction`` column (the assembler accepts any numeric feature type)."""
    return model.transform(rows).drop("features")


def latest_year_rows(fact: DataFrame) -> DataFrame:
    """Fact rows of the table-wide latest year that have a credit total."""
    latest = fact.agg(F.max("fiscal_year").alias("_latest"))
    return fact.join(F.broadcast(latest), F.col("fiscal_year") == F.col("_latest")).drop("_latest").filter(
        F.col("total_credito_vigente").isNotNull()
    )


def score_next_year(model: PipelineModel, fact: DataFrame) -> DataFrame:
    """Predictions at year + 1 for every latest-year fact row (zero and negative credit included)."""
    rows = latest_year_rows(fact).select(
        "inciso",
        "denominacion_inciso",
        "categoria",
        (F.col("fiscal_year") + 1).alias("fiscal_year"),
        F.coalesce(F.col("avg_credito_yoy_pct_change"), F.lit(0.0)).alias("yoy_change"),
        F.coalesce(F.col("avg_execution_rate_pct"), F.lit(0.0)).alias("exec_rate"),
        F.col("total_credito_vigente").alias("actual"),
    )
    scored = predict(model, rows)
    return scored.select(
        "inciso", "denominacion_inciso", "categoria", "fiscal_year",
        F.col("prediction").alias("predicted_total_credito_vigente"), "actual",
    )


def forecast_metrics(model: PipelineModel, features: DataFrame) -> DataFrame:
    """One row of fit metrics over ``features``: MAE, MSE, MSLE, median absolute error, R2, explained variance."""
    scored = predict(model, features).select(
        F.col(FORECAST_LABEL).alias("y"), F.col("prediction").alias("p")
    ).withColumn("e", F.col("y") - F.col("p"))
    y, p, e = F.col("y"), F.col("p"), F.col("e")
    sums = scored.groupBy(F.lit(0).alias("_g")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mean_absolute_error"),
        F.avg(e * e).alias("mean_squared_error"),
        F.when(F.count_if(p <= -1) == 0, F.avg(F.pow(F.log1p(p) - F.log1p(y), 2))).alias("mean_squared_log_error"),
        F.sum(e * e).alias("sse"),
        F.var_pop(y).alias("var_y"),
        F.var_pop(e).alias("var_e"),
    )
    median = values_at_ranks(
        scored.select(F.lit(0).alias("_g"), F.abs(e).alias("ae")),
        ["_g"],
        "ae",
        {"lo": lambda n: F.floor((n + 1) / 2), "hi": lambda n: F.floor(n / 2) + 1},
    ).select("_g", ((F.col("lo") + F.col("hi")) / 2).alias("median_absolute_error"))
    return sums.join(median, "_g", "left").select(
        "mean_absolute_error",
        "mean_squared_error",
        "mean_squared_log_error",
        "median_absolute_error",
        # Equal labels leave nothing to explain: both are NULL then.
        (F.lit(1.0) - F.try_divide("sse", F.col("var_y") * F.col("n"))).alias("r2_score"),
        (F.lit(1.0) - F.try_divide("var_e", "var_y")).alias("explained_variance"),
    )


def fit_clusters(points: DataFrame, k: int = CLUSTERS, seed: int = SEED, feature_cols: list[str] | None = None) -> PipelineModel:
    """K-means on standardised features (mean 0, unit sample deviation), iterated to a fixed point."""
    cols = CLUSTER_FEATURES if feature_cols is None else feature_cols
    stages = [
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="_cluster", k=k, seed=seed, maxIter=500, tol=0.0),
    ]
    return Pipeline(stages=stages).fit(points.select(*cols))


def assign_clusters(model: PipelineModel, points: DataFrame) -> DataFrame:
    """Each point with ``centroid_id`` 1..k, numbered by descending mean ``avg_budget`` of members."""
    raw = model.transform(points).drop("_raw", "_scaled")
    order = raw.groupBy("_cluster").agg(F.avg("avg_budget").alias("_mb"))
    numbered = order.select(
        "_cluster", F.row_number().over(Window.orderBy(F.col("_mb").desc_nulls_last(), "_cluster")).cast("bigint").alias("centroid_id")
    )
    return raw.join(F.broadcast(numbered), "_cluster").drop("_cluster")


def cluster_centroids(assigned: DataFrame, feature_cols: list[str] | None = None) -> DataFrame:
    """Per centroid: member count and the members' feature means in original units."""
    cols = CLUSTER_FEATURES if feature_cols is None else feature_cols
    return assigned.groupBy("centroid_id").agg(
        F.count(F.lit(1)).alias("n_members"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]
    )


def agency_name_pairs(fact: DataFrame) -> DataFrame:
    """Distinct (agency, name) pairs of the fact, NULL names included."""
    return fact.select("inciso", "denominacion_inciso").distinct()


def cluster_profiles(clustered: DataFrame, n: int = PROFILE_LABELS) -> DataFrame:
    """Per cluster: size, mean budget, rate and change, its ``n`` largest agencies as labels, and the rest."""
    stats = clustered.groupBy("centroid_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("avg_budget").alias("mean_budget"),
        F.avg("avg_exec_rate").alias("mean_exec_rate"),
        F.avg("avg_yoy_change").alias("mean_yoy_change"),
    )
    w = Window.partitionBy("centroid_id").orderBy(
        F.col("avg_budget").desc_nulls_last(), F.col("inciso").asc_nulls_first(), F.col("denominacion_inciso").asc_nulls_first()
    )
    top = clustered.select(
        "centroid_id",
        F.row_number().over(w).alias("_pos"),
        truncate_label(F.col("inciso"), F.col("denominacion_inciso"), LABEL_WIDTH, "-").alias("_label"),
    ).filter(F.col("_pos") <= n)
    labels = top.groupBy("centroid_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_label"))), lambda s: s["_label"]).alias("labels")
    )
    return stats.join(labels, "centroid_id", "left").select(
        "centroid_id", "n_rows", "mean_budget", "mean_exec_rate", "mean_yoy_change", "labels",
        F.greatest(F.col("n_rows") - n, F.lit(0)).cast("bigint").alias("n_more"),
    )


def top_predictions(scored: DataFrame, pairs: DataFrame, n: int = 15) -> DataFrame:
    """Predictions joined to every name of their agency, the ``n`` largest kept."""
    named = scored.select("inciso", "predicted_total_credito_vigente", "actual").join(pairs, "inciso", "left")
    order = [
        F.col("predicted_total_credito_vigente").desc_nulls_last(),
        F.col("inciso").asc_nulls_first(),
        F.col("denominacion_inciso").asc_nulls_first(),
        F.col("actual").asc_nulls_first(),
    ]
    return named.orderBy(*order).limit(n).select("inciso", "denominacion_inciso", "predicted_total_credito_vigente", "actual")


def _features_sql() -> str:
    from erario.operators.marts import FCT_BUDGET_EXECUTION_SQL

    return (
        "SELECT fiscal_year, inciso, coalesce(avg_credito_yoy_pct_change, 0.0) AS yoy_change, "
        "coalesce(avg_execution_rate_pct, 0.0) AS exec_rate, total_credito_vigente "
        f"FROM ({FCT_BUDGET_EXECUTION_SQL}) WHERE total_credito_vigente > 0"
    )


# Reference SQL (DuckDB) of the training rows.
FORECAST_FEATURES_SQL = _features_sql()
