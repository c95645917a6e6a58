"""Forecast and clustering jobs, and the model store.

Model jobs act several times on the fact (fit, then score), so the fact is
checkpointed once to the shared checkpoint folder first: later actions read
that small table instead of re-running the pipeline from raw lines.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators import backtest, ml, reports
from erario.plans.models import models_from_dir
from erario.plans.versions import StoredTable, lake_folder, lake_table, table_mark
from erario.plans.workspace import ensure_checkpoint_dir
from erario.sources.tables import RAW_BUDGET_TABLES, table_path

FORECAST_MODEL = "budget_forecast"
CLUSTER_MODEL = "inciso_clusters"


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The execution fact, computed once and checkpointed (lineage cut) for repeated use."""
    ensure_checkpoint_dir(spark)
    return models_from_dir(spark, root).fct_budget_execution.checkpoint(eager=True)


class ModelStore:
    """Fitted models under their names, for the runs that come later.

    Each model has a folder of its own; a stored table lists, for each name,
    the latest one and a mark of the tables it was trained on.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.names = StoredTable(spark, posixpath.join(path, "names"))

    def save(self, model: PipelineModel, name: str, kind: str, trained_on: str = "") -> None:
        """Store ``model`` under ``name`` in place of an older one."""
        folder = posixpath.join(self.path, "models", f"{name}-{uuid.uuid4().hex}")
        model.write().save(folder)
        row = (name, kind, len(model.stages[0].getInputCols()), folder, trained_on)
        self.names.put(self.spark.createDataFrame([row], "name string, kind string, n_features bigint, folder string, trained_on string"), "name")

    def load(self, name: str, trained_on: str | None = None) -> PipelineModel | None:
        """The model of a name; None if there is none, or none that was trained on the tables of that mark."""
        names = self.names.read()
        row = names.filter(F.col("name") == name).first() if names is not None else None
        if row is None or trained_on not in (None, row["trained_on"]):
            return None
        return PipelineModel.load(row["folder"])


def model_store_of(spark: SparkSession, root: str) -> tuple[ModelStore, str]:
    """Where the models of the raw tables in ``root`` are kept, and the mark of those tables."""
    mark = "-".join(table_mark(spark, table_path(root, name)) for name in RAW_BUDGET_TABLES)
    return ModelStore(spark, posixpath.join(lake_folder(spark, root), "model_store")), mark


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Forecast training rows taken from the fact."""
    return ml.forecast_features(models_from_dir(spark, root).fct_budget_execution)


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the global linear forecast."""
    fact = stored_fact(spark, root)
    return ml.forecast_coefficients(ml.fit_forecast(ml.forecast_features(fact)))


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """Next-year predictions for every latest-year fact row."""
    fact = stored_fact(spark, root)
    model = ml.fit_forecast(ml.forecast_features(fact))
    return ml.score_next_year(model, fact)


def train_forecast(spark: SparkSession, root: str, fact: DataFrame) -> PipelineModel:
    """Fit the forecast on the fact of the raw tables in ``root`` and store it with its coefficients."""
    model = ml.fit_forecast(ml.forecast_features(fact))
    store, mark = model_store_of(spark, root)
    store.save(model, FORECAST_MODEL, "linear_regression", mark)
    lake_table(spark, root, "budget_forecast_coefficients").replace(ml.forecast_coefficients(model))
    return model


def forecast_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Train, store as ``budget_forecast`` and report fit metrics on the training rows."""
    fact = stored_fact(spark, root)
    return ml.forecast_metrics(train_forecast(spark, root, fact), ml.forecast_features(fact))


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen largest next-year predictions, with every name of each agency and the latest actual.

    Predictions come from the model that the last training run stored. Where
    there is none, or the raw tables have changed since, one is trained.
    """
    fact = stored_fact(spark, root)
    store, mark = model_store_of(spark, root)
    model = store.load(FORECAST_MODEL, mark) or train_forecast(spark, root, fact)
    return ml.top_predictions(ml.score_next_year(model, fact), ml.agency_name_pairs(fact))


def execution_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the forecast for each year, trained on earlier years alone."""
    return backtest.execution_forecast_backtest(stored_fact(spark, root))


def _clustered(spark: SparkSession, fact: DataFrame, root: str | None = None):
    """Fit the clusters and assign the agencies; with ``root``, also store the model for later runs."""
    points = reports.agency_features(fact).checkpoint(eager=True)
    model = ml.fit_clusters(points)
    if root is not None:
        store, mark = model_store_of(spark, root)
        store.save(model, CLUSTER_MODEL, "kmeans", mark)
    return model, ml.assign_clusters(model, points)


def cluster_fit(spark: SparkSession, root: str) -> DataFrame:
    """Centroids of the five-means agency clustering, in original units."""
    fact = stored_fact(spark, root)
    _, assigned = _clustered(spark, fact)
    return ml.cluster_centroids(assigned).select(
        "centroid_id", "n_members", *[F.col(c) for c in ml.CLUSTER_FEATURES]
    )


def clustering_rows(fact: DataFrame, assigned: DataFrame) -> DataFrame:
    """One row per agency and each of its fact names, with its cluster and features."""
    return assigned.join(ml.agency_name_pairs(fact), "inciso", "left").select(
        "centroid_id", "inciso", "denominacion_inciso", "avg_budget", "avg_execution", "avg_exec_rate", "avg_yoy_change"
    )


def agency_clustering_run(spark: SparkSession, root: str) -> DataFrame:
    """Cluster agencies, store the model as ``inciso_clusters``, write profiles, list each agency's cluster."""
    fact = stored_fact(spark, root)
    _, assigned = _clustered(spark, fact, root)
    rows = clustering_rows(fact, assigned).checkpoint(eager=True)
    lake_table(spark, root, "cluster_profiles").replace(ml.cluster_profiles(rows))
    return rows


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: size, means and its five largest agencies."""
    fact = stored_fact(spark, root)
    _, assigned = _clustered(spark, fact)
    return ml.cluster_profiles(clustering_rows(fact, assigned))


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save both models under their names, replacing older ones, and list them."""
    fact = stored_fact(spark, root)
    train_forecast(spark, root, fact)
    _clustered(spark, fact, root)
    return model_store_of(spark, root)[0].names.read().select("name", "kind", "n_features")
