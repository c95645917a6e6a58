"""Forecast fit against least squares, clustering fixed point, and the model store round trip."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.operators import backtest, ml, reports
from erario.plans import analysis
from erario.plans.models import models_from_dir


def test_forecast_weights_match_least_squares(spark, sf_small):
    fact = models_from_dir(spark, sf_small).fct_budget_execution
    feats = ml.forecast_features(fact)
    model = ml.fit_forecast(feats)
    got = {r["term"]: r["weight"] for r in ml.forecast_coefficients(model).collect()}
    rows = np.array(feats.select(*ml.FORECAST_FEATURES, ml.FORECAST_LABEL).collect(), dtype=float)
    design = np.column_stack([np.ones(len(rows)), rows[:, :4]])
    w, *_ = np.linalg.lstsq(design, rows[:, 4], rcond=None)
    for term, expected in zip(ml.forecast_terms(model), w):
        assert abs(got[term] - expected) <= 1e-6 * max(1.0, abs(expected)), term


def test_forecast_metrics_match_numpy(spark, sf_small):
    fact = models_from_dir(spark, sf_small).fct_budget_execution
    feats = ml.forecast_features(fact)
    model = ml.fit_forecast(feats)
    m = ml.forecast_metrics(model, feats).first()
    scored = np.array(ml.predict(model, feats).select(ml.FORECAST_LABEL, "prediction").collect(), dtype=float)
    y, p = scored[:, 0], scored[:, 1]
    e = y - p
    assert np.isclose(m["mean_absolute_error"], np.mean(np.abs(e)))
    assert np.isclose(m["mean_squared_error"], np.mean(e * e))
    assert np.isclose(m["median_absolute_error"], np.median(np.abs(e)))
    assert np.isclose(m["r2_score"], 1 - np.sum(e * e) / np.sum((y - y.mean()) ** 2))
    assert np.isclose(m["explained_variance"], 1 - np.var(e) / np.var(y))
    if np.all(p > -1):
        assert np.isclose(m["mean_squared_log_error"], np.mean((np.log1p(p) - np.log1p(y)) ** 2))
    else:
        assert m["mean_squared_log_error"] is None


def test_clusters_are_a_fixed_point(spark, sf_small):
    fact = models_from_dir(spark, sf_small).fct_budget_execution
    points = reports.agency_features(fact)
    model = ml.fit_clusters(points)
    assigned = ml.assign_clusters(model, points).collect()
    cols = ml.CLUSTER_FEATURES
    x = np.array([[r[c] for c in cols] for r in assigned], dtype=float)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    ids = np.array([r["centroid_id"] for r in assigned])
    assert set(ids) == set(range(1, len(set(ids)) + 1)) and len(set(ids)) <= ml.CLUSTERS
    centers = {k: z[ids == k].mean(axis=0) for k in set(ids)}
    for i, row in enumerate(z):
        d = {k: np.sum((row - c) ** 2) for k, c in centers.items()}
        assert d[ids[i]] <= min(d.values()) + 1e-9
    budget = {k: x[ids == k, cols.index("avg_budget")].mean() for k in set(ids)}
    assert [k for k, _ in sorted(budget.items(), key=lambda kv: -kv[1])] == sorted(budget)


def test_model_store_round_trip(spark, sf_small):
    fact = models_from_dir(spark, sf_small).fct_budget_execution
    feats = ml.forecast_features(fact)
    model = ml.fit_forecast(feats)
    path = tempfile.mkdtemp(prefix="erario-models-")
    store = analysis.ModelStore(spark, path)
    assert store.load(analysis.FORECAST_MODEL) is None
    store.save(model, analysis.FORECAST_MODEL, "linear_regression", "first")
    store.save(ml.fit_forecast(feats.limit(50)), analysis.FORECAST_MODEL + "_other", "linear_regression")
    loaded = analysis.ModelStore(spark, path).load(analysis.FORECAST_MODEL, "first")
    a = ml.predict(model, feats).select("prediction").collect()
    b = ml.predict(loaded, feats).select("prediction").collect()
    assert a == b
    # Saving under an existing name replaces the model.
    store.save(ml.fit_forecast(feats.limit(50)), analysis.FORECAST_MODEL, "linear_regression", "second")
    again = store.load(analysis.FORECAST_MODEL)
    assert ml.predict(again, feats).select("prediction").collect() != a
    assert store.load(analysis.FORECAST_MODEL, "first") is None and store.names.read().count() == 2


def test_cluster_profiles_labels(spark):
    rows = [(1, i, f"Agency {i}" if i % 3 else None, float(100 - i), 1.0, 2.0, 3.0) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "centroid_id bigint, inciso bigint, denominacion_inciso string, avg_budget double, "
                                     "avg_execution double, avg_exec_rate double, avg_yoy_change double")
    r = ml.cluster_profiles(df).first()
    assert r["n_rows"] == 7 and r["n_more"] == 2
    assert r["labels"] == ["1-Agency 1", "2-Agency 2", "3-None", "4-Agency 4", "5-Agency 5"]
    assert r["mean_budget"] == sum(100 - i for i in range(1, 8)) / 7


def test_backtest_equals_least_squares_for_each_year(spark, sf_small):
    made_up = [
        # (year, agency, name, category, credit, change, rate): the rate is constant, and NULL parts of a key match each other.
        (2010, 1, "a", "x", 10.0, 1.0, 5.0), (2010, 2, None, "x", 20.0, None, 5.0), (2010, 3, "c", None, 31.0, 7.0, 5.0), (2010, 4, "d", "x", 47.0, 2.0, 5.0),
        (2011, 1, "a", "x", 12.0, 2.0, 5.0), (2011, 2, None, "x", None, 3.0, 5.0), (2011, 3, "c", None, 29.0, 1.0, 5.0), (2011, 9, "new", "x", -4.0, 1.0, 5.0),
        (2012, 1, "a", "x", 15.0, 0.0, 5.0), (2012, 3, "other", None, 1.0, 0.0, 5.0), (2012, 9, "new", "x", 8.0, 0.0, 5.0), (2014, 1, "a", "x", 1.0, 0.0, 5.0), (2015, 7, "z", "x", 1.0, 0.0, 5.0),
    ]
    schema = "fiscal_year bigint, inciso bigint, denominacion_inciso string, categoria string, total_credito_vigente double, avg_credito_yoy_pct_change double, avg_execution_rate_pct double"
    real = [tuple(r) for r in models_from_dir(spark, sf_small).fct_budget_execution.select([c.split()[0] for c in schema.split(", ")]).collect()]
    for rows in (made_up, real):
        got = {r["fiscal_year"]: r for r in backtest.execution_forecast_backtest(spark.createDataFrame(rows, schema)).collect()}
        years = {r[0] for r in rows}
        assert set(got) == {y for y in years if y - 1 in years}
        for year, result in got.items():
            train = np.array([(r[0], r[1], r[5] or 0, r[6] or 0, r[4]) for r in rows if r[0] < year and r[4] and r[4] > 0], dtype=float)
            actual = {r[1:4]: r[4] for r in rows if r[0] == year and r[4] is not None}
            pairs = [(actual[r[1:4]], (year, r[1], r[5] or 0, r[6] or 0)) for r in rows if r[0] == year - 1 and r[4] is not None and r[1:4] in actual]
            assert (result["n_training"], result["n_scored"]) == (len(train), len(pairs))
            used = [i for i in range(4) if np.ptp(train[:, i]) > 0]
            centre = train[:, used].mean(axis=0)
            x = np.column_stack([np.ones(len(train)), train[:, used] - centre])
            if not pairs or np.linalg.matrix_rank(x) < x.shape[1]:
                assert result["mean_absolute_error"] is result["r2_score"] is result["median_absolute_error"] is None
                continue
            w = np.linalg.lstsq(x, train[:, 4], rcond=None)[0]
            y, features = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs], dtype=float)
            e = y - np.column_stack([np.ones(len(y)), features[:, used] - centre]) @ w
            assert result["mean_absolute_error"] == pytest.approx(np.abs(e).mean(), rel=1e-6)
            assert result["mean_squared_error"] == pytest.approx((e**2).mean(), rel=1e-6)
            assert result["median_absolute_error"] == pytest.approx(np.median(np.abs(e)), rel=1e-6)
            assert result["r2_score"] == (pytest.approx(1 - (e**2).mean() / y.var(), rel=1e-6) if np.ptp(y) else None)


def test_metrics_of_equal_labels(spark):
    features = spark.createDataFrame([(2010 + i, i * i, float(i % 3), float(i % 2), 5.0) for i in range(8)], "fiscal_year bigint, inciso bigint, yoy_change double, exec_rate double, total_credito_vigente double")
    metrics = ml.forecast_metrics(ml.fit_forecast(features), features).first()
    assert metrics["r2_score"] is None and metrics["mean_absolute_error"] == pytest.approx(0, abs=1e-9)


def test_report_uses_the_stored_model(spark, sf_small):
    analysis.forecast_training_run(spark, sf_small).collect()
    store, _ = analysis.model_store_of(spark, sf_small)
    before = store.names.version().number
    report = analysis.forecast_report(spark, sf_small).collect()
    assert store.names.version().number == before and report
    fact = models_from_dir(spark, sf_small).fct_budget_execution
    scored = ml.score_next_year(ml.fit_forecast(ml.forecast_features(fact)), fact).collect()
    assert report[0]["predicted_total_credito_vigente"] == pytest.approx(max(r["predicted_total_credito_vigente"] for r in scored))
