"""Whitening against exact fractions and a plain eigendecomposition."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, x string"  # the last two clash with names the operator uses


def rows_of(vectors) -> list[tuple]:
    return [(i, None if v is None else [None if c is None else float(c) for c in v], None, "x") for i, v in vectors]


def exact_covariance(distinct: list[tuple]) -> np.ndarray:
    n, d = len(distinct), len(distinct[0])
    mean = [Fraction(sum(x[i] for x in distinct), n) for i in range(d)]
    return np.array([[float(sum((x[i] - mean[i]) * (x[j] - mean[j]) for x in distinct) / n) for j in range(d)] for i in range(d)])


@pytest.mark.parametrize("shift", [0.0, 1e6])  # far from the centre, squares of plain values would lose their digits
def test_whitened_rows_equal_brute_force(spark, shift):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 5)) @ np.diag([3, 2, 1, 0.5, 0.2]) + shift
    vectors = [(i, v.astype(np.float32)) for i, v in enumerate(base)]
    vectors += [(100, base[3]), (3, base[4]), (None, base[5])]  # copies, a repeated and a missing id
    odd = [(200, None), (201, [1, None, 1, 1, 1]), (202, [math.nan, 0, 0, 0, 0]), (203, [math.inf, 0, 0, 0, 0]), (204, [1, 2]), (205, [])]
    got = whitening.whiten(spark.createDataFrame(rows_of(vectors + odd), SCHEMA).repartition(3)).collect()
    steps = {(i, k): tuple(math.floor(256 * float(np.float32(c))) for c in v) for k, (i, v) in enumerate(vectors)}
    distinct = sorted(set(steps.values()))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    v = exact_covariance(distinct)
    values, directions = np.linalg.eigh(v)
    assert len(got) == 4 * len(vectors) and {r["n"] for r in got} == {n}
    assert max(r["identity_error"] for r in got) < 1e-6
    for component in range(1, 5):
        e, direction = values[-component], directions[:, -component]
        expected = sorted((i is None, i or 0, sum((n * c - s) ** 2 for c, s in zip(x, sums)), float((np.array(x) - np.array(sums) / n) @ direction / math.sqrt(e))) for (i, _), x in steps.items())
        own = sorted((r["vec_id"] is None, r["vec_id"] or 0, r["deviation"], r["whitened"]) for r in got if r["component"] == component)
        assert [r[:3] for r in own] == [r[:3] for r in expected]
        a, b = np.array([r[3] for r in own]), np.array([r[3] for r in expected])
        assert min(abs(a - b).max(), abs(a + b).max()) < 1e-6
        assert all(math.isclose(r["explained"], e / np.trace(v), rel_tol=1e-9) for r in got if r["component"] == component)


def test_covariance_is_exact_for_large_values(spark):
    distinct = [(2**47 + 3, 1), (2**47 - 5, -4), (-(2**46), 7)]
    fit = spark.createDataFrame([(list(x),) for x in distinct], "x array<long>")
    assert np.array_equal(whitening.covariance(fit, 3, [sum(c) for c in zip(*distinct)]), exact_covariance(distinct))


def test_vectors_without_spread(spark):
    table = lambda vectors: spark.createDataFrame(rows_of(vectors), SCHEMA)
    assert whitening.whiten(table([])).count() == 0 and whitening.whiten(table([(1, None), (2, [])])).count() == 0
    alike = whitening.whiten(table([(1, [1, 2]), (2, [1, 2])])).collect()
    assert [(r["vec_id"], r["deviation"], r["whitened"], r["explained"]) for r in alike] == [(i, 0, None, None) for i in (1, 1, 2, 2)]
    line = whitening.whiten(table([(i, [i, 2 * i]) for i in range(5)])).filter(F.col("component") == 1).collect()
    assert all(math.isclose(abs(r["whitened"]), abs(r["vec_id"] - 2) / math.sqrt(2), abs_tol=1e-9) for r in line)
