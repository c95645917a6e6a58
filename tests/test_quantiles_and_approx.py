"""Exact order statistics against brute force; approximate reports within their promised error."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from erario.operators import audits, profiling
from erario.operators.quantiles import discrete_quantile_rank, values_at_ranks
from erario.plans import profile, star
from erario.sources.tables import CREDIT_TABLES, read_table
from tests.helpers import duck_rows


def test_values_at_ranks_exact_with_refinement(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 3000))) for _ in range(12000)] + [("b", rnd.gauss(0, 1)) for _ in range(4001)]
    rows += [("c", 7.0)] * 300 + [("b", None)] * 5
    df = spark.createDataFrame(rows, "g string, v double")
    fr = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    ranks = {k: discrete_quantile_rank(f) for k, f in fr.items()}
    for limit in (10**9, 40):
        got = {r["g"]: r for r in values_at_ranks(df, ["g"], "v", ranks, buckets=8, final_limit=limit).collect()}
        for g in "abc":
            vals = sorted(v for gg, v in rows if gg == g and v is not None)
            n = len(vals)
            assert got[g]["n"] == n
            for k, f in fr.items():
                assert got[g][k] == vals[max(math.ceil(n * f), 1) - 1]


def _rank_window(values, v):
    """1-based ranks a value occupies in the sorted list (first and last position)."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


def test_profile_numeric_approx_within_rank_error(spark, sf_small):
    got = profile.profile_numeric_approx(spark, sf_small).collect()
    tables = {n: read_table(spark, sf_small, n) for n in CREDIT_TABLES}
    for r in got:
        vals = sorted(x[0] for x in tables[r["dataset"]].select(r["column"]).collect() if x[0] is not None)
        n = len(vals)
        assert r["n"] == n
        for k, f in profiling.QUARTILES.items():
            exact_rank = max(math.ceil(n * f), 1)
            lo, hi = _rank_window(vals, r[k])
            assert lo <= hi, "returned value must occur in the column"
            assert min(abs(exact_rank - lo), abs(exact_rank - hi), 0 if lo <= exact_rank <= hi else n) <= 0.01 * n


def test_distinct_lines_within_five_percent(spark, sf_mid):
    got = {r["fiscal_year"]: r for r in star.distinct_lines_approx(spark, sf_mid).collect()}
    _, exact = duck_rows(sf_mid, audits.DISTINCT_LINES_EXACT_SQL)
    assert len(got) == len(exact)
    for year, n_lines, n_rows in exact:
        assert got[year]["n_rows"] == n_rows
        assert abs(got[year]["n_lines"] - n_lines) <= 0.05 * n_lines


def test_execution_rate_quantiles_within_rank_error(spark, sf_small):
    from erario.plans.models import models_from_dir

    got = {r["fiscal_year"]: r for r in star.execution_rate_quantiles(spark, sf_small).collect()}
    u = models_from_dir(spark, sf_small).int_budget_unified
    from erario.functions import execution_rate

    lines = u.filter(F.col("data_source").startswith("credits") & (F.col("credito_vigente") > 0)).select(
        "fiscal_year", execution_rate(F.col("ejecucion"), F.col("credito_vigente")).alias("r")
    ).collect()
    by_year = {}
    for y, r in lines:
        by_year.setdefault(y, []).append(r)
    assert set(by_year) == set(got)
    for y, vals in by_year.items():
        vals.sort()
        n = len(vals)
        assert got[y]["n"] == n
        assert got[y]["share_over_100"] == sum(1 for v in vals if v > 100) / n
        for k, f in zip(["p10", "p50", "p90", "p99"], audits.QUANTILES):
            exact_rank = max(math.ceil(n * f), 1)
            lo, hi = _rank_window(vals, got[y][k])
            assert lo <= hi
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
