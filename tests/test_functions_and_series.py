"""Column helpers and the split-window lag, on small hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import normalize
from erario.functions import clean_text, parse_decimal_comma, pct_of, surrogate_key
from erario.operators import extraction, marts
from erario.operators.series import lag_in_series


def test_parse_decimal_comma(spark):
    rows = ["208384,25", "1,234", "12,5", "1.234.567,50", "", "n/a", "-", " 1200,50", "-7", "12d", "NaN", None]
    got = spark.createDataFrame([(r,) for r in rows], "v string").select(parse_decimal_comma(F.col("v"))).collect()
    assert [r[0] for r in got] == [208384.25, 1.234, 12.5, None, None, None, None, None, -7.0, None, None, None]


def test_clean_text_trims_unicode_space_only_at_edges(spark):
    rows = ["  Salud　", "\tA  B\n", "​x", None, "   "]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "v string").select(clean_text("v")).collect()]
    assert got == ["Salud", "A  B", "​x", None, ""]


def test_rounding_is_half_away_from_zero_and_never_negative_zero(spark):
    df = spark.createDataFrame([(1.0, 8.0), (-1.0, 8.0), (-0.00001, 1.0), (1.0, 3.0)], "a double, b double")
    got = [r[0] for r in df.select(pct_of(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, -12.5, 0.0, 33.33]
    assert str(got[2]) == "0.0"


def test_surrogate_key_writes_null_as_placeholder(spark):
    df = spark.createDataFrame([(1, None), (1, "")], "a bigint, b string")
    k = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert len(set(k)) == 2 and all(len(x) == 32 for x in k)


def test_extraction_rules_in_order(spark):
    # Made-up extractor output covering each rule.
    rows = [
        ("12.0", "Ministerio", "c", "10", "2015", "f"),  # malformed code
        ("5", "Ministerio", "c", "2000000000000000", "2015", "f"),  # gate: amount
        ("5", "Ministerio", "c", "10", "1984", "f"),  # gate: year
        ("5", None, "c", "10", "2015", "f"),  # missing name
        ("37", "Ministerio", "c", "10", "2015", "f"),  # range: code
        ("5", "Ministerio", "c", "0", "2015", "f"),  # range: amount
        ("5", "Ministerio", "c", "10", "1999", "f"),  # range: year
        ("5", " abc ", "c", "10", "2015", "f"),  # short name
        ("5", "PC portátil", "c", "10", "2015", "f"),  # junk
        ("5", "Unidad Ejecutora 003", "c", "10", "2015", "f"),  # junk
        ("5", "Unidades Regionales", "c", "10", "2015", "f"),  # kept
        ("5", "Ticketera", "c", "10", "2015", "f"),  # kept
        ("5", "Pcentral", "c", "0.5", "2030", "f"),  # kept
        ("5", "Ministerio", None, "1000000000000000", "1985", "f"),  # gate passes, year out of staging range
    ]
    raw = spark.createDataFrame(rows, ",".join(f"{c} string" for c in extraction.RAW_COLUMNS))
    reasons = [r["reason"] for r in extraction.with_rejection_reason(raw).collect()]
    assert reasons == [
        "malformed", "gate", "gate", "missing", "range", "range", "range",
        "short_name", "junk_name", "junk_name", None, None, None, "range",
    ]
    assert extraction.stg_pdf_extractions(raw).count() == 3
    assert extraction.validate_extractions(raw).count() == 11


def _brute_lag(df, series, order, values):
    w = Window.partitionBy(*series).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.select("*", *[F.lag(v).over(w).alias(f"p_{v}") for v in values])


def test_split_lag_equals_single_window(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        rows.append((
            rnd.choice([1, 2, 3]),
            rnd.choice(["a", "b", None]),
            rnd.choice([2015, 2016, 2018]),
            rnd.choice(["s1", "s2"]),
            rnd.choice(["N", "n", None]),
            rnd.choice([None, 0.0, 50.0, 100.0, 100.0, 300.0, -4.0]),
            rnd.choice([0.0, 10.0]),
        ))
    rows += rows[:200] + rows[:5] * 7  # identical repeats, some many times
    df = spark.createDataFrame(rows, "inciso bigint, categoria string, fiscal_year bigint, data_source string, "
                                     "denominacion_inciso string, credito_vigente double, ejecucion double")
    series, order, values = marts.SERIES, marts.SERIES_ORDER, ["credito_vigente", "ejecucion"]
    expected = _brute_lag(df, series, order, values)
    for depth in (1, 2, 3):
        for bucket in (None, marts.amount_bucket) if depth == 3 else (None,):
            for collapse, chunk in ((False, 1), (True, 3), (True, 100_000)):
                got = lag_in_series(df, series, order, values, ["p_credito_vigente", "p_ejecucion"], depth, bucket,
                                    collapse_copies=collapse, chunk=chunk)
                assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hand_series_changes(spark):
    base = {"inciso": 1, "categoria": "c", "data_source": "credits_2011_2019", "denominacion_inciso": "A", "ejecucion": 0.0}
    rows = [dict(base, fiscal_year=2015, credito_vigente=100.0), dict(base, fiscal_year=2018, credito_vigente=150.0)]
    rows2 = [
        dict(base, inciso=2, fiscal_year=2015, credito_vigente=100.0),
        dict(base, inciso=2, fiscal_year=2015, credito_vigente=300.0),
        dict(base, inciso=2, fiscal_year=2016, credito_vigente=150.0),
    ]
    df = spark.createDataFrame(rows + rows2).withColumn("budget_id", F.lit("x"))
    out = marts.int_budget_enriched(df).orderBy("inciso", "fiscal_year", "credito_vigente")
    assert [r["credito_yoy_pct_change"] for r in out.collect()] == [0.0, 50.0, 0.0, 200.0, -50.0]


def test_one_pass_fact_equals_row_level_fact(spark, sf_odd):
    from erario.plans.models import models_from_dir

    m = models_from_dir(spark, sf_odd)
    one = marts.fact_from_unified(m.int_budget_unified)
    rows = marts.fct_budget_execution(marts.int_budget_enriched(m.int_budget_unified))
    # Sums of doubles differ in their last digits with the order of the rows.
    assert normalize(one.collect(), 12) == normalize(rows.collect(), 12)
    assert one.agg(F.sum("record_count")).first()[0] == m.int_budget_unified.count()


def test_huge_amounts_are_summed_like_others(spark):
    from erario.functions import total
    from erario.operators.staging import stage_credits_str

    # Made-up text amounts for the test: one far beyond any budget, one ordinary.
    raw = spark.createDataFrame(
        [(2020, 1, "Ente", 1, "U", "A", "P", "T", "1" + "0" * 40 + ",5", "1" + "0" * 40 + ",5", "0,25"),
         (2020, 1, "Ente", 1, "U", "A", "P", "T", "10,5", "10,5", "1,25")],
        "a_o bigint, org_id bigint, org_nombre string, ue_id bigint, ue_nombre string, ap_nombre string, "
        "programa_nombre string, tipo_gasto_nombre string, monto_aprobado string, monto_vigente string, monto_ejecutado string",
    )
    stg = stage_credits_str(raw)
    assert stg.agg(total("monto_vigente")).first()[0] == 1e40 + 10.5
    df = stg.select(
        F.lit("x").alias("budget_id"), "fiscal_year", F.col("org_id").alias("inciso"),
        F.col("org_nombre").alias("denominacion_inciso"), F.col("tipo_gasto").alias("categoria"),
        F.col("monto_vigente").alias("credito_vigente"), F.coalesce("monto_ejecutado", F.lit(0.0)).alias("ejecucion"),
        "data_source",
    )
    one = marts.fact_from_unified(df)
    rows = marts.fct_budget_execution(marts.int_budget_enriched(df))
    a, b = one.first(), rows.first()
    assert a["total_credito_vigente"] == b["total_credito_vigente"] == 1e40 + 10.5
    assert a["record_count"] == 2 and abs(a["avg_credito_yoy_pct_change"] - b["avg_credito_yoy_pct_change"]) <= 1e-6 * abs(b["avg_credito_yoy_pct_change"])
