"""Extraction records against the credit files, and the fact built from landed files, on hand-worked rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from erario.operators import recovery
from erario.plans import ingest, star, storage
from erario.plans.versions import lake_table

INT = "a_o long, org_id long, org_nombre string, ue_id long, ue_nombre string, ap_nombre string, programa_nombre string, tipo_gasto_nombre string, monto_aprobado long, monto_vigente long, monto_ejecutado long"
TEXT = INT.replace("monto_aprobado long, monto_vigente long, monto_ejecutado long", "monto_aprobado string, monto_vigente string, monto_ejecutado string")
LATE = "a_o long, organismo_codigo long, organismo_nombre string, ue_codigo long, ue_nombre string, ap_nombre string, programa_nombre string, tipo_gasto_nombre string, credito string, ejecutado string"
PDF = "inciso string, denominacion_inciso string, categoria string, monto string, fiscal_year string, pdf_source_file string"


def line(year, org, name, programme, amount, executed=None):
    return (year, org, name, 1, "unit", "area", programme, "Funcionamiento", amount, amount, executed)


@pytest.fixture
def tables(spark, tmp_path):
    def write(credits, records, texts=()):
        for name, rows, schema in (("credit_lines_int", credits, INT), ("credit_lines_text", texts, TEXT), ("credit_lines_2021", [], LATE), ("pdf_extractions", records, PDF)):
            spark.createDataFrame(list(rows), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_amounts_above_the_official_credit(spark, tables):
    credits = [line(2012, 3, "Defensa", "p", 100), line(2012, 3, "Defensa", "p", 100), line(2012, 3, "Defensa", "q", 50), line(2013, 3, "Defensa", "p", None)]
    rec = lambda amount, year, file, code="3": (code, "Defensa", "Inversión", amount, year, file)
    root = tables(credits, [rec("150", "2012", "a.pdf"), rec("151", "2012", "a.pdf"), rec("151", "2012", "a.pdf"), rec("900", "2013", None), rec("900", "2012", "b.pdf", "4")])
    got = {r["pdf_source_file"]: tuple(r)[1:] for r in storage.extraction_plausibility_run(spark, root).collect()}
    assert got == {"a.pdf": (3, 3, 2, 302.0), None: (1, 0, 0, 0.0), "b.pdf": (1, 0, 0, 0.0)}
    stored = lake_table(spark, root, "implausible_extractions").read().select("monto", "official_credit").collect()
    assert [tuple(r) for r in stored] == [(151.0, 150.0)] * 2


def test_codes_come_back_by_name(spark, tables):
    credits = [line(2012, 10, "Obras  Públicas", "p", 1), line(2013, 10, "OBRAS PUBLICAS", "p", 1), line(2012, 5, "Economía", "p", 1), line(2012, 6, "economia", "p", 1), line(2012, 40, "Otra agencia", "p", 1), line(2012, 7, None, "p", 1)]
    rec = lambda code, name, amount="7", year="2008": (code, name, "Inversión", amount, year, "a.pdf")
    records = [
        rec("99", "obras pu\u0301blicas"), rec("99", "obras pu\u0301blicas"), rec(None, " Obras\u00a0Públicas "), rec("12.0", "Obras Públicas"),
        rec("99", "Economía"), rec("99", "Otra agencia"), rec("99", "Unknown agency"), rec("99", "Obras Públicas", "-7"), rec("99", "Obras Públicas", "7", "1990"), rec("5", "Obras Públicas"), rec("99", None),
    ]
    got = storage.extraction_recovery_run(spark, tables(credits, records)).collect()
    assert sorted((r["inciso_original"] or "") for r in got) == ["", "12.0", "99", "99"]
    assert {(r["inciso"], r["monto"], r["fiscal_year"], r["data_source"]) for r in got} == {(10, 7.0, 2008, "pdf_extraction")}


def test_changes_add_up_to_that_of_the_agency(spark, tables):
    credits = [line(2012, 3, "D", "old", 10), line(2012, 3, "D", None, 5), line(2013, 3, "D", None, 8), line(2013, 3, "D", None, 8), line(2013, 3, "D", "new", None), line(2015, 3, "D", "new", 4)]
    text = line(2013, 3, "D", "restated", "999,0")
    root = tables(credits, [], [text])
    got = {(r["fiscal_year"], r["programa"]): (r["credito"], r["prev_credito"], r["change"], r["status"]) for r in star.programme_change_drivers(spark, root).collect()}
    assert got == {(2013, "old"): (0.0, 10.0, -10.0, "ended"), (2013, None): (8.0, 5.0, 3.0, "continued"), (2013, "new"): (0.0, 0.0, 0.0, "began")}


def test_landed_files_reach_the_fact(spark, tables, tmp_path):
    head = "MONTO_VIGENTE,AÑO,ORG_ID,ORG_NOMBRE,UE_ID,UE_NOMBRE,AP_NOMBRE,PROGRAMA_NOMBRE,TIPO_GASTO_NOMBRE,MONTO_APROBADO,MONTO_EJECUTADO\n"
    rows = "100,2012,3, Defensa ,1,u,a,p,Inversión,100,50\n100,2012,3, Defensa ,1,u,a,p,Inversión,100,50\n7,,3,Defensa,1,u,a,p,Inversión,7,7\n"
    files = [("raw/a.csv", head + rows), ("raw/b.csv", head), ("raw/c.csv", 'x,y\n"1,2\n'), ("raw/d.csv", "x,y\n1,2\n")]
    root = tables([line(2012, 9, "ignored", "p", 1)], [("3", "Def.", "Inversión", "20", "2013", "a.pdf"), ("3", "Defense", "Inversión", "20", "2013", "a.pdf")])
    spark.createDataFrame([(p, datetime(2024, 1, 1), c) for p, c in files], "path string, fetched_at timestamp, content string").write.parquet(str(tmp_path / "csv_files.parquet"))
    fact = ingest.fact_from_files_run(spark, root)
    got = [tuple(r) for r in fact.select("fiscal_year", "inciso", "denominacion_inciso", "total_credito_vigente", "total_ejecucion", "record_count", "source_count").orderBy("fiscal_year").collect()]
    assert got == [(2012, 3, "Defensa", 200.0, 100.0, 2, 1), (2013, 3, "Defensa", 40.0, 0.0, 2, 1)]
    skipped = lake_table(spark, root, "skipped_credit_files").read()
    assert {(r["path"], r["reason"]) for r in skipped.collect()} == {("raw/b.csv", "empty"), ("raw/c.csv", "unparseable")}
    assert lake_table(spark, root, "dim_incisos_from_files").read().count() == 1


def test_folding_ignores_accents_case_and_spacing(spark):
    assert {recovery.folded(n) for n in ("Año  Ñandú", " an\u0303o\u2003ÑANDU", "ANO NANDU")} == {"ano nandu"}
