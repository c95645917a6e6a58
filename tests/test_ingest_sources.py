"""CSV payloads, portal pages and catalog responses, on small made-up inputs."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from erario.sources import catalog, pages

BOM = "﻿"
INT_HEADER = "AÑO,ORG_ID,ORG_NOMBRE,UE_ID,UE_NOMBRE,AP_NOMBRE,PROGRAMA_NOMBRE,TIPO_GASTO_NOMBRE,MONTO_APROBADO,MONTO_VIGENTE,MONTO_EJECUTADO"
MOVED_HEADER = "AÑO,ORG_ID,ORG_NOMBRE,MONTO_APROBADO,MONTO_VIGENTE,MONTO_EJECUTADO,UE_ID,UE_NOMBRE,AP_NOMBRE,PROGRAMA_NOMBRE,TIPO_GASTO_NOMBRE"


def _payloads(spark):
    # Made-up CSV payloads for the test.
    files = {
        "in/a/credito_2016.csv": BOM + INT_HEADER + "\r\n2016,2,\"Secretaría, General\",12,U,Vivienda,P,Inversiones,10,11,9\r\n",
        "in/b/credito_2017_moved.csv": MOVED_HEADER + '\n2017,3,"Dice ""hola""","1,5","2,25",,4,"Line\nbreak",A,P,T\n',
        "in/c/empty.csv": "",
        "in/d/header_only.csv": BOM + INT_HEADER + "\n",
        "in/e/broken.csv": INT_HEADER + '\n2014,8,"unclosed,1,2,3,4,5,6,7,8\n',
        "in/f/short_row.csv": INT_HEADER + "\n2014,8,x\n",
        "in/g/bad_quote.csv": "a,b\n\"x\"y,1\n",
        "in/h/ref.csv": "inciso,denominacion,sigla,vigente_desde\n1,Poder,PL,2001\n2,Otro,,2002.5\n",
    }
    now = datetime(2025, 1, 6, 6, 0)
    return spark.createDataFrame([(p, now, c) for p, c in files.items()], "path string, fetched_at timestamp, content string")


def _response(rid, when, packages, success=True):
    return (rid, when, "finanzas-publicas", json.dumps({"success": success, "result": {"count": 99, "results": packages}}))


def test_catalog_latest_listing_and_resources(spark):
    org = {"name": "finanzas-publicas", "title": "F"}
    other = {"name": "otra", "title": "O"}
    # Made-up catalog responses for the test.
    old = {"id": "p1", "name": "pkg-1", "title": "Old title", "organization": org,
           "resources": [{"id": "r1", "name": "n1", "format": "CSV", "url": "http://x/1.csv", "datastore_active": True}]}
    new = {"id": "p1", "name": "pkg-1", "title": "T" * 70, "organization": org,
           "resources": [
               {"id": "r1", "format": "csv", "url": "http://x/1.csv", "datastore_active": False},
               {"id": "r2", "name": "n2", "format": " CSV", "url": "http://x/2.csv"},
               {"id": "r3", "name": "n3", "format": None, "url": "http://x/3.csv"},
               {"id": "r4", "name": "n4", "url": "http://x/4.csv"},
               {"id": "r5", "name": "n5", "format": "CSV", "url": ""},
           ]}
    foreign = {"id": "p9", "name": "pkg-9", "title": "x", "organization": other, "resources": [{"id": "r9", "format": "CSV", "url": "u"}]}
    rows = [
        _response(1, datetime(2025, 1, 6), [old, foreign]),
        _response(2, datetime(2025, 2, 3), [new]),
        _response(3, datetime(2024, 12, 30), [old]),  # arrives late, older
        (4, datetime(2025, 2, 3), "finanzas-publicas", '{"success": true, "result": {"res'),
        (5, datetime(2025, 2, 3), "finanzas-publicas", None),
        _response(6, datetime(2025, 3, 3), [old], success=False),
    ]
    responses = spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp, query_org string, body string")
    pk = catalog.catalog_packages(responses).collect()
    assert len(pk) == 1 and pk[0]["title60"] == "T" * 60
    assert pk[0]["formats"] == ["csv", " CSV", None, "?", "CSV"]
    res = {r["resource_id"]: r for r in catalog.catalog_manifest(responses).collect()}
    assert set(res) == {"r1"}
    assert res["r1"]["name"] == "unknown" and res["r1"]["via_datastore"] is False and res["r1"]["url"] == "http://x/1.csv"
    assert res["r1"]["lake_path"] == "raw/ckan/pkg-1_r1.parquet"
    rejected = {r["response_id"]: r["reason"] for r in catalog.rejected_responses(responses).collect()}
    assert rejected == {4: "unparseable", 5: "null_body", 6: "failed"}


def test_ingest_summary_agrees_with_the_jobs(spark, sf_odd):
    from pyspark.sql import functions as F

    from erario.plans import ingest

    summary = {(r["stream"], r["outcome"]): r["n"] for r in ingest.ingest_summary(spark, sf_odd).collect()}
    assert len(summary) == 6
    manifest = ingest.catalog_ingest_run(spark, sf_odd)
    assert summary[("catalog", "datastore")] == manifest.filter("via_datastore").count()
    assert summary[("catalog", "direct")] == manifest.filter(~F.col("via_datastore")).count()
    found = ingest.document_discovery_run(spark, sf_odd)
    assert summary[("documents", "pending")] == found.filter(F.col("status") == "pending").count()
    status = ingest.csv_landing_run(spark, sf_odd)
    assert summary[("csv", "ok")] == status.filter(F.col("status") == "ok").count()
    assert summary[("csv", "skipped")] == status.filter(F.col("status") == "skipped").count()
