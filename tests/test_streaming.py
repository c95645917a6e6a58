"""Streaming jobs: restarts from saved progress count nothing twice; late data never wins."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime


from erario.operators import extraction
from erario.plans import streams
from erario.plans.versions import StoredTable
from erario.streaming import catalog_feed, extraction_ingest, lake_inventory

LAKE_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).parquet(os.path.join(folder, "*"))


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_zone_counts_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="erario-stream-")
    src, table, cp = (os.path.join(base, d) for d in ("in", "zones", "cp"))
    _land(spark, [("raw/pdfs/a.pdf", 10, datetime(2025, 1, 2)), ("raw/pdfs/", 0, datetime(2025, 1, 1))], LAKE_SCHEMA, src, "b1")
    first = {r["zone"]: r for r in lake_inventory.run_zone_counts(spark, _stream(spark, LAKE_SCHEMA, src), table, cp).collect()}
    assert first["raw/pdfs/"]["n_objects"] == 1
    # New objects arrive, older modification first; the restarted job reuses its checkpoint.
    _land(spark, [("raw/pdfs/b.pdf", 0, datetime(2024, 5, 1)), ("raw/ckan/x.parquet", 5, datetime(2025, 3, 1))], LAKE_SCHEMA, src, "b2")
    again = {r["zone"]: r for r in lake_inventory.run_zone_counts(spark, _stream(spark, LAKE_SCHEMA, src), table, cp).collect()}
    assert again["raw/pdfs/"]["n_objects"] == 2 and again["raw/pdfs/"]["n_empty"] == 1
    assert again["raw/pdfs/"]["total_bytes"] == 10 and again["raw/pdfs/"]["last_modified"] == datetime(2025, 1, 2)
    assert again["raw/ckan/"]["n_objects"] == 1
    # A third run with nothing new changes nothing.
    third = {r["zone"]: tuple(r) for r in lake_inventory.run_zone_counts(spark, _stream(spark, LAKE_SCHEMA, src), table, cp).collect()}
    assert third == {z: tuple(r) for z, r in again.items()}


def test_extraction_ingest_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="erario-stream-")
    src, out, cp = (os.path.join(base, d) for d in ("in", "out", "cp"))
    schema = ",".join(f"{c} string" for c in extraction.RAW_COLUMNS)
    # Made-up extractor output, with a repeated record and rejects.
    b1 = [("5", "Ministerio", "c", "10", "2015", "f.pdf")] * 2 + [("99", "Ministerio", "c", "10", "2015", "f.pdf")]
    b2 = [("6", "Hardware rack", "c", "10", "2015", "g.pdf"), ("7", "Consejo", None, "3.5", "2016", "g.pdf")]
    _land(spark, b1, schema, src, "b1")
    extraction_ingest.run_extraction_ingest(spark, _stream(spark, schema, src), out, cp)
    _land(spark, b2, schema, src, "b2")
    staged = extraction_ingest.run_extraction_ingest(spark, _stream(spark, schema, src), out, cp)
    extraction_ingest.run_extraction_ingest(spark, _stream(spark, schema, src), out, cp)
    batch = extraction.stg_pdf_extractions(spark.read.parquet(os.path.join(src, "*"))).drop("loaded_at")
    assert staged.count() == 3
    assert staged.exceptAll(batch).count() == 0 and batch.exceptAll(staged).count() == 0
    quarantine = extraction_ingest.quarantine_table(spark, out)
    assert sorted(r["reason"] for r in quarantine.collect()) == ["junk_name", "range"]


def _resp(rid, when, pkgs):
    return (rid, when, "q", json.dumps({"success": True, "result": {"count": 1, "results": pkgs}}))


def test_catalog_feed_keeps_latest_state(spark):
    base = tempfile.mkdtemp(prefix="erario-stream-")
    src, cp = (os.path.join(base, d) for d in ("in", "cp"))
    table = StoredTable(spark, os.path.join(base, "packages"))
    schema = "response_id bigint, fetched_at timestamp, query_org string, body string"
    # Made-up catalog responses for the test.
    v1 = {"name": "p", "title": "first", "organization": {"name": "o"}, "resources": [{"id": "a"}]}
    v2 = {"name": "p", "title": "second", "organization": {"name": "o"}, "resources": [{"id": "a"}, {"id": "b"}]}
    v0 = {"name": "p", "title": "oldest", "organization": {"name": "o2"}, "resources": []}
    _land(spark, [_resp(1, datetime(2025, 1, 6), [v1])], schema, src, "b1")
    others = [{"name": f"other-{i}", "title": "t"} for i in range(20)]
    _land(spark, [_resp(0, datetime(2024, 1, 1), others)], schema, src, "b0")
    catalog_feed.run_catalog_feed(_stream(spark, schema, src), table, cp)
    before = table.version().folders
    _land(spark, [_resp(2, datetime(2025, 2, 3), [v2, v2])], schema, src, "b2")
    catalog_feed.run_catalog_feed(_stream(spark, schema, src), table, cp)
    _land(spark, [_resp(3, datetime(2024, 12, 2), [v0]), (4, datetime(2025, 5, 5), "q", '{"success": tru')], schema, src, "b3")
    got = catalog_feed.run_catalog_feed(_stream(spark, schema, src), table, cp).collect()
    # Only the part that holds the changed package was written again.
    after = table.version().folders
    assert sum(after[part] != before[part] for part in before) == 1 and set(after) == set(before)
    assert len(got) == 21
    got = [r for r in got if r["package_name"] == "p"]
    r = got[0]
    assert (r["title"], r["org_name"], r["n_resources"], r["n_responses"]) == ("second", "o", 2, 3)
    assert r["first_seen_at"] == datetime(2024, 12, 2) and r["last_seen_at"] == datetime(2025, 2, 3)


def test_registered_streams_go_on_where_they_ended(spark):
    root = tempfile.mkdtemp(prefix="erario-stream-")
    spark.createDataFrame([("raw/pdfs/a.pdf", 10, datetime(2025, 1, 2))], LAKE_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "lake_objects.parquet"))
    assert streams.lake_inventory_stream(spark, root).first()["n_objects"] == 1
    spark.createDataFrame([("raw/pdfs/b.pdf", 5, datetime(2025, 1, 3))], LAKE_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "lake_objects.parquet"))
    for _ in range(2):
        row = streams.lake_inventory_stream(spark, root).first()
        assert (row["n_objects"], row["total_bytes"]) == (2, 15)
