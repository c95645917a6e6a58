"""Inputs that are valid but large or odd keep their place; bad ones stay alone. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from erario.functions import integer_text_to_long, parse_decimal_comma, total
from erario.operators import audits, extraction, profiling
from erario.operators.quantiles import discrete_quantile_rank, values_at_ranks
from erario.sources import catalog, pages
from erario.streaming.tables import latest_version, version_path, write_version


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("12,5",), ("12,5\n",), ("2015",), ("2015\n",)], "s string")
    got = df.select(parse_decimal_comma(F.col("s")).alias("n"), integer_text_to_long(F.col("s")).alias("i")).collect()
    assert [r["n"] for r in got] == [12.5, None, 2015.0, None]
    assert [r["i"] for r in got] == [None, None, 2015, None]


def test_small_digits_count_in_sums(spark):
    df = spark.createDataFrame([(1 / 3,), (0.0000002,)], "v double")
    assert df.agg(total("v")).first()[0] == pytest.approx(1 / 3 + 0.0000002, rel=1e-14)


def test_unit_totals_with_an_amount_of_41_digits(spark):
    row = (2020, 1, 2, "Unit", float("1" + "0" * 40), float("1" + "0" * 40), 1.0)
    df = spark.createDataFrame([row], "fiscal_year long, org_id long, ue_id long, ue_nombre string, monto_aprobado double, monto_vigente double, monto_ejecutado double")
    assert audits.unit_budget_totals(df).first()["vigente"] == 1e40


def test_catalog_bodies_of_any_size_and_with_repeated_keys(spark):
    ok = json.dumps({"success": True, "result": {"results": []}, "notes": "x" * 17_000_000})
    rows = [(1, ok), (2, '{"success": false, "success": true}'), (3, '{"success": true'), (4, None)]
    rows += [(5 + i, '{"success": true}' + rest) for i, rest in enumerate([" <html>cut", "]", "}", ", {}", " \n"])]
    df = spark.createDataFrame([(i, datetime.datetime(2024, 1, 1), "org", b) for i, b in rows], "response_id long, fetched_at timestamp, query_org string, body string")
    got = {r["response_id"]: r["status"] for r in catalog.classify_responses(df).select("response_id", "status").collect()}
    assert got == {1: "ok", 2: "ok", 3: "unparseable", 4: "null_body", 5: "unparseable", 6: "unparseable", 7: "unparseable", 8: "unparseable", 9: "ok"}


def test_malformed_link_is_skipped(spark):
    html = '<a href="http://[x/y">menu</a><a href="/sites/default/files/b.pdf">b</a>'
    df = spark.createDataFrame([(1, "http://portal.example/a", datetime.datetime(2024, 1, 1), html)], "page_id long, url string, fetched_at timestamp, html string")
    assert [r["url"] for r in pages.document_links(df).collect()] == ["http://portal.example/sites/default/files/b.pdf"]


def test_profile_reports_a_table_with_a_corrupt_file(spark, tmp_path):
    for name in ("good", "bad"):
        spark.range(10).coalesce(1).write.parquet(str(tmp_path / name))
    (tmp_path / "bad" / "part-9.parquet").write_text("not a table")
    got = {r["dataset"]: (r["n_rows"], r["type"]) for r in profiling.profile_tables(spark, {n: str(tmp_path / n) for n in ("good", "bad", "missing")}).collect()}
    assert got["good"] == (10, "bigint")
    assert got["bad"][0] is None and got["bad"][1].startswith("unreadable") and got["missing"][1].startswith("unreadable")


def test_gate_names_the_failed_field(spark):
    rows = [("1", "5", "2020"), ("x", "5", "1900"), ("1", "2e15", "2020"), (None, "9" * 17, "x"), ("1", None, "1984"), (None, None, None)]
    raw = spark.createDataFrame([(i, "Name", "C", m, y, "f") for i, m, y in rows], ", ".join(f"{c} string" for c in extraction.RAW_COLUMNS))
    assert sorted(r["failed_field"] for r in extraction.gate_rejections(raw).collect()) == ["fiscal_year", "inciso", "monto", "monto"]
    assert extraction.validate_extractions(raw).count() == 2


def test_many_distinct_values_are_narrowed_until_few_are_left(spark):
    df = spark.range(3000).select(F.lit("g").alias("g"), F.col("id").cast("double").alias("v"))
    got = values_at_ranks(df, ["g"], "v", {"mid": discrete_quantile_rank(0.5)}, buckets=2, final_limit=2).first()
    assert (got["n"], got["mid"]) == (3000, 1499.0)


def test_unfinished_attempts_and_failing_reads(spark, tmp_path):
    table = str(tmp_path / "t")
    assert latest_version(spark, table) is None
    write_version(spark.range(10), table, 0)
    unfinished = version_path(table, 0).replace("attempt=a", "attempt=0")  # sorts first
    spark.range(3).write.parquet(unfinished)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert latest_version(spark, table).count() == 10
    os.makedirs(os.path.join(table, "v=000000000001", "attempt=x"))
    open(os.path.join(table, "v=000000000001", "attempt=x", "_SUCCESS"), "w").close()
    with open(os.path.join(table, "v=000000000001", "attempt=x", "part-0.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        latest_version(spark, table).count()
