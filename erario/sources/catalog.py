"""Stored catalog search responses: packages, CSV resources and the download manifest.

Bodies are parsed with a declared schema. Each resource is kept as its own
JSON text so that a missing key (a format of '?') can be told apart from a
JSON null; fields are then read with JSON path functions, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ORG = "finanzas-publicas"
DEFAULT_DUMP_BASE = "https://datos.example.test/datastore/dump"
TITLE_WIDTH = 60

BODY_SCHEMA = "success boolean, result struct<count bigint, results array<string>>"
PACKAGE_SCHEMA = (
    "id string, name string, title string, organization struct<name string, title string>, "
    "metadata_modified string, resources array<string>"
)


def _has_key(json_text: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(json_text), key), F.lit(False))


def _field(json_text: Column, key: str) -> Column:
    return F.get_json_object(json_text, f"$.{key}")


def _is_one_value(text: Column) -> Column:
    """Whether nothing but white space follows the JSON value that ``text`` begins with.

    Spark's parser stops after the first value. Inside brackets and inside an
    object it has to read on; a text would have to close both to hide its rest.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Each response with ``status``: 'ok', 'null_body', 'unparseable' or 'failed'."""
    body = F.col("body")
    parsed = F.from_json(body, BODY_SCHEMA)
    status = (
        F.when(body.isNull(), "null_body")
        .when(F.get_json_object(body, "$").isNull() | ~_is_one_value(body), "unparseable")
        .when(F.coalesce(parsed["success"], F.lit(False)), "ok")
        .otherwise("failed")
    )
    return responses.select("response_id", "fetched_at", "query_org", "body", status.alias("status"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that contribute nothing, with the reason: set aside, not fatal."""
    return classify_responses(responses).filter(F.col("status") != "ok").select("response_id", "fetched_at", F.col("status").alias("reason"))


def listed_packages(responses: DataFrame) -> DataFrame:
    """One row per package listing in a valid, successful response."""
    ok = classify_responses(responses).filter(F.col("status") == "ok")
    packages = ok.select(
        "response_id", "fetched_at", F.explode(F.from_json("body", BODY_SCHEMA)["result"]["results"]).alias("_p")
    )
    return packages.select("response_id", "fetched_at", F.from_json("_p", PACKAGE_SCHEMA).alias("p")).select(
        "response_id",
        "fetched_at",
        F.col("p.name").alias("package_name"),
        F.col("p.title").alias("title"),
        F.col("p.organization.name").alias("org_name"),
        F.col("p.resources").alias("resources"),
    )


def latest_listing(packages: DataFrame) -> DataFrame:
    """Each package name's state in its latest listing (largest fetched_at, then response_id).

    A top-1-per-name window: Spark applies the limit inside each task before
    the shuffle, so a package listed in every response still ships one row
    per task.
    """
    w = Window.partitionBy("package_name").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return packages.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def org_packages(responses: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Latest listing of each package of organisation ``org`` (exact name match)."""
    return latest_listing(listed_packages(responses).filter(F.col("org_name") == F.lit(org)))


def catalog_packages(responses: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Packages of ``org`` with a 60-character title and their resources' formats in listed order."""
    fmt = F.transform(
        F.coalesce(F.col("resources"), F.array().cast("array<string>")),
        lambda r: F.when(_has_key(r, "format"), _field(r, "format")).otherwise(F.lit("?")),
    )
    return org_packages(responses, org).select(
        "package_name", F.substring("title", 1, TITLE_WIDTH).alias("title60"), fmt.alias("formats")
    )


def _csv_resources(packages: DataFrame) -> DataFrame:
    res = packages.select(
        "response_id", "fetched_at", "package_name", F.explode("resources").alias("r")
    )
    r = F.col("r")
    url = _field(r, "url")
    fmt = _field(r, "format")
    active = F.from_json(r, "datastore_active boolean")["datastore_active"]
    picked = res.filter((F.upper(fmt) == "CSV") & url.isNotNull() & (url != "")).select(
        "response_id",
        "fetched_at",
        "package_name",
        _field(r, "id").alias("resource_id"),
        url.alias("url"),
        F.coalesce(_field(r, "name"), F.lit("unknown")).alias("name"),
        F.coalesce(active, F.lit(False)).alias("via_datastore"),
    )
    # A resource id under two packages keeps the one from the latest response.
    w = Window.partitionBy("resource_id").orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc(), F.col("package_name").asc()
    )
    return picked.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def catalog_csv_resources(responses: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """CSV resources with a usable URL of the organisation's latest package listings."""
    return _csv_resources(org_packages(responses, org)).select("package_name", "resource_id", "url", "name")


def download_url(dump_base: str, resource_id: Column) -> Column:
    """The datastore dump URL of a resource (CSV with a BOM)."""
    return F.concat(F.lit(dump_base + "/"), resource_id, F.lit("?bom=True&format=csv"))


def catalog_manifest(responses: DataFrame, org: str = DEFAULT_ORG, dump_base: str = DEFAULT_DUMP_BASE) -> DataFrame:
    """Download manifest of the organisation's CSV resources, keyed by resource id."""
    res = _csv_resources(org_packages(responses, org))
    return res.select(
        "resource_id",
        "package_name",
        "name",
        F.when(F.col("via_datastore"), download_url(dump_base, F.col("resource_id"))).otherwise(F.col("url")).alias("url"),
        "via_datastore",
        F.concat(F.lit("raw/ckan/"), F.col("package_name"), F.lit("_"), F.col("resource_id"), F.lit(".parquet")).alias("lake_path"),
    )


def listed_manifest(listed: DataFrame, dump_base: str = DEFAULT_DUMP_BASE) -> DataFrame:
    """Hand-listed datasets: by resource id through the dump, else by their own URL; neither gives no row."""
    rid, url = F.col("resource_id"), F.col("url")
    has_id = rid.isNotNull() & (rid != "")
    has_url = url.isNotNull() & (url != "")
    return listed.filter(has_id | has_url).select(
        F.lit("listed").alias("origin"),
        F.col("name").alias("item"),
        "name",
        F.when(has_id, download_url(dump_base, rid)).otherwise(url).alias("url"),
        has_id.alias("via_datastore"),
        F.concat(F.lit("raw/transparency/"), F.col("name"), F.lit(".parquet")).alias("lake_path"),
    )


def resource_manifest(catalog: DataFrame, listed: DataFrame, dump_base: str = DEFAULT_DUMP_BASE) -> DataFrame:
    """Catalog CSV resources plus hand-listed datasets, each with download URL and lake path."""
    cat = catalog.select(
        F.lit("catalog").alias("origin"), F.col("resource_id").alias("item"), "name", "url", "via_datastore", "lake_path"
    )
    return cat.unionByName(listed_manifest(listed, dump_base))


# Reference SQL (DuckDB) over ``catalog_responses`` and ``listed_resources``.
def _sql(org: str = DEFAULT_ORG, dump_base: str = DEFAULT_DUMP_BASE) -> dict[str, str]:
    valid = (
        "SELECT response_id, fetched_at, body FROM catalog_responses WHERE body IS NOT NULL AND json_valid(body) "
        "AND json_extract(body, '$.success') = 'true'::JSON"
    )
    pkgs = (
        "SELECT response_id, fetched_at, unnest(CAST(json_extract(body, '$.result.results') AS JSON[])) AS p FROM (" + valid + ")"
    )
    listed = (
        "SELECT response_id, fetched_at, json_extract_string(p, '$.name') AS package_name, json_extract_string(p, '$.title') AS title, "
        "json_extract_string(p, '$.organization.name') AS org_name, "
        "coalesce(CAST(json_extract(p, '$.resources') AS JSON[]), []) AS resources FROM (" + pkgs + ")"
    )
    latest = (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY package_name ORDER BY fetched_at DESC, response_id DESC) AS rn "
        f"FROM ({listed}) WHERE org_name = '{org}') WHERE rn = 1"
    )
    fmt = (
        "CASE WHEN list_contains(json_keys(r), 'format') THEN json_extract_string(r, '$.format') ELSE '?' END"
    )
    s = {}
    s["catalog_packages"] = (
        f"SELECT package_name, substring(title, 1, {TITLE_WIDTH}) AS title60, "
        f"[{fmt} FOR r IN resources] AS formats FROM ({latest})"
    )
    res = (
        "SELECT response_id, fetched_at, package_name, unnest(resources) AS r FROM (" + latest + ")"
    )
    picked = (
        "SELECT * FROM (SELECT package_name, json_extract_string(r, '$.id') AS resource_id, json_extract_string(r, '$.url') AS url, "
        "coalesce(json_extract_string(r, '$.name'), 'unknown') AS name, "
        "coalesce(TRY_CAST(json_extract(r, '$.datastore_active') AS BOOLEAN), false) AS via_datastore, "
        "row_number() OVER (PARTITION BY json_extract_string(r, '$.id') ORDER BY fetched_at DESC, response_id DESC, package_name) AS rn "
        f"FROM ({res}) WHERE upper(json_extract_string(r, '$.format')) = 'CSV' AND json_extract_string(r, '$.url') <> '') WHERE rn = 1"
    )
    s["catalog_csv_resources"] = f"SELECT package_name, resource_id, url, name FROM ({picked})"
    s["catalog_ingest_run"] = (
        "SELECT resource_id, package_name, name, CASE WHEN via_datastore THEN "
        f"'{dump_base}/' || resource_id || '?bom=True&format=csv' ELSE url END AS url, via_datastore, "
        f"'raw/ckan/' || package_name || '_' || resource_id || '.parquet' AS lake_path FROM ({picked})"
    )
    s["resource_manifest"] = (
        f"SELECT 'catalog' AS origin, resource_id AS item, name, url, via_datastore, lake_path FROM ({s['catalog_ingest_run']}) "
        "UNION ALL SELECT 'listed', name, name, CASE WHEN resource_id IS NOT NULL AND resource_id <> '' THEN "
        f"'{dump_base}/' || resource_id || '?bom=True&format=csv' ELSE url END, "
        "resource_id IS NOT NULL AND resource_id <> '', 'raw/transparency/' || name || '.parquet' FROM listed_resources "
        "WHERE (resource_id IS NOT NULL AND resource_id <> '') OR (url IS NOT NULL AND url <> '')"
    )
    return s


CATALOG_SQL = _sql()
CATALOG_PACKAGES_SQL = CATALOG_SQL["catalog_packages"]
CATALOG_CSV_RESOURCES_SQL = CATALOG_SQL["catalog_csv_resources"]
CATALOG_INGEST_RUN_SQL = CATALOG_SQL["catalog_ingest_run"]
RESOURCE_MANIFEST_SQL = CATALOG_SQL["resource_manifest"]
