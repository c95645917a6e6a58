"""Current state of every catalog package from a stream of stored search responses.

A streaming aggregation keyed by package name keeps, per package, the
listing of the latest response (largest fetched_at, then response_id) with
``max_by``, so a late, older response never overwrites it. Updated rows of
each micro-batch are upserted by name into a table that is split by a hash of
the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.plans.versions import StoredTable
from erario.plans.workspace import ensure_checkpoint_dir
from erario.sources.catalog import BODY_SCHEMA, PACKAGE_SCHEMA, classify_responses

#: Parts of the stored table; a batch writes only those that it has packages of.
PARTS = 64

FEED_COLUMNS = ["package_name", "title", "org_name", "n_resources", "first_seen_at", "last_seen_at", "n_responses"]


def package_listings(responses: DataFrame) -> DataFrame:
    """One row per (response, package name) of valid, successful responses, any organisation."""
    ok = classify_responses(responses).filter(F.col("status") == "ok")
    pk = F.transform(F.from_json("body", BODY_SCHEMA)["result"]["results"], lambda p: F.from_json(p, PACKAGE_SCHEMA))
    with_pk = ok.select("response_id", "fetched_at", pk.alias("_pk"))
    names = F.array_distinct(F.transform("_pk", lambda p: p["name"]))
    per_name = with_pk.select("response_id", "fetched_at", "_pk", F.explode(names).alias("package_name"))
    first = F.filter("_pk", lambda p: p["name"] == F.col("package_name"))[0]
    return per_name.filter(F.col("package_name").isNotNull()).select(
        "response_id",
        "fetched_at",
        "package_name",
        first["title"].alias("title"),
        first["organization"]["name"].alias("org_name"),
        F.size(F.coalesce(first["resources"], F.array().cast("array<string>"))).cast("bigint").alias("n_resources"),
    )


def package_state(listings: DataFrame) -> DataFrame:
    """Per package: state of its latest listing, first and last sighting, and responses listing it."""
    order = F.struct("fetched_at", "response_id")
    state = F.struct("title", "org_name", "n_resources")
    return listings.groupBy("package_name").agg(
        F.max_by(state, order).alias("_s"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_responses"),
    ).select("package_name", "_s.title", "_s.org_name", "_s.n_resources", "first_seen_at", "last_seen_at", "n_responses")


def _upsert(table: StoredTable):
    """Merge a batch of packages into ``table``: only the parts that their names fall in are read and written again."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        rows = updates.select(*FEED_COLUMNS, F.pmod(F.xxhash64("package_name"), F.lit(PARTS)).cast("int").alias("part")).checkpoint(eager=True)
        touched = [r["part"] for r in rows.select("part").distinct().collect()]
        current = table.read()
        if current is not None:
            kept = current.filter(F.col("part").isin(touched)).join(rows.select("package_name"), "package_name", "left_anti")
            rows = kept.select(rows.columns).unionByName(rows)
        if touched or current is None:
            table.put(rows, "part")

    return merge


def run_catalog_feed(responses_stream: DataFrame, table: StoredTable, checkpoint: str) -> DataFrame:
    """Process every available response, upserting changed packages; returns the current table.

    A batch that is repeated after a stop carries the same state of its
    packages, so storing it again changes nothing.
    """
    ensure_checkpoint_dir(table.spark)
    query = (
        package_state(package_listings(responses_stream))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read().drop("part")


def _sql() -> str:
    valid = (
        "SELECT response_id, fetched_at, body FROM catalog_responses WHERE body IS NOT NULL AND json_valid(body) "
        "AND json_extract(body, '$.success') = 'true'::JSON"
    )
    listings = (
        "SELECT DISTINCT response_id, fetched_at, json_extract_string(p, '$.name') AS package_name, "
        "json_extract_string(p, '$.title') AS title, json_extract_string(p, '$.organization.name') AS org_name, "
        "CAST(coalesce(json_array_length(json_extract(p, '$.resources')), 0) AS BIGINT) AS n_resources FROM ("
        "SELECT response_id, fetched_at, unnest(CAST(json_extract(body, '$.result.results') AS JSON[])) AS p FROM (" + valid + "))"
    )
    return (
        "SELECT package_name, arg_max(title, (fetched_at, response_id)) AS title, arg_max(org_name, (fetched_at, response_id)) AS org_name, "
        "arg_max(n_resources, (fetched_at, response_id)) AS n_resources, min(fetched_at) AS first_seen_at, "
        "max(fetched_at) AS last_seen_at, CAST(count(DISTINCT response_id) AS BIGINT) AS n_responses "
        f"FROM ({listings}) WHERE package_name IS NOT NULL GROUP BY package_name"
    )


# Reference SQL (DuckDB): the package table after the whole response stream.
CATALOG_CHANGE_FEED_SQL = _sql()
