"""Named raw tables over lists of landed Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_T = "raw/transparency/"
# Each registered name and its landed files (file lists, in the order they were listed).
REGISTERED_FILES = {
    "raw_budget_credits_int": [f"{_T}credito_{year}.parquet" for year in range(2011, 2020)],
    "raw_budget_credits_str": [f"{_T}credito_2020.parquet", f"{_T}credito_resumen.parquet"],
    "raw_budget_credits_2021": [f"{_T}credito_2021.parquet"],
    "raw_presupuesto": [f"{_T}presupuesto_2015_2019.parquet", f"{_T}presupuesto_2020_2024.parquet"],
    "raw_organismos": [f"{_T}organismos.parquet"],
}
# Names whose files are found by a rule: (prefix, required substring, required suffix).
REGISTERED_RULES = {
    "raw_historico": ("raw/ckan/", "historico-de-credito", ""),
}
OBSOLETE_NAMES = ["raw_ckan", "raw_transparency", "raw_budget_credits"]


def registered_files(listing: DataFrame) -> DataFrame:
    """(name, path) for every existing file of every registered name."""
    spark = listing.sparkSession
    listed = spark.createDataFrame([(n, p) for n, ps in REGISTERED_FILES.items() for p in ps], "name string, path string")
    parts = []
    for name, (prefix, contains, suffix) in REGISTERED_RULES.items():
        cond = F.col("path").startswith(prefix) & F.col("path").contains(contains) & F.col("path").endswith(suffix)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_sources(spark: SparkSession, listing: DataFrame, lake_root: str | None = None) -> DataFrame:
    """File counts of all seven names; with ``lake_root``, also (re)create a view per name over its files.

    The obsolete names are dropped and never listed.
    """
    for old in OBSOLETE_NAMES:
        spark.catalog.dropTempView(old)
    found = registered_files(listing)
    names = spark.createDataFrame([(n,) for n in list(REGISTERED_FILES) + list(REGISTERED_RULES)], "name string")
    counts = names.join(found.groupBy("name").agg(F.count(F.lit(1)).alias("_n")), "name", "left").select(
        "name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_files")
    )
    if lake_root is not None:
        by_name: dict[str, list[str]] = {}
        for r in found.orderBy("name", "path").collect():
            by_name.setdefault(r["name"], []).append(os.path.join(lake_root, r["path"]))
        for name, paths in by_name.items():
            spark.read.parquet(*paths).createOrReplaceTempView(name)
    return counts


def _sql() -> str:
    listed = " UNION ALL ".join(f"SELECT '{n}' AS name, '{p}' AS path" for n, ps in REGISTERED_FILES.items() for p in ps)
    names = " UNION ALL ".join(f"SELECT '{n}' AS name" for n in list(REGISTERED_FILES) + list(REGISTERED_RULES))
    rules = " UNION ALL ".join(
        f"SELECT '{n}' AS name, path FROM lake_objects WHERE NOT ends_with(path, '/') AND starts_with(path, '{pre}') "
        f"AND contains(path, '{mid}') AND ends_with(path, '{suf}')"
        for n, (pre, mid, suf) in REGISTERED_RULES.items()
    )
    found = f"SELECT l.name, l.path FROM ({listed}) l JOIN lake_objects o ON o.path = l.path UNION ALL {rules}"
    return f"SELECT n.name, CAST(count(f.path) AS BIGINT) AS n_files FROM ({names}) n LEFT JOIN ({found}) f USING (name) GROUP BY n.name"


# Reference SQL (DuckDB) over ``lake_objects``.
SOURCE_REGISTRATION_SQL = _sql()
