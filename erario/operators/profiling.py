"""Profiling of raw tables: schema, NULL counts and numeric summaries.

Each table is scanned once for its NULL counts (one aggregate with one
conditional count per column) and once for its numeric summaries; values
are unpivoted into a long (dataset, column, value) form so one aggregation
covers every numeric column of every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.operators.quantiles import discrete_quantile_rank, values_at_ranks

# Lower-cased substrings that mark a column name as budget-related.
BUDGET_KEYWORDS = [
    "inciso",
    "presupuest",
    "credito",
    "ejecucion",
    "gasto",
    "monto",
    "anio",
    "año",
    "fiscal",
    "categoria",
    "programa",
]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
APPROX_ACCURACY = 10000
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

PROFILE_SCHEMA = (
    "dataset string, position bigint, column string, type string, n_rows bigint, n_cols bigint, "
    "n_null bigint, budget_related boolean"
)


def is_budget_related(name: str, keywords: list[str] | None = None) -> bool:
    """Whether the lower-cased column name contains a budget keyword."""
    low = name.lower()
    return any(k in low for k in (BUDGET_KEYWORDS if keywords is None else keywords))


def budget_related_col(name: F.Column, keywords: list[str] | None = None) -> F.Column:
    """Column form of :func:`is_budget_related`, for tables of column names."""
    low = F.lower(name)
    cond = F.lit(False)
    for k in BUDGET_KEYWORDS if keywords is None else keywords:
        cond = cond | low.contains(k)
    return cond


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, simple type, table size and NULL count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"_null{i}").cast("bigint").alias("n_null"),
                F.lit(is_budget_related(f.name)).alias("budget_related"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(
        F.lit(name).alias("dataset"), F.col("_n").cast("bigint").alias("n_rows"), F.explode(cells).alias("c")
    ).select(
        "dataset", "c.position", "c.column", "c.type", "n_rows", F.lit(len(fields)).cast("bigint").alias("n_cols"),
        "c.n_null", "c.budget_related",
    )


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame | str]) -> DataFrame:
    """Profiles of several tables; a table that cannot be read gives one row typed 'unreadable'.

    Each table is counted at once, since a corrupt file shows only when it is
    read. The driver holds one row for each column.
    """
    parts = []
    for name, src in tables.items():
        try:
            df = spark.read.parquet(src) if isinstance(src, str) else src
            parts.append(spark.createDataFrame(profile_table(name, df).collect(), PROFILE_SCHEMA))
        except Exception as exc:  # reported, not fatal
            row = (name, 0, None, f"unreadable: {type(exc).__name__}", None, None, None, False)
            parts.append(spark.createDataFrame([row], PROFILE_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_long_form(tables: dict[str, DataFrame]) -> DataFrame | None:
    """(dataset, column, v double) for every integer or floating-point column of every table."""
    parts = []
    for name, df in tables.items():
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if not numeric:
            continue
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("v")) for c in numeric])
        parts.append(df.select(F.lit(name).alias("dataset"), F.explode(cells).alias("c")).select("dataset", "c.column", "c.v"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _moments(long_form: DataFrame) -> DataFrame:
    v = F.col("v")
    return long_form.groupBy("dataset", "column").agg(
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("n_null"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


_SUMMARY = ["dataset", "column", "n", "n_null", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def profile_numeric(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, NULLs, mean, sample deviation, min, exact quartiles and max of every numeric column."""
    long_form = numeric_long_form(tables)
    moments = _moments(long_form)
    ranks = {k: discrete_quantile_rank(f) for k, f in QUARTILES.items()}
    quart = values_at_ranks(long_form, ["dataset", "column"], "v", ranks).drop("n")
    return moments.join(quart, ["dataset", "column"], "left").select(*_SUMMARY)


def profile_numeric_approx(tables: dict[str, DataFrame], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`profile_numeric`, with quartiles from a mergeable sketch (rank error at most n/accuracy)."""
    long_form = numeric_long_form(tables)
    v = F.col("v")
    agg = long_form.groupBy("dataset", "column").agg(
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("n_null"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile_approx(v, list(QUARTILES.values()), accuracy).alias("_q"),
    )
    return agg.select(
        "dataset", "column", "n", "n_null", "mean", "stddev", "min",
        *[F.col("_q")[i].alias(k) for i, k in enumerate(QUARTILES)], "max",
    )


def numeric_profile_sql(numeric_columns: dict[str, list[str]]) -> str:
    """Reference SQL (DuckDB) of :func:`profile_numeric` for the given tables' numeric columns."""
    long_form = " UNION ALL ".join(
        f"SELECT '{t}' AS dataset, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS v FROM {t}"
        for t, cols in numeric_columns.items()
        for c in cols
    )
    picks = ", ".join(
        f"max(CASE WHEN rn = greatest(ceil(cnt * {f}), 1) THEN v END) AS {k}" for k, f in QUARTILES.items()
    )
    return (
        f"WITH l AS ({long_form}), "
        "r AS (SELECT dataset, \"column\", v, row_number() OVER (PARTITION BY dataset, \"column\" ORDER BY v) AS rn, "
        "count(*) OVER (PARTITION BY dataset, \"column\") AS cnt FROM l WHERE v IS NOT NULL), "
        f"q AS (SELECT dataset, \"column\", {picks} FROM r GROUP BY dataset, \"column\") "
        "SELECT l.dataset, l.\"column\", CAST(count(v) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null, "
        "CASE WHEN count(v) > 0 THEN CAST(sum(CAST(v AS DECIMAL(38,6))) AS DOUBLE) / count(v) END AS mean, "
        "stddev_samp(v) AS stddev, min(v) AS min, any_value(q.p25) AS p25, any_value(q.p50) AS p50, "
        "any_value(q.p75) AS p75, max(v) AS max FROM l LEFT JOIN q USING (dataset, \"column\") GROUP BY l.dataset, l.\"column\""
    )


# Integer and floating-point columns of the four raw budget tables, as stored.
RAW_NUMERIC_COLUMNS = {
    "credit_lines_int": ["a_o", "org_id", "ue_id", "monto_aprobado", "monto_vigente", "monto_ejecutado"],
    "credit_lines_text": ["a_o", "org_id", "ue_id"],
    "credit_lines_2021": ["a_o", "organismo_codigo", "ue_codigo"],
}
PROFILE_NUMERIC_SQL = numeric_profile_sql(RAW_NUMERIC_COLUMNS)


def profile_tables_sql(columns: dict[str, list[str]]) -> str:
    """Reference SQL (DuckDB) of :func:`profile_tables` for tables whose column names are given in order."""
    types = (
        "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' "
        "WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BLOB' THEN 'binary' "
        "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END"
    )
    nulls = " UNION ALL ".join(
        f"SELECT '{t}' AS dataset, '{c}' AS col, (SELECT count(*) FROM {t} WHERE \"{c}\" IS NULL) AS n_null, "
        f"(SELECT count(*) FROM {t}) AS n_rows, {len(cs)} AS n_cols"
        for t, cs in columns.items()
        for c in cs
    )
    keyword = " OR ".join(f"contains(lower(column_name), '{k}')" for k in BUDGET_KEYWORDS)
    return (
        f"SELECT c.table_name AS dataset, CAST(c.ordinal_position AS BIGINT) AS position, c.column_name AS \"column\", "
        f"{types} AS type, CAST(n.n_rows AS BIGINT) AS n_rows, CAST(n.n_cols AS BIGINT) AS n_cols, "
        f"CAST(n.n_null AS BIGINT) AS n_null, ({keyword}) AS budget_related "
        f"FROM information_schema.columns c JOIN ({nulls}) n ON n.dataset = c.table_name AND n.col = c.column_name"
    )


# Columns of the four raw budget tables, in stored order.
RAW_BUDGET_COLUMNS = {
    "credit_lines_int": ["a_o", "org_id", "org_nombre", "ue_id", "ue_nombre", "ap_nombre", "programa_nombre",
                         "tipo_gasto_nombre", "monto_aprobado", "monto_vigente", "monto_ejecutado"],
    "credit_lines_text": ["a_o", "org_id", "org_nombre", "ue_id", "ue_nombre", "ap_nombre", "programa_nombre",
                          "tipo_gasto_nombre", "monto_aprobado", "monto_vigente", "monto_ejecutado"],
    "credit_lines_2021": ["a_o", "organismo_codigo", "organismo_nombre", "ue_codigo", "ue_nombre", "ap_nombre",
                          "programa_nombre", "tipo_gasto_nombre", "credito", "ejecutado"],
    "pdf_extractions": ["inciso", "denominacion_inciso", "categoria", "monto", "fiscal_year", "pdf_source_file"],
}
PROFILING_RUN_SQL = profile_tables_sql(RAW_BUDGET_COLUMNS)
