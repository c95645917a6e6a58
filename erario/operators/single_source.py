"""Each agency's yearly budget with every line counted once, from the best source it has."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Yearly files before the summary, credit files before documents.
SOURCE_ORDER = ("credits_2011_2019", "credits_2021", "credits_2020_resumen", "pdf_extraction")
#: Lines that one task groups, which takes it some 200 MB.
TASK_LINES = 500_000


def _distinct(rows: DataFrame, *texts: str) -> DataFrame:
    """Equal rows as one with their number; when they were loaded doesn't tell rows apart.

    Of the text columns only ``texts`` are kept. The others are compared by
    a 128-bit digest, so that a row takes little memory while it is grouped.
    Tables too large for the session's shuffle partitions are dealt over more,
    so that the memory of a task doesn't grow with them.
    """
    others = [name for name, kind in rows.dtypes if kind == "string" and name not in texts]
    rest = [name for name in rows.columns if name not in ("loaded_at", *others)]
    # Each text after its length, so that different rows never join to the same text.
    sized = [F.coalesce(F.concat(F.octet_length(name).cast("string"), F.lit(":"), name), F.lit("-")) for name in others]
    digest = F.unhex(F.md5(F.concat(F.lit(""), *sized)))
    narrow = rows.select(*rest, digest.alias("_texts"))
    tasks = math.ceil(rows.count() / TASK_LINES)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # Not by the texts that are kept: one may be the same in all lines, and Spark leaves constants out when it groups.
        narrow = narrow.repartition(tasks, *(name for name, kind in narrow.dtypes if kind != "string"))
    return narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("copies")).drop("_texts")


def deduplicated_budget_series(stg_credits: DataFrame, stg_pdf: DataFrame) -> DataFrame:
    """Per year and agency: credit, execution and lines of its first source in :data:`SOURCE_ORDER`.

    ``credito_unified`` adds all lines of all sources, repeats included, as
    the fact does. The sums of all sources stand side by side in one row
    before one of them is chosen, so the lines are read once.
    """
    lines = _distinct(stg_credits, "data_source").select(
        "fiscal_year", F.col("org_id").alias("inciso"), "data_source", F.col("monto_vigente").alias("credito"), F.coalesce("monto_ejecutado", F.lit(0.0)).alias("ejecucion"), "copies"
    ).unionByName(_distinct(stg_pdf, "data_source").select("fiscal_year", "inciso", "data_source", F.col("monto").alias("credito"), F.lit(0.0).alias("ejecucion"), "copies"))
    of = {source: F.col("data_source") == source for source in SOURCE_ORDER}
    sums = [
        F.struct(
            F.lit(source).alias("data_source"),
            F.sum(F.when(this, F.col("credito"))).alias("credito"),
            F.sum(F.when(this, F.col("ejecucion"))).alias("ejecucion"),
            F.count_if(this).alias("n_lines"),
        ).alias(source)
        for source, this in of.items()
    ]
    rows = lines.groupBy("fiscal_year", "inciso").agg(*sums, F.sum(F.col("credito") * F.col("copies")).alias("credito_unified"))
    kept = reduce(lambda best, source: best.when(F.col(source)["n_lines"] > 0, F.col(source)), SOURCE_ORDER, F.when(F.lit(False), F.col(SOURCE_ORDER[0])))
    return rows.withColumn("kept", kept).select("fiscal_year", "inciso", "kept.data_source", "kept.credito", "kept.ejecucion", "kept.n_lines", "credito_unified")


def official_credit(stg_credits: DataFrame, stg_pdf: DataFrame) -> DataFrame:
    """(inciso, fiscal_year, official_credit) of each agency and year that credit files cover with a known amount."""
    series = deduplicated_budget_series(stg_credits, stg_pdf.filter(F.lit(False)))
    return series.filter(F.col("credito").isNotNull()).select("inciso", "fiscal_year", F.col("credito").alias("official_credit"))


def programme_change_drivers(stg_credits: DataFrame) -> DataFrame:
    """How much each programme adds to its agency's change of credit from one year to the next.

    Lines count once, from the agency's first source of the year in
    :data:`SOURCE_ORDER`. Each programme's yearly sum is sent to its own year
    and, as the earlier value, to the year after, so no join is needed.
    A missing amount counts as 0 and a missing programme name is a programme.
    """
    rank = F.array_position(F.array(*map(F.lit, SOURCE_ORDER)), F.col("data_source"))
    sums = _distinct(stg_credits, "data_source", "programa").groupBy("fiscal_year", F.col("org_id").alias("inciso"), "programa", rank.alias("rank")).agg(F.sum(F.coalesce("monto_vigente", F.lit(0.0))).alias("credit"))
    agency_year = Window.partitionBy("fiscal_year", "inciso")
    kept = sums.withColumn("first", F.min("rank").over(agency_year)).filter("rank = first")
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("fiscal_year").alias("year"), F.col("credit").alias("now"), none.alias("before")),
        F.struct((F.col("fiscal_year") + 1).alias("year"), none.alias("now"), F.col("credit").alias("before")),
    )
    pairs = kept.select("inciso", "programa", F.inline(sides)).groupBy(F.col("year").alias("fiscal_year"), "inciso", "programa").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    # Only years whose agency has lines in both.
    both = pairs.withColumn("n", F.count("now").over(agency_year)).withColumn("n_before", F.count("before").over(agency_year)).filter("n > 0 AND n_before > 0")
    credit, prev = F.coalesce("now", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
    status = F.when(F.col("before").isNull(), "began").when(F.col("now").isNull(), "ended").otherwise("continued")
    return both.select("fiscal_year", "inciso", "programa", credit.alias("credito"), prev.alias("prev_credito"), (credit - prev).alias("change"), status.alias("status"))


def _sql() -> str:
    from erario.operators.conform import INT_BUDGET_UNIFIED_SQL
    from erario.operators.extraction import STG_PDF_EXTRACTIONS_SQL
    from erario.operators.staging import STG_BUDGET_CREDITS_SQL

    order = ", ".join(f"'{s}'" for s in SOURCE_ORDER)
    lines = (
        "SELECT fiscal_year, org_id AS inciso, data_source, monto_vigente AS credito, coalesce(monto_ejecutado, 0) AS ejecucion "
        f"FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STG_BUDGET_CREDITS_SQL})) UNION ALL "
        f"SELECT fiscal_year, inciso, data_source, monto, 0 FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STG_PDF_EXTRACTIONS_SQL}))"
    )
    return (
        f"WITH l AS ({lines}), s AS (SELECT fiscal_year, inciso, data_source, sum(credito) AS credito, sum(ejecucion) AS ejecucion, "
        "CAST(count(*) AS BIGINT) AS n_lines FROM l GROUP BY ALL), "
        f"k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY fiscal_year, inciso ORDER BY list_position([{order}], data_source)) = 1), "
        f"u AS (SELECT fiscal_year, inciso, sum(credito_vigente) AS credito_unified FROM ({INT_BUDGET_UNIFIED_SQL}) GROUP BY ALL) "
        "SELECT k.*, u.credito_unified FROM k JOIN u USING (fiscal_year, inciso)"
    )


def _sql_drivers() -> str:
    from erario.operators.staging import STG_BUDGET_CREDITS_SQL

    order = ", ".join(f"'{s}'" for s in SOURCE_ORDER)
    return (
        f"WITH l AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STG_BUDGET_CREDITS_SQL})), "
        f"k AS (SELECT * FROM l QUALIFY list_position([{order}], data_source) = min(list_position([{order}], data_source)) OVER (PARTITION BY fiscal_year, org_id)), "
        "p AS (SELECT fiscal_year, org_id AS inciso, programa, sum(coalesce(monto_vigente, 0)) AS credit FROM k GROUP BY ALL), "
        "y AS (SELECT DISTINCT fiscal_year, inciso FROM p), "
        "w AS (SELECT a.fiscal_year, a.inciso FROM y a JOIN y b ON b.inciso = a.inciso AND b.fiscal_year = a.fiscal_year - 1), "
        "names AS (SELECT DISTINCT w.fiscal_year, w.inciso, p.programa FROM w JOIN p ON p.inciso = w.inciso AND p.fiscal_year IN (w.fiscal_year, w.fiscal_year - 1)) "
        "SELECT n.fiscal_year, n.inciso, n.programa, coalesce(c.credit, 0) AS credito, coalesce(b.credit, 0) AS prev_credito, coalesce(c.credit, 0) - coalesce(b.credit, 0) AS change, "
        "CASE WHEN b.inciso IS NULL THEN 'began' WHEN c.inciso IS NULL THEN 'ended' ELSE 'continued' END AS status FROM names n "
        "LEFT JOIN p c ON c.fiscal_year = n.fiscal_year AND c.inciso = n.inciso AND c.programa IS NOT DISTINCT FROM n.programa "
        "LEFT JOIN p b ON b.fiscal_year = n.fiscal_year - 1 AND b.inciso = n.inciso AND b.programa IS NOT DISTINCT FROM n.programa"
    )


# Reference SQL (DuckDB) over the raw tables.
DEDUPLICATED_BUDGET_SERIES_SQL = _sql()
PROGRAMME_CHANGE_DRIVERS_SQL = _sql_drivers()
