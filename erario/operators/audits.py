"""Line-level audits of the staged and unified budget lines.

Each audit aggregates with partial (map-side) combining before any shuffle,
so a dominant agency or year does not concentrate rows in one task; windows
only run over already-aggregated rows with a small, bounded partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions import total, execution_rate, parse_decimal_comma
from erario.operators.staging import LAYOUT_2021, SOURCE_2021, SOURCE_TEXT, TEXT_LAYOUT

QUANTILES = [0.1, 0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def _credit_rows(unified: DataFrame) -> DataFrame:
    return unified.filter(F.col("data_source").startswith("credits"))


def execution_gap_by_agency(unified: DataFrame) -> DataFrame:
    """Unspent credit and credit-weighted execution rate per agency and year, credit files only."""
    agg = (
        _credit_rows(unified)
        .groupBy("inciso", "fiscal_year")
        .agg(
            total("credito_vigente").alias("credito"),
            total("ejecucion").alias("ejecucion"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    c, e = F.col("credito"), F.col("ejecucion")
    return agg.select(
        "inciso",
        "fiscal_year",
        "credito",
        "ejecucion",
        (c - e).alias("gap"),
        F.when(c > 0, e / c * F.lit(100.0)).alias("weighted_rate"),
        "n_lines",
    )


def unit_budget_totals(stg_credits: DataFrame) -> DataFrame:
    """Approved, current and executed totals per executing unit and year.

    Aggregating first by (year, agency, unit, unit name) keeps every step a
    hash aggregate; the text minimum then runs over a few names per unit.
    """
    keys = ["fiscal_year", "org_id", "ue_id"]
    by_name = stg_credits.groupBy(*keys, "ue_nombre").agg(
        F.sum("monto_aprobado").alias("a"),
        F.sum("monto_vigente").alias("v"),
        F.sum("monto_ejecutado").alias("e"),
        F.count(F.lit(1)).alias("n"),
    )
    return by_name.groupBy(*keys).agg(
        F.min("ue_nombre").alias("ue_nombre"),
        F.sum("a").cast("double").alias("aprobado"),
        F.sum("v").cast("double").alias("vigente"),
        F.sum("e").cast("double").alias("ejecutado"),
        F.sum("n").alias("n_lines"),
    )


def programme_area_totals(stg_credits: DataFrame) -> DataFrame:
    """Current credit and spending per programme area and year, with agencies and programmes counted."""
    return stg_credits.groupBy("fiscal_year", "area_programatica").agg(
        total("monto_vigente").alias("vigente"),
        total("monto_ejecutado").alias("ejecutado"),
        F.count_distinct("org_id").alias("n_agencies"),
        F.count_distinct("programa").alias("n_programmes"),
    )


def name_spelling_variants(stg_credits: DataFrame, canonical: DataFrame) -> DataFrame:
    """Agencies whose credit lines spell the name in two or more ways, with the spellings."""
    pairs = stg_credits.groupBy("org_id", "org_nombre").agg(F.count(F.lit(1)).alias("n"))
    per_agency = pairs.groupBy(F.col("org_id").alias("inciso")).agg(
        F.count("org_nombre").alias("n_spellings"),
        F.array_sort(F.collect_list("org_nombre")).alias("spellings"),
        F.coalesce(F.sum(F.when(F.col("org_nombre").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_rows"),
    )
    return (
        per_agency.filter(F.col("n_spellings") >= 2)
        .join(canonical, "inciso", "left")
        .select("inciso", "n_spellings", "spellings", "n_null_rows", "canonical_name")
    )


LINE_IDENTITY = ["fiscal_year", "org_id", "ue_id", "programa", "tipo_gasto"]


def duplicate_credit_lines(stg_credits: DataFrame) -> DataFrame:
    """Exact repeats per layout, and distinct lines restated under another layout."""
    cols = [c for c in stg_credits.columns if c != "loaded_at"]
    distinct_rows = stg_credits.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    key = F.struct(*LINE_IDENTITY).alias("_k")
    per_key = distinct_rows.groupBy(key, "data_source").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("copies").alias("n_rows")
    )
    # At most one row per (line identity, layout): the window partitions hold three rows at most.
    layouts = F.count(F.lit(1)).over(Window.partitionBy("_k"))
    flagged = per_key.withColumn("_layouts", layouts)
    return (
        flagged.groupBy("data_source")
        .agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.sum("n_distinct").cast("bigint").alias("n_distinct"),
            F.coalesce(F.sum(F.when(F.col("_layouts") >= 2, F.col("n_distinct"))), F.lit(0)).cast("bigint").alias("n_restated"),
        )
        .select("data_source", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"), "n_restated")
    )


def source_overlap(unified: DataFrame) -> DataFrame:
    """Agency-years present in both credit files and PDF extractions."""
    is_credit = F.col("data_source").startswith("credits")
    is_pdf = F.col("data_source") == "pdf_extraction"
    agg = unified.groupBy("fiscal_year", "inciso").agg(
        F.count_if(is_credit).alias("_nc"),
        F.count_if(is_pdf).alias("_np"),
        total(F.when(is_credit, F.col("credito_vigente"))).alias("credits_credito"),
        total(F.when(is_pdf, F.col("credito_vigente"))).alias("pdf_credito"),
        F.count_distinct("data_source").alias("n_sources"),
    )
    return agg.filter((F.col("_nc") > 0) & (F.col("_np") > 0)).drop("_nc", "_np")


def distinct_lines_approx(stg_credits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (agency, unit, programme, category) lines per year, NULL counting as a value."""
    parts = []
    for c in ("org_id", "ue_id", "programa", "tipo_gasto"):
        parts += [F.col(c), F.col(c).isNull()]
    return stg_credits.groupBy("fiscal_year").agg(
        F.approx_count_distinct(F.struct(*parts), rsd).cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def execution_rate_quantiles(unified: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of line execution rates per year, credit lines with positive credit.

    The rate of a line needs no previous-line value, so this reads the
    unified lines directly; quantile sketches merge map-side.
    """
    cur = F.col("credito_vigente")
    lines = _credit_rows(unified).filter(cur > 0).select("fiscal_year", execution_rate(F.col("ejecucion"), cur).alias("r"))
    q = F.percentile_approx("r", QUANTILES, accuracy)
    agg = lines.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.count_if(F.col("r") > 100).alias("_over")
    )
    return agg.select(
        "fiscal_year",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p10", "p50", "p90", "p99"])],
        (F.col("_over") / F.col("n")).alias("share_over_100"),
    )


def amount_parse_audit(raw_text: DataFrame, raw_2021: DataFrame) -> DataFrame:
    """Missing and unparseable text amounts per layout, amount column and year (before key filters)."""

    def long_form(raw: DataFrame, source: str, columns: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])
        return raw.select(
            F.lit(source).alias("data_source"), F.col("a_o").cast("bigint").alias("fiscal_year"), F.explode(cells).alias("cell")
        )

    text_cols = [TEXT_LAYOUT[c] for c in ("monto_aprobado", "monto_vigente", "monto_ejecutado")]
    cols_2021 = [LAYOUT_2021["monto_aprobado"], LAYOUT_2021["monto_ejecutado"]]
    cells = long_form(raw_text, SOURCE_TEXT, text_cols).unionByName(long_form(raw_2021, SOURCE_2021, cols_2021))
    v = F.col("cell.v")
    parsed = parse_decimal_comma(v)
    return cells.groupBy("data_source", F.col("cell.column").alias("column"), "fiscal_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v.isNotNull() & parsed.isNull()).alias("n_unparsed"),
        F.count_if(parsed.isNotNull()).alias("n_parsed"),
    )


def category_execution_by_year(unified: DataFrame) -> DataFrame:
    """Credit, execution and credit-weighted execution rate per spending category and year, credit files only."""
    agg = (
        _credit_rows(unified)
        .groupBy("fiscal_year", "categoria")
        .agg(
            total("credito_vigente").alias("credito"),
            total("ejecucion").alias("ejecucion"),
            F.count_distinct("inciso").alias("n_agencies"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    c, e = F.col("credito"), F.col("ejecucion")
    return agg.select(
        "fiscal_year", "categoria", "credito", "ejecucion",
        F.when(c > 0, e / c * F.lit(100.0)).alias("weighted_rate"), "n_agencies", "n_lines",
    )


def agency_source_coverage(unified: DataFrame) -> DataFrame:
    """Per agency: the years its credit lines and its extraction records cover, and their overlap."""
    is_credit = F.col("data_source").startswith("credits")
    years = unified.groupBy("inciso", "fiscal_year").agg(
        F.max(is_credit.cast("int")).alias("_c"), F.max((~is_credit).cast("int")).alias("_p")
    )
    c, p, y = F.col("_c") == 1, F.col("_p") == 1, F.col("fiscal_year")
    return years.groupBy("inciso").agg(
        F.count_if(c).alias("credit_years"),
        F.min(F.when(c, y)).alias("first_credit_year"),
        F.max(F.when(c, y)).alias("last_credit_year"),
        F.count_if(p).alias("pdf_years"),
        F.min(F.when(p, y)).alias("first_pdf_year"),
        F.max(F.when(p, y)).alias("last_pdf_year"),
        F.count_if(c & p).alias("both_years"),
    )


def data_coverage_by_year(stg_credits: DataFrame, stg_pdf: DataFrame) -> DataFrame:
    """Per year and source: lines, agencies, and how many lines really have a credit and an execution amount.

    ``known_rate`` is the execution rate over lines that have both, unlike
    the fact's, which takes a missing execution for 0.
    """
    credits = stg_credits.select("fiscal_year", "data_source", F.col("org_id").alias("inciso"), F.col("monto_vigente").alias("credit"), F.col("monto_ejecutado").alias("execution"))
    pdf = stg_pdf.select("fiscal_year", "data_source", "inciso", F.col("monto").alias("credit"), F.lit(None).cast("double").alias("execution"))
    both = F.col("credit").isNotNull() & F.col("execution").isNotNull()
    # First per agency, so that agencies are counted without a distinct over the lines.
    per_agency = credits.unionByName(pdf).groupBy("fiscal_year", "data_source", "inciso").agg(
        F.count(F.lit(1)).alias("n"), F.count("credit").alias("c"), F.count("execution").alias("e"),
        F.sum(F.when(both, F.col("credit"))).alias("known_credit"), F.sum(F.when(both, F.col("execution"))).alias("known_execution"),
    )
    known = F.sum("known_credit")
    return per_agency.groupBy("fiscal_year", "data_source").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_agencies"), F.sum("c").alias("n_credit"), F.sum("e").alias("n_execution"),
        F.when(known > 0, F.sum("known_execution") / known * 100.0).alias("known_rate"),
    )


# Reference SQL (DuckDB) over the raw tables.
def _sql() -> dict[str, str]:
    from erario.functions import sql_parse_decimal_comma, sql_pct_of
    from erario.operators.conform import CANONICAL_NAMES_SQL, INT_BUDGET_UNIFIED_SQL as UNI
    from erario.operators.extraction import STG_PDF_EXTRACTIONS_SQL
    from erario.operators.staging import STG_BUDGET_CREDITS_SQL as STG

    s = {}
    s["data_coverage_by_year"] = (
        "SELECT fiscal_year, data_source, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT inciso) AS BIGINT) AS n_agencies, CAST(count(c) AS BIGINT) AS n_credit, "
        "CAST(count(e) AS BIGINT) AS n_execution, CASE WHEN sum(c) FILTER (e IS NOT NULL) > 0 THEN sum(e) FILTER (c IS NOT NULL) / sum(c) FILTER (e IS NOT NULL) * 100.0 END AS known_rate "
        f"FROM (SELECT fiscal_year, data_source, org_id AS inciso, monto_vigente AS c, monto_ejecutado AS e FROM ({STG}) "
        f"UNION ALL SELECT fiscal_year, data_source, inciso, monto, NULL FROM ({STG_PDF_EXTRACTIONS_SQL})) GROUP BY ALL"
    )
    s["execution_gap_by_agency"] = (
        "SELECT inciso, fiscal_year, credito, ejecucion, credito - ejecucion AS gap, "
        "CASE WHEN credito > 0 THEN ejecucion / credito * 100.0 END AS weighted_rate, n_lines FROM ("
        f"SELECT inciso, fiscal_year, sum(credito_vigente) AS credito, sum(ejecucion) AS ejecucion, "
        f"CAST(count(*) AS BIGINT) AS n_lines FROM ({UNI}) WHERE starts_with(data_source, 'credits') GROUP BY inciso, fiscal_year)"
    )
    s["unit_budget_totals"] = (
        "SELECT fiscal_year, org_id, ue_id, min(ue_nombre) AS ue_nombre, "
        f"sum(monto_aprobado) AS aprobado, sum(monto_vigente) AS vigente, "
        f"sum(monto_ejecutado) AS ejecutado, CAST(count(*) AS BIGINT) AS n_lines "
        f"FROM ({STG}) GROUP BY fiscal_year, org_id, ue_id"
    )
    s["programme_area_totals"] = (
        f"SELECT fiscal_year, area_programatica, sum(monto_vigente) AS vigente, "
        f"sum(monto_ejecutado) AS ejecutado, CAST(count(DISTINCT org_id) AS BIGINT) AS n_agencies, "
        f"CAST(count(DISTINCT programa) AS BIGINT) AS n_programmes FROM ({STG}) GROUP BY fiscal_year, area_programatica"
    )
    s["name_spelling_variants"] = (
        "SELECT v.inciso, v.n_spellings, v.spellings, v.n_null_rows, c.canonical_name FROM ("
        "SELECT org_id AS inciso, CAST(count(DISTINCT org_nombre) AS BIGINT) AS n_spellings, "
        "list_sort(list_distinct(list(org_nombre) FILTER (WHERE org_nombre IS NOT NULL))) AS spellings, "
        "CAST(count(*) FILTER (WHERE org_nombre IS NULL) AS BIGINT) AS n_null_rows "
        f"FROM ({STG}) GROUP BY org_id HAVING count(DISTINCT org_nombre) >= 2) v "
        f"LEFT JOIN ({CANONICAL_NAMES_SQL}) c ON v.inciso = c.inciso"
    )
    cols = "fiscal_year, org_id, org_nombre, ue_id, ue_nombre, area_programatica, programa, tipo_gasto, monto_aprobado, monto_vigente, monto_ejecutado, data_source"
    s["duplicate_credit_lines"] = (
        "WITH d AS (SELECT DISTINCT " + cols + f" FROM ({STG})), "
        "k AS (SELECT fiscal_year, org_id, ue_id, programa, tipo_gasto FROM d GROUP BY ALL HAVING count(DISTINCT data_source) >= 2), "
        "r AS (SELECT data_source, count(*) AS n FROM d WHERE EXISTS (SELECT 1 FROM k WHERE k.fiscal_year IS NOT DISTINCT FROM d.fiscal_year "
        "AND k.org_id IS NOT DISTINCT FROM d.org_id AND k.ue_id IS NOT DISTINCT FROM d.ue_id AND k.programa IS NOT DISTINCT FROM d.programa "
        "AND k.tipo_gasto IS NOT DISTINCT FROM d.tipo_gasto) GROUP BY data_source) "
        "SELECT t.data_source, t.n_rows, t.n_distinct, t.n_rows - t.n_distinct AS n_repeats, CAST(coalesce(r.n, 0) AS BIGINT) AS n_restated FROM ("
        f"SELECT data_source, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT ({cols})) AS BIGINT) AS n_distinct FROM ({STG}) "
        "GROUP BY data_source) t LEFT JOIN r ON r.data_source = t.data_source"
    )
    credit_part = "sum(CASE WHEN starts_with(data_source, 'credits') THEN credito_vigente END)"
    pdf_part = "sum(CASE WHEN data_source = 'pdf_extraction' THEN credito_vigente END)"
    s["source_overlap"] = (
        "SELECT fiscal_year, inciso, "
        f"{credit_part} AS credits_credito, "
        f"{pdf_part} AS pdf_credito, "
        f"CAST(count(DISTINCT data_source) AS BIGINT) AS n_sources FROM ({UNI}) GROUP BY fiscal_year, inciso "
        "HAVING count(*) FILTER (WHERE starts_with(data_source, 'credits')) > 0 "
        "AND count(*) FILTER (WHERE data_source = 'pdf_extraction') > 0"
    )
    s["category_execution_by_year"] = (
        "SELECT fiscal_year, categoria, credito, ejecucion, CASE WHEN credito > 0 THEN ejecucion / credito * 100.0 END AS weighted_rate, "
        "n_agencies, n_lines FROM (SELECT fiscal_year, categoria, "
        f"sum(credito_vigente) AS credito, sum(ejecucion) AS ejecucion, "
        "CAST(count(DISTINCT inciso) AS BIGINT) AS n_agencies, CAST(count(*) AS BIGINT) AS n_lines "
        f"FROM ({UNI}) WHERE starts_with(data_source, 'credits') GROUP BY fiscal_year, categoria)"
    )
    s["agency_source_coverage"] = (
        "SELECT inciso, CAST(count(*) FILTER (WHERE c) AS BIGINT) AS credit_years, min(fiscal_year) FILTER (WHERE c) AS first_credit_year, "
        "max(fiscal_year) FILTER (WHERE c) AS last_credit_year, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS pdf_years, "
        "min(fiscal_year) FILTER (WHERE p) AS first_pdf_year, max(fiscal_year) FILTER (WHERE p) AS last_pdf_year, "
        "CAST(count(*) FILTER (WHERE c AND p) AS BIGINT) AS both_years FROM ("
        "SELECT inciso, fiscal_year, bool_or(starts_with(data_source, 'credits')) AS c, "
        f"bool_or(NOT starts_with(data_source, 'credits')) AS p FROM ({UNI}) GROUP BY inciso, fiscal_year) GROUP BY inciso"
    )
    s["distinct_lines_exact"] = (
        "SELECT fiscal_year, CAST(count(DISTINCT (org_id, ue_id, programa, tipo_gasto)) AS BIGINT) AS n_lines, "
        f"CAST(count(*) AS BIGINT) AS n_rows FROM ({STG}) GROUP BY fiscal_year"
    )
    rate = f"CASE WHEN credito_vigente > 0 THEN {sql_pct_of('ejecucion', 'credito_vigente')} ELSE 0.0 END"
    s["execution_rate_quantiles_exact"] = (
        "SELECT fiscal_year, CAST(count(*) AS BIGINT) AS n, quantile_disc(r, 0.1) AS p10, quantile_disc(r, 0.5) AS p50, "
        "quantile_disc(r, 0.9) AS p90, quantile_disc(r, 0.99) AS p99, count(*) FILTER (WHERE r > 100) / count(*) AS share_over_100 "
        f"FROM (SELECT fiscal_year, {rate} AS r FROM ({UNI}) WHERE starts_with(data_source, 'credits') AND credito_vigente > 0) "
        "GROUP BY fiscal_year"
    )
    parts = []
    for tab, src, columns in (
        ("credit_lines_text", SOURCE_TEXT, ["monto_aprobado", "monto_vigente", "monto_ejecutado"]),
        ("credit_lines_2021", SOURCE_2021, ["credito", "ejecutado"]),
    ):
        for c in columns:
            parts.append(f"SELECT '{src}' AS data_source, '{c}' AS \"column\", CAST(a_o AS BIGINT) AS fiscal_year, {c} AS v FROM {tab}")
    cells = " UNION ALL ".join(parts)
    p = sql_parse_decimal_comma("v")
    s["amount_parse_audit"] = (
        "SELECT data_source, \"column\", fiscal_year, CAST(count(*) AS BIGINT) AS n_rows, "
        "CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null, "
        f"CAST(count(*) FILTER (WHERE v IS NOT NULL AND {p} IS NULL) AS BIGINT) AS n_unparsed, "
        f"CAST(count(*) FILTER (WHERE {p} IS NOT NULL) AS BIGINT) AS n_parsed FROM ({cells}) GROUP BY data_source, \"column\", fiscal_year"
    )
    return s


AUDIT_SQL = _sql()
EXECUTION_GAP_BY_AGENCY_SQL = AUDIT_SQL["execution_gap_by_agency"]
UNIT_BUDGET_TOTALS_SQL = AUDIT_SQL["unit_budget_totals"]
PROGRAMME_AREA_TOTALS_SQL = AUDIT_SQL["programme_area_totals"]
NAME_SPELLING_VARIANTS_SQL = AUDIT_SQL["name_spelling_variants"]
DUPLICATE_CREDIT_LINES_SQL = AUDIT_SQL["duplicate_credit_lines"]
SOURCE_OVERLAP_SQL = AUDIT_SQL["source_overlap"]
DISTINCT_LINES_EXACT_SQL = AUDIT_SQL["distinct_lines_exact"]
EXECUTION_RATE_QUANTILES_EXACT_SQL = AUDIT_SQL["execution_rate_quantiles_exact"]
AMOUNT_PARSE_AUDIT_SQL = AUDIT_SQL["amount_parse_audit"]
CATEGORY_EXECUTION_BY_YEAR_SQL = AUDIT_SQL["category_execution_by_year"]
AGENCY_SOURCE_COVERAGE_SQL = AUDIT_SQL["agency_source_coverage"]
DATA_COVERAGE_BY_YEAR_SQL = AUDIT_SQL["data_coverage_by_year"]
