"""The budget star schema: enriched lines, the execution fact and two dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions import total, execution_rate, pct_of, surrogate_key
from erario.operators.conform import line_group_id
from erario.operators.series import lag_in_series

SERIES = ["inciso", "categoria"]
# Row order within a series; after the year, the remaining columns make the
# order total, so rows still tied are identical.
SERIES_ORDER = ["fiscal_year", "data_source", "denominacion_inciso", "credito_vigente", "ejecucion"]
FACT_KEYS = ["fiscal_year", "inciso", "denominacion_inciso", "categoria"]
FACT_COLUMNS = [
    "execution_id",
    "fiscal_year",
    "inciso",
    "denominacion_inciso",
    "categoria",
    "total_credito_vigente",
    "total_ejecucion",
    "avg_execution_rate_pct",
    "avg_credito_yoy_pct_change",
    "record_count",
    "source_count",
]


def previous_values(unified: DataFrame, split_depth: int = 3) -> DataFrame:
    """Credit and execution of the previous line of the same agency and category series.

    The previous line is the row just before in (year, source, name, credit,
    execution) order, so it is usually a line of the same year; year gaps are
    not bridged specially. The first line of a series gets NULLs.
    """
    # The line-group id is a digest of other columns, so it is made again afterwards rather than shuffled.
    lagged = lag_in_series(
        unified.drop("budget_id"),
        series=SERIES,
        order=SERIES_ORDER,
        values=["credito_vigente", "ejecucion"],
        out=["prev_year_credito", "prev_year_ejecucion"],
        split_depth=split_depth,
        bucket=amount_bucket,
    )
    return lagged.withColumn("budget_id", line_group_id()).select(*unified.columns, "prev_year_credito", "prev_year_ejecucion")


def enrich(with_prev: DataFrame) -> DataFrame:
    """Row-over-row credit change and execution rate in percent, each 0 when undefined."""
    prev, cur, spent = F.col("prev_year_credito"), F.col("credito_vigente"), F.col("ejecucion")
    return with_prev.select(
        "*",
        F.when(prev > 0, pct_of(cur - prev, prev)).otherwise(F.lit(0.0)).alias("credito_yoy_pct_change"),
        execution_rate(spent, cur).alias("execution_rate_pct"),
    )


def int_budget_enriched(unified: DataFrame) -> DataFrame:
    """Unified lines with previous values, credit change and execution rate (a lazy view)."""
    return enrich(previous_values(unified))


def fct_budget_execution(enriched: DataFrame) -> DataFrame:
    """Credit and execution by year, agency, agency name and category, from enriched lines.

    NULL is a group value and differently spelled names stay apart. Partial
    aggregation runs before the shuffle.
    """
    return (
        enriched.groupBy(*FACT_KEYS)
        .agg(
            total("credito_vigente").alias("total_credito_vigente"),
            total("ejecucion").alias("total_ejecucion"),
            F.avg("execution_rate_pct").alias("avg_execution_rate_pct"),
            F.avg("credito_yoy_pct_change").alias("avg_credito_yoy_pct_change"),
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("data_source").alias("source_count"),
        )
        .select(surrogate_key(*FACT_KEYS).alias("execution_id"), *FACT_COLUMNS[1:])
    )


GROUP_COLS = SERIES + SERIES_ORDER[:3]
# Resolution of the credit-amount split inside a group: buckets per doubling of |credit|.
BUCKETS_PER_DOUBLING = 1


def amount_bucket(col: Column, per_doubling: int = BUCKETS_PER_DOUBLING) -> Column:
    """An order-preserving bucket of an amount: sign times floor(log2(|x| + 1) * per_doubling).

    Non-decreasing in the amount, NULL for NULL (which sorts first, like the
    amount itself), so splitting a group by it keeps the group's row order.
    """
    mag = F.floor(F.log2(F.abs(col) + F.lit(1.0)) * F.lit(float(per_doubling)))
    return (F.signum(col) * mag).cast("int")


def line_groups(unified: DataFrame, per_doubling: int = BUCKETS_PER_DOUBLING) -> DataFrame:
    """Unified lines folded into one row per (agency, category, year, source, name, credit bucket).

    Identical lines are first collapsed to one row with a count by a hash
    aggregate that combines map-side, so repeated lines never travel twice.
    The distinct lines are then shuffled by their group and an
    order-preserving credit bucket, and ordered by (credit, execution)
    inside it: a large agency, or one large group, spreads over many tasks.
    Each bucket is folded right after the window, in the same stage, into
    exact partial sums plus its first and last line's values. The result is
    small (one row per bucket) and carries everything the fact and both
    dimensions need.
    """
    cur, spent = F.col("credito_vigente"), F.col("ejecucion")
    collapsed = unified.groupBy(
        *GROUP_COLS, amount_bucket(cur, per_doubling).alias("credit_bucket"), "credito_vigente", "ejecucion"
    ).agg(F.count(F.lit(1)).alias("_k"))
    keys = GROUP_COLS + ["credit_bucket"]
    within = Window.partitionBy("_gk").orderBy(cur.asc_nulls_first(), spent.asc_nulls_first())
    lined = collapsed.select(
        F.struct(*[F.col(c) for c in keys]).alias("_gk"), "credito_vigente", "ejecucion", "_k"
    ).select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.lag(cur).over(within).alias("_prev"),
    )
    prev, k = F.col("_prev"), F.col("_k")
    inner_yoy = F.when(prev > 0, pct_of(cur - prev, prev)).otherwise(F.lit(0.0))
    rate = execution_rate(spent, cur)
    # Copies after the first of a distinct line have themselves as previous line: change 0, never NULL.
    groups = lined.groupBy("_gk").agg(
        F.sum(cur * k).alias("s_cred"),
        F.sum(spent * k).alias("s_exec"),
        F.sum(rate * k).alias("s_rate"),
        F.sum(k).alias("n"),
        F.sum(F.when(F.col("_rn") > 1, inner_yoy)).alias("s_yoy_inner"),
        (F.count(F.when(F.col("_rn") > 1, inner_yoy)) + F.sum(k - 1)).alias("n_yoy_inner"),
        F.max(F.when(F.col("_rn") == 1, F.struct(cur.alias("c")))).alias("first_line"),
        F.max(F.struct(cur.alias("c"), spent.alias("e"))).alias("last_line"),
    )
    return groups.select(*[F.col(f"_gk.{c}").alias(c) for c in keys], *groups.columns[1:])


def fact_from_groups(groups: DataFrame) -> DataFrame:
    """Finish the fact from :func:`line_groups`: fix each bucket's first line, then roll up.

    Only the first line of a bucket needs a value from outside it: the last
    line of the bucket before it in its series. That lag runs over the
    bucket rows (few), and the buckets then roll up to the fact grain.
    """
    series_key = F.struct(*[F.col(c) for c in SERIES])
    order = SERIES_ORDER[:3] + ["credit_bucket"]
    prior = Window.partitionBy(series_key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    with_prior = groups.withColumn("_before", F.lag("last_line").over(prior))
    p, c0 = F.col("_before.c"), F.col("first_line.c")
    first_yoy = F.when(p > 0, pct_of(c0 - p, p)).otherwise(F.lit(0.0))
    per_group = with_prior.select(
        *GROUP_COLS,
        "s_cred",
        "s_exec",
        "s_rate",
        "n",
        (F.coalesce("s_yoy_inner", F.lit(0.0)) + F.coalesce(first_yoy, F.lit(0.0))).alias("s_yoy"),
        (F.col("n_yoy_inner") + F.when(first_yoy.isNotNull(), 1).otherwise(0)).alias("n_yoy"),
    )
    n_yoy = F.sum("n_yoy")
    return (
        per_group.groupBy(*FACT_KEYS)
        .agg(
            F.sum("s_cred").alias("total_credito_vigente"),
            F.sum("s_exec").alias("total_ejecucion"),
            (F.sum("s_rate") / F.sum("n")).alias("avg_execution_rate_pct"),
            F.when(n_yoy > 0, F.sum("s_yoy") / n_yoy).alias("avg_credito_yoy_pct_change"),
            F.sum("n").alias("record_count"),
            F.count_distinct("data_source").alias("source_count"),
        )
        .select(surrogate_key(*FACT_KEYS).alias("execution_id"), *FACT_COLUMNS[1:])
    )


def fact_from_unified(unified: DataFrame) -> DataFrame:
    """The execution fact straight from unified lines in one pass over the data.

    Equals ``fct_budget_execution(int_budget_enriched(unified))`` without
    materialising row-level previous values.
    """
    return fact_from_groups(line_groups(unified))


def dim_incisos(unified: DataFrame) -> DataFrame:
    """One name per agency code: credits names first, then the smallest in code-point order.

    Works on unified lines or on :func:`line_groups`, which hold the same
    distinct (agency, name, source) triples.

    Distinct (agency, name, priority) triples come first from a hash
    aggregate; the minimum over (priority, name) then sees only those few
    rows. Agencies whose names are all NULL get no row.
    """
    priority = F.when(F.col("data_source").startswith("credits"), F.lit(0)).otherwise(F.lit(1))
    named = (
        unified.filter(F.col("denominacion_inciso").isNotNull())
        .select("inciso", "denominacion_inciso", priority.alias("p"))
        .distinct()
    )
    return (
        named.groupBy("inciso")
        .agg(F.min(F.struct("p", F.col("denominacion_inciso").alias("n"))).alias("best"))
        .select("inciso", F.col("best.n").alias("denominacion_inciso"))
    )


def dim_categories(unified: DataFrame) -> DataFrame:
    """Distinct non-NULL categories numbered 1..n in code-point order (from lines or line groups).

    The categories are dealt to tasks by range and counted there; a category's
    number is its place in its part after the sizes of all parts before it. So
    no task sees them all. Their order is fixed in a checkpoint first.
    """
    cats = unified.select("categoria").filter(F.col("categoria").isNotNull()).distinct()
    # The generated id holds the part above bit 33 and the place in the part below.
    placed = cats.repartitionByRange("categoria").sortWithinPartitions("categoria").withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = sorted((r["part"], r["n"]) for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    before = {p: sum(n for q, n in sizes if q < p) for p, _ in sizes} or {0: 0}
    offsets = F.create_map(*[F.lit(v).cast("bigint") for pair in before.items() for v in pair])
    return placed.select("categoria", (offsets[part] + place + 1).alias("category_id"))


def with_category_ids(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Every fact row with the id that ``categories`` gives its category, NULL for a NULL category."""
    return fact.join(categories, "categoria", "left").select(*FACT_COLUMNS, "category_id")


# Reference SQL (DuckDB) over the raw tables, built on the unified-lines SQL.
def _sql():
    from erario.functions import sql_pct_of, sql_surrogate_key
    from erario.operators.conform import INT_BUDGET_UNIFIED_SQL

    order = ", ".join(f"{c} ASC NULLS FIRST" for c in SERIES_ORDER)
    w = f"OVER (PARTITION BY inciso, categoria ORDER BY {order})"
    previous = (
        f"SELECT *, lag(credito_vigente) {w} AS prev_year_credito, lag(ejecucion) {w} AS prev_year_ejecucion "
        f"FROM ({INT_BUDGET_UNIFIED_SQL})"
    )
    enriched = (
        "SELECT *, CASE WHEN prev_year_credito > 0 THEN "
        f"{sql_pct_of('credito_vigente - prev_year_credito', 'prev_year_credito')} ELSE 0.0 END AS credito_yoy_pct_change, "
        f"CASE WHEN credito_vigente > 0 THEN {sql_pct_of('ejecucion', 'credito_vigente')} ELSE 0.0 END "
        f"AS execution_rate_pct FROM ({previous})"
    )
    keys = ", ".join(FACT_KEYS)
    fact = (
        f"SELECT {sql_surrogate_key(*FACT_KEYS)} AS execution_id, {keys}, "
        f"sum(credito_vigente) AS total_credito_vigente, sum(ejecucion) AS total_ejecucion, "
        f"avg(execution_rate_pct) AS avg_execution_rate_pct, "
        f"avg(credito_yoy_pct_change) AS avg_credito_yoy_pct_change, "
        "CAST(count(*) AS BIGINT) AS record_count, CAST(count(DISTINCT data_source) AS BIGINT) AS source_count "
        f"FROM ({enriched}) GROUP BY {keys}"
    )
    dim_inc = (
        "SELECT inciso, arg_min(denominacion_inciso, (p, denominacion_inciso)) AS denominacion_inciso FROM ("
        "SELECT DISTINCT inciso, denominacion_inciso, CASE WHEN starts_with(data_source, 'credits') THEN 0 ELSE 1 END AS p "
        f"FROM ({INT_BUDGET_UNIFIED_SQL}) WHERE denominacion_inciso IS NOT NULL) GROUP BY inciso"
    )
    with_ids = f"SELECT f.*, c.category_id FROM ({fact}) f LEFT JOIN ({{}}) c USING (categoria)"
    dim_cat = (
        "SELECT categoria, CAST(row_number() OVER (ORDER BY categoria) AS BIGINT) AS category_id FROM ("
        f"SELECT DISTINCT categoria FROM ({INT_BUDGET_UNIFIED_SQL}) WHERE categoria IS NOT NULL)"
    )
    return previous, enriched, fact, dim_inc, dim_cat, with_ids.format(dim_cat)


PREVIOUS_VALUES_SQL, INT_BUDGET_ENRICHED_SQL, FCT_BUDGET_EXECUTION_SQL, DIM_INCISOS_SQL, DIM_CATEGORIES_SQL, FACT_BY_DIMENSION_IDS_SQL = _sql()
