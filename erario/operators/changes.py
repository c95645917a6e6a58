"""What differs between two versions of the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.marts import FACT_KEYS

#: Totals whose difference is a smaller part of them are equal: sums depend on the order of their rows.
TOLERANCE = 1e-9


def _equal(a: Column, b: Column) -> Column:
    close = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * TOLERANCE
    return F.coalesce(close, a.isNull() & b.isNull())


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per fact key that was added, removed or has other totals; keys may be NULL.

    Both versions are stacked and grouped by key, which treats NULL as a value
    as a join would not.
    """
    measures = F.struct("record_count", "total_credito_vigente", "total_ejecucion")
    side = lambda df, name: df.select(*FACT_KEYS, F.lit(name).alias("side"), measures.alias("m"))
    of = lambda name: F.max(F.when(F.col("side") == name, F.col("m"))).alias(name)
    both = side(before, "old").unionByName(side(after, "new")).groupBy(*FACT_KEYS).agg(of("old"), of("new"))
    old, new = F.col("old"), F.col("new")
    same = (old["record_count"] == new["record_count"]) & _equal(old["total_credito_vigente"], new["total_credito_vigente"]) & _equal(old["total_ejecucion"], new["total_ejecucion"])
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *FACT_KEYS,
        "change",
        old["total_credito_vigente"].alias("credito_before"),
        new["total_credito_vigente"].alias("credito_after"),
        F.coalesce(old["record_count"], F.lit(0)).cast("bigint").alias("records_before"),
        F.coalesce(new["record_count"], F.lit(0)).cast("bigint").alias("records_after"),
    )
