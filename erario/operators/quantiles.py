"""Exact order statistics per group without sorting a whole group in one task.

Exact quantiles are values at given ranks. Copies of a value are first
collapsed to (value, multiplicity) by a hash aggregate. Each wanted rank is
then narrowed to a value interval: an approximate quantile sketch (merged
map-side) proposes bucket boundaries inside the current interval, bucket
sizes are counted, and the bucket holding the rank becomes the new interval.
Once an interval holds few enough distinct values, one small window over it
finds the exact value. The boundaries are a bounded summary (groups x buckets
numbers) and are fixed once per round, so every branch of the plan uses the
same buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.plans.workspace import ensure_checkpoint_dir

BUCKETS = 256
FINAL_DISTINCT_LIMIT = 50_000


def _boundaries(cands: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Per interval, ``buckets - 1`` approximate boundaries of its values (fixed once, a small table)."""
    fractions = [i / buckets for i in range(1, buckets)]
    approx = cands.groupBy(*keys).agg(F.percentile_approx("_v", fractions, buckets * 10).alias("_b"))
    rows = approx.collect()
    schema = T.StructType([approx.schema[k] for k in keys] + [T.StructField("_b", approx.schema["_b"].dataType)])
    return cands.sparkSession.createDataFrame([tuple(r) for r in rows], schema)


def _inside(lo: str = "_lo", hi: str = "_hi") -> Column:
    v = F.col("_v")
    return (F.col(lo).isNull() | (v > F.col(lo))) & (F.col(hi).isNull() | (v <= F.col(hi)))


def values_at_ranks(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    ranks: dict[str, Callable[[Column], Column]],
    buckets: int = BUCKETS,
    final_limit: int = FINAL_DISTINCT_LIMIT,
) -> DataFrame:
    """For each group: ``n`` (non-NULL values) and, per name in ``ranks``, the value at that 1-based rank.

    ``ranks[name]`` maps the group's count column to the wanted rank; ranks
    outside 1..n give NULL. NULL values are ignored; group keys must be
    non-NULL. Groups with no values at all do not appear.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Distinct values with multiplicity: every later step reads this table, so it is stored once.
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .checkpoint(eager=True)
    )
    vtype = counts.schema["_v"].dataType
    totals = counts.groupBy(*group_cols).agg(F.sum("_c").alias("n"), F.count(F.lit(1)).alias("_d"))
    names = list(ranks)
    wanted = totals.select(
        *group_cols,
        "n",
        "_d",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("_name"), ranks[k](F.col("n")).cast("bigint").alias("_r")) for k in names])
        ).alias("_t"),
    )
    targets = wanted.filter((F.col("_t._r") >= 1) & (F.col("_t._r") <= F.col("n"))).select(
        *group_cols,
        F.col("_t._name").alias("_name"),
        F.col("_t._r").alias("_r"),
        F.lit(None).cast(vtype).alias("_lo"),
        F.lit(None).cast(vtype).alias("_hi"),
        F.col("_d").alias("_width"),
    )
    ikeys = group_cols + ["_lo", "_hi"]
    while True:  # each round leaves a fraction of the values
        targets = targets.checkpoint(eager=True)
        widest = targets.agg(F.max("_width")).first()[0]
        if widest is None or widest <= final_limit:
            break
        wide = targets.filter(F.col("_width") > final_limit)
        # Targets sharing a group and interval share one sketch and one bucket count.
        intervals = wide.select(*ikeys).distinct()
        cands = counts.join(F.broadcast(intervals), group_cols).filter(_inside())
        bounds = F.broadcast(_boundaries(cands, ikeys, buckets))
        matched = cands.join(bounds, [cands[k].eqNullSafe(bounds[k]) for k in ikeys])
        bucketed = matched.select(*[cands[k] for k in ikeys], "_v", "_c", "_b")
        sizes = bucketed.withColumn("_k", F.size(F.filter("_b", lambda b: b < F.col("_v")))).groupBy(*ikeys, "_k").agg(
            F.sum("_c").alias("_bn"), F.count(F.lit(1)).alias("_bd"), F.max("_v").alias("_kmax")
        )
        upto = Window.partitionBy(*ikeys).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
        placed = sizes.select(
            *[F.col(k).alias(f"_p{k}") for k in ikeys], "_k", "_bn", "_bd", "_kmax",
            F.coalesce(F.sum("_bn").over(upto), F.lit(0)).alias("_before"),
            F.max("_kmax").over(upto).alias("_pmax"),
        )
        hit = (F.col("_before") < F.col("_r")) & (F.col("_r") <= F.col("_before") + F.col("_bn"))
        moved = wide.join(placed, [F.col(k).eqNullSafe(F.col(f"_p{k}")) for k in ikeys]).filter(hit).select(
            *group_cols,
            "_name",
            (F.col("_r") - F.col("_before")).alias("_r"),
            F.coalesce(F.col("_pmax"), F.col("_lo")).alias("_lo"),
            F.col("_kmax").alias("_hi"),
            F.col("_bd").alias("_width"),
        )
        targets = targets.filter(F.col("_width") <= final_limit).unionByName(moved)

    tkeys = group_cols + ["_name"]
    cands = counts.join(F.broadcast(targets.drop("_width")), group_cols).filter(_inside())
    upto_here = Window.partitionBy(*tkeys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        cands.withColumn("_cum", F.sum("_c").over(upto_here))
        .filter((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
        .select(*tkeys, F.col("_v").alias("_value"))
    )
    pivoted = found.groupBy(*group_cols).pivot("_name", names).agg(F.first("_value"))
    return totals.join(pivoted, group_cols, "left").select(*group_cols, "n", *names)


def discrete_quantile_rank(fraction: float) -> Callable[[Column], Column]:
    """Rank of the smallest value whose share of values at or below it is at least ``fraction``."""
    return lambda n: F.greatest(F.ceil(n * F.lit(fraction)), F.lit(1))
