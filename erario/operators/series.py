"""Previous-row values within ordered series, without one task per series.

A plain ``lag`` over ``Window.partitionBy(series)`` sends every row of a
series to one task; when one agency holds a large share of all lines that
task becomes the job. Here the window is partitioned by the series plus a
prefix of the ordering (for budget lines: year, source and name), so work
spreads over many small groups. The one value a group cannot see, the last
row of the group before it, comes from a per-group summary that is tiny
(one row per group) and is attached with a join on the group key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of copies of one row expanded by a single task.
COPY_CHUNK = 100_000


def lag_in_series(
    df: DataFrame,
    series: list[str],
    order: list[str],
    values: list[str],
    out: list[str],
    split_depth: int = 1,
    bucket: Callable[[Column], Column] | None = None,
    collapse_copies: bool = True,
    chunk: int = COPY_CHUNK,
) -> DataFrame:
    """Add ``out[i]`` = ``values[i]`` of the previous row within ``series`` ordered by ``order``.

    Ordering is ascending with NULLs first on every column; rows tied on the
    whole order must be interchangeable for the result to be deterministic.
    ``split_depth`` is how many leading ``order`` columns also split the work.
    ``bucket``, when given, maps the next order column (a number) to an
    order-preserving bucket (non-decreasing, NULL first) that splits each
    group further.

    With ``collapse_copies``, identical rows are first collapsed to one row
    with a count by a map-side-combined aggregate; the window runs on
    distinct rows, and the copies are expanded again in chunks of at most
    ``chunk`` rows spread over tasks. The first copy takes the previous
    distinct row's values; every later copy's previous row is an identical
    copy, so it takes its own values.
    """
    if collapse_copies:
        return _lag_with_copies(df, series, order, values, out, split_depth, bucket, chunk)
    split, rest = order[:split_depth], order[split_depth:]
    df = df.withColumn("_bucket", bucket(F.col(rest[0])) if bucket is not None else F.lit(0))
    split = split + ["_bucket"]
    keys = series + split
    # The key columns travel once, inside ``_gk``, and are taken out of it at the end.
    gk = F.struct(*[F.col(c) for c in keys]).alias("_gk")
    within = Window.partitionBy("_gk").orderBy(*[F.col(c).asc_nulls_first() for c in rest])
    lagged = df.select(gk, *[c for c in df.columns if c not in keys or c in values]).select(
        "*",
        F.row_number().over(within).alias("_rn"),
        *[F.lag(v).over(within).alias(f"_lag{i}") for i, v in enumerate(values)],
    )
    # Last row of every group: the one with the largest row number. Rows come
    # clustered and sorted by ``_gk`` from the window, so this aggregate needs no
    # further exchange.
    fields = [F.col(c).alias(f"o{j}") for j, c in enumerate(rest)]
    fields += [F.col(v).alias(f"v{i}") for i, v in enumerate(values)]
    # Carrying every column keeps this branch reading the same rows as the main one,
    # so Spark shares the window's exchange instead of reading the input again.
    used = set(series + split + rest + values + ["_gk"])
    fields += [F.col(c).alias(f"x{j}") for j, c in enumerate(c for c in df.columns if c not in used)]
    last = lagged.groupBy("_gk").agg(F.max_by(F.struct(*fields), F.col("_rn")).alias("_last"))
    series_key = F.struct(*[F.col(f"_gk.{c}") for c in series])
    prior = Window.partitionBy(series_key).orderBy(*[F.col(f"_gk.{c}").asc_nulls_first() for c in split])
    before = last.select("_gk", F.lag("_last").over(prior).alias("_prev"))
    joined = lagged.join(before, "_gk", "left")
    first = F.col("_rn") == 1
    cols = [F.col(f"_gk.{c}").alias(c) if c in keys else F.col(c) for c in df.columns if c != "_bucket"]
    cols += [
        F.when(first, F.col(f"_prev.v{i}")).otherwise(F.col(f"_lag{i}")).alias(o)
        for i, (v, o) in enumerate(zip(values, out))
    ]
    return joined.select(*cols)


def _lag_with_copies(df, series, order, values, out, split_depth, bucket, chunk):
    cols = list(df.columns)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # The first copy of every distinct row: the window runs once per distinct row.
    firsts = lag_in_series(distinct, series, order, values, out, split_depth, bucket, collapse_copies=False).drop("_copies")
    # Every later copy follows an identical copy, so its previous values are its own. Only rows
    # that repeat are expanded, in chunks that land in different tasks.
    extra = F.col("_copies") - 1
    repeated = distinct.filter(extra > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((extra - 1) / chunk).cast("int"))).alias("_chunk")
    )
    spread = repeated.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    size = F.least(F.lit(chunk), extra - F.col("_chunk") * chunk).cast("int")
    copies = spread.select("*", F.explode(F.sequence(F.lit(0), size - 1)).alias("_i")).select(
        *cols, *[F.col(v).alias(o) for v, o in zip(values, out)]
    )
    return firsts.unionByName(copies)
