"""Mix documents to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by weight. No node can take more than its
documents give in the allowed number of passes (epochs); what it can't take
goes to its siblings first, and reaches the next level up only when they are
full too. A leaf then takes whole passes over its documents and the first part
of one more, each in its own seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.storage import shared_folder, stored

LEVELS = ("domain", "lang", "source")
#: Each leaf's order is cut into so many ranges; only the one where its budget ends is sorted.
RANGES = 4096


def _without(text: Column, *characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def content_domain(text: str = "text") -> Column:
    """``tables`` for texts with a column separator for each 50 characters at least, else ``prose``."""
    n = F.length(text)
    return F.when((n - F.length(_without(F.col(text), "|"))) * 50 >= F.greatest(n, F.lit(1)), "tables").otherwise("prose")


def word_tokens(text: str = "text") -> Column:
    """Words, taken as blanks and line breaks plus one: a cheap measure of length that token counts follow. 0 for an empty text."""
    return F.when(F.length(text) > 0, F.length(text) - F.length(_without(F.col(text), " ", "\n")) + 1).otherwise(0)


def _joined(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on columns that may be NULL, keeping those of ``left``."""
    renamed = right.withColumnsRenamed({c: f"_of_{c}" for c in columns})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns])
    return left.join(renamed, same, how).drop(*[f"_of_{c}" for c in columns])


def share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``: adds ``given``.

    Children fill up in order of capacity per weight. Those that come before
    the level at which the rest of the budget covers the rest of the weights
    take all they can, the others their weight's share at that level.
    """
    order = Window.partitionBy(*[F.col(p) for p in parents] or [F.lit(0)]).orderBy(F.col("capacity") / F.col("weight"), *LEVELS[: len(parents) + 1])
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    fits = nodes.withColumn("_level", level).withColumn("_open", F.col("capacity") / F.col("weight") > F.col("_level"))
    shared = F.min(F.when(F.col("_open"), F.struct(F.col("capacity") / F.col("weight"), F.col("_level").alias("level")))).over(whole)["level"]
    return fits.withColumn("given", F.when(F.col("_open"), F.greatest(F.least(F.col("weight") * shared, F.col("capacity")), F.lit(0.0))).otherwise(F.col("capacity"))).drop("_level", "_open")


def budgets(leaves: DataFrame, weights: dict[tuple, float], total: float, epochs: int) -> DataFrame:
    """Token budgets of all leaves. ``weights`` maps a path such as ("prose",) or ("prose", "en") to its weight among siblings; others weigh 1."""
    tree = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    above = leaves.sparkSession.range(1).select(F.lit(float(total)).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        path, parents = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = tree.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        weight = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == depth:
                weight = F.when(reduce(lambda a, b: a & b, [F.col(c) == n for c, n in zip(path, names)]), float(value)).otherwise(weight)
        # A weight of 0 leaves a node out: it can take nothing, whatever its weight.
        wanted = F.col("weight") > 0
        nodes = nodes.withColumn("weight", weight).withColumn("capacity", F.when(wanted, F.col("capacity")).otherwise(0.0)).withColumn("weight", F.when(wanted, F.col("weight")).otherwise(1.0))
        nodes = _joined(nodes, above, parents) if parents else nodes.crossJoin(above)  # one row above the top level
        above = share_out(nodes, parents).select(*path, F.col("given").alias("budget"))
    return _joined(leaves, above, list(LEVELS))


def mix(docs: DataFrame, weights: dict[tuple, float] | None = None, total: float | None = None, epochs: int = 4, seed: int = 7, domain: Column | None = None, tokens: Column | None = None) -> DataFrame:
    """Return ``docs`` mixed to ``weights``: each chosen document once for each pass it is in, with the column ``_epoch``.

    ``total`` is the budget in tokens, by default as many as ``docs`` holds.
    A leaf's last pass takes documents in order of a seeded hash of doc_id and
    text as long as its budget lasts; the one that crosses the budget comes in
    if that brings the leaf nearer to it. Rows equal in both stand or fall
    together. Texts without tokens cost nothing and come with
    every pass. NULL in lang or source is a leaf of its own. Other columns of
    ``docs`` are kept.
    """
    domain, tokens = content_domain() if domain is None else domain, word_tokens() if tokens is None else tokens
    folder = shared_folder(docs.sparkSession, "mixture")
    identity = F.xxhash64("doc_id", "text")
    rows = stored(docs.select(domain.alias("domain"), "lang", "source", identity.alias("key"), tokens.cast("long").alias("tokens")), folder, "lengths")
    leaves = stored(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), folder, "leaves")
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = budgets(leaves, weights or {}, total, epochs)
    passes = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 1e-6) / F.col("tokens"))).otherwise(1)
    plan = stored(given.select(*LEVELS, passes.cast("int").alias("passes"), (F.col("budget") + 1e-6 - passes * F.col("tokens")).alias("rest")), folder, "passes")

    # Where each leaf's last pass ends: first the range of the order, then the row in it.
    place = F.xxhash64(F.lit(seed), "passes", "key")
    placed = _joined(rows, plan, list(LEVELS)).withColumn("place", place).withColumn("range", F.floor(F.col("place") / (2**64 // RANGES)))
    sizes = placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    up_to = Window.partitionBy(*LEVELS).orderBy("range")
    over = sizes.withColumn("sum", F.sum("tokens").over(up_to)).filter("sum > rest")
    ends = stored(over.groupBy(*LEVELS).agg(F.min(F.struct("range", (F.col("rest") - F.col("sum") + F.col("tokens")).alias("left"))).alias("end")).select(*LEVELS, "end.*"), folder, "ends")
    last = _joined(placed, ends, [*LEVELS, "range"]).withColumn("sum", F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place")))
    fits = F.col("sum") <= F.col("left")
    crossing = last.groupBy(*LEVELS, "left").agg(F.coalesce(F.max(F.when(fits, F.col("sum"))), F.lit(0)).alias("before"), F.min(F.when(~fits, F.struct("place", "sum"))).alias("next"))
    nearer = F.col("next.sum") - F.col("left") < F.col("left") - F.col("before")
    first_out = crossing.select(*LEVELS, (F.col("next.place") + nearer.cast("int")).alias("stop"))
    cuts = stored(_joined(plan, first_out, list(LEVELS), "left").select(*LEVELS, "passes", "stop"), folder, "cuts")

    leaf = cuts.withColumnsRenamed({"domain": "_domain", "passes": "_passes", "stop": "_stop"})
    found = _joined(docs.withColumn("_domain", domain), leaf, ["_domain", "lang", "source"]).drop("_domain")
    taken = F.col("_passes") + F.coalesce(F.xxhash64(F.lit(seed), "_passes", identity) < F.col("_stop"), F.lit(True)).cast("int")
    copies = F.when(taken > 0, F.sequence(F.lit(0), taken - 1))
    return found.withColumn("_epoch", F.explode(copies)).drop("_passes", "_stop")
