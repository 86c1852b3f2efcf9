"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells, one for each combination of source, language and
topic. The tokens of the cells are scaled in turn until their sums along each
of the three match its target shares. Documents are then drawn in proportion to
their cell's factor, some more than once, so what is drawn has the target shares
too. Everything is DataFrame operations, so it runs inside the JVM.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import fresh_name, materialize


def topic_of(text: Column) -> Column:
    """A coarse topic from the characters of a text, for tables without a topic column."""
    size = F.greatest(F.length(text), F.lit(1))

    def share(characters: str) -> Column:
        return (size - F.length(F.translate(text, characters, ""))) / size

    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty").when(share("|{}<>=;$#%&*") > 0.02, "markup")
            .when(share("0123456789") > 0.02, "figures").when(F.length(text) < 600, "notes").otherwise("prose"))


# For each column the power of its present shares, or the share of each value.
Targets = dict[str, float | dict[object, float]]


def rake(cells: DataFrame, targets: Targets, rounds: int = 4, tolerance: float = 1e-4) -> DataFrame:
    """Add to each cell the ``weight`` that its ``tokens`` are to be multiplied by.

    ``targets`` gives for each column its target shares by value, or the power to
    which its present shares are raised to get them: 1 keeps them, 0 makes them
    equal. Values without a share get none. Shares of values that have tokens are scaled to add up to 1.

    The fitting goes on until the sums along all columns match their targets within
    ``tolerance``. Some targets cannot be met together, as when a source that is to
    grow has only a language that is to shrink. Once the largest gap hardly falls
    any more, a warning tells it and the weights reached are returned.

    ``cells`` has one row for each combination that occurs, so it is worked on
    in one partition, which spares a shuffle for every sum.
    """
    every = Window.partitionBy()

    def per(column: str):
        return Window.partitionBy(f"`{column}`")

    now = cells.repartition(1).withColumn("fitted", F.col("tokens").cast("double"))
    for i, (column, target) in enumerate(targets.items()):
        own, wanted = F.sum("tokens").over(per(column)), F.lit(0.0)
        if isinstance(target, dict):
            for value, part in target.items():
                wanted = F.when(F.col(f"`{column}`").eqNullSafe(F.lit(value)), float(part)).otherwise(wanted)
        else:
            wanted = F.pow(own.cast("double"), target)
        now = now.withColumn(f"target{i}", F.when(own > 0, wanted).otherwise(0.0))
        once = F.when(F.row_number().over(per(column).orderBy("tokens")) == 1, F.col(f"target{i}")).otherwise(0.0)
        now = now.withColumn("once", once)
        now = now.withColumn(f"target{i}", F.col(f"target{i}") / F.greatest(F.sum("once").over(every), F.lit(1e-300))).drop("once")
    now = materialize(now, "cells")
    gap = None
    while True:
        for _ in range(rounds):
            for i, column in enumerate(targets):
                own = F.sum("fitted").over(per(column))
                now = now.withColumn("fitted", F.when(own > 0, F.col("fitted") * F.col(f"target{i}") / own).otherwise(0.0))
        now = materialize(now.coalesce(1), "cells")
        gaps = now
        for i, column in enumerate(targets):
            gaps = gaps.withColumn(f"gap{i}", F.abs(F.sum("fitted").over(per(column)) - F.col(f"target{i}")))
        last, gap = gap, gaps.agg(F.max(F.greatest(F.lit(0.0), *(F.col(f"gap{i}") for i in range(len(targets)))))).first()[0] or 0
        if gap < tolerance:
            break
        if last is not None and gap > 0.98 * last:
            warnings.warn(f"the target shares cannot all be met: one is missed by {gap:.4f}", stacklevel=2)
            break
    total = F.sum("tokens").over(every)
    return now.withColumn("weight", F.when(F.col("tokens") > 0, F.col("fitted") * total / F.col("tokens")).otherwise(1.0)).select(*cells.columns, "weight")


def draw_probabilities(cells: DataFrame, share: float) -> DataFrame:
    """Add ``probability``, in proportion to ``weight`` and at most 1, so that about ``share`` of the tokens are drawn."""
    first = Window.orderBy(F.desc("weight"), F.xxhash64(*(F.col(f"`{c}`") for c in cells.columns)))
    earlier, rest = first.rowsBetween(Window.unboundedPreceding, -1), first.rowsBetween(0, Window.unboundedFollowing)
    whole = F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    wanted = share * F.sum("tokens").over(Window.partitionBy())
    # Cells before this one are drawn whole; the factor gives the others the rest of the tokens.
    factor = (wanted - whole) / F.greatest(F.sum(F.col("weight") * F.col("tokens")).over(rest), F.lit(1e-300))
    ranked = cells.withColumn("factor", F.greatest(factor, F.lit(0.0)))
    fits = F.when(F.col("factor") * F.col("weight") <= 1, F.col("factor"))
    ranked = ranked.withColumn("factor", F.first(fits, ignorenulls=True).over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return ranked.withColumn("probability", F.least(F.lit(1.0), F.coalesce(F.col("factor") * F.col("weight"), F.lit(1.0)))).drop("factor")


def mix_sources(df: DataFrame, key: str, text: str, targets: Targets, share: float = 0.8, seed: int = 11,
                repeat: bool = True) -> DataFrame:
    """``df`` with ``mix_tokens``, ``mix_weight``, ``mix_probability``, ``mix_draws`` and ``mix_drawn`` for every row.

    ``targets`` names the columns to balance (see ``rake``); nulls in them are
    a value of their own. Tokens are words between white space; null texts have none.
    The draws hold about ``share`` as many tokens as ``df``.

    ``mix_probability`` is ``share`` times the weight. Above 1 it is the expected
    number of draws: its whole part is certain, and the rest is the probability of
    one more. ``mix_draws`` says how often the row is to be taken, ``mix_drawn``
    whether it is at all. A hash of the key and ``seed`` decides, so a repeated run
    draws the same rows, and rows of equal keys are drawn together. Input columns
    with the names of the added ones are replaced.

    Without ``repeat`` no row is drawn more than once. Cells of large weight are then
    drawn whole and others make up the tokens, so the draws only come near the targets.
    """
    rows = df.drop("mix_tokens", "mix_weight", "mix_probability", "mix_draws", "mix_drawn")
    rows = rows.withColumn("mix_tokens", F.coalesce(F.regexp_count(f"`{text}`", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    names = [fresh_name(f"cell{i}", rows.columns) for i in range(len(targets))]
    cells = rows.groupBy(*(F.col(f"`{c}`").alias(n) for c, n in zip(targets, names, strict=True))).agg(F.sum("mix_tokens").alias("tokens"))
    cells = rake(materialize(cells, "cells"), dict(zip(names, targets.values(), strict=True)))
    cells = cells.withColumn("probability", F.col("weight") * share) if repeat else draw_probabilities(cells, share)
    # Read from files of known size: Spark broadcasts the cells if they are small and else joins by shuffling.
    cells = materialize(cells.select(*names, F.col("weight").alias("mix_weight"), F.col("probability").alias("mix_probability")), "cells")
    same = F.lit(True)
    for column, name in zip(targets, names, strict=True):
        same = same & F.col(f"`{column}`").eqNullSafe(F.col(name))
    chance = F.pmod(F.xxhash64(f"`{key}`", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    certain = F.floor("mix_probability")
    draws = certain + (chance < F.col("mix_probability") - certain).cast("long")
    return rows.join(cells, same, "left").drop(*names).withColumn("mix_draws", draws).withColumn("mix_drawn", F.col("mix_draws") > 0)
