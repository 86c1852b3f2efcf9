"""Connected components of a link table, by alternating stars (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``links`` (a, b).

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them. The number of rounds grows with the logarithm of the
    longest chain, and no node's neighbours are gathered. Without links the
    result is empty.
    """
    def signature(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def both_ways(df: DataFrame, *ends: tuple[str, str]) -> DataFrame:
        """A row ``a``, ``b`` for each two columns of a row."""
        rows = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ends])
        return df.select(F.explode(rows).alias("link")).select("link.a", "link.b")

    near = Window.partitionBy("a")
    links, before, now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), None, ()
    while now != before:
        larger = (both_ways(links, ("a", "b"), ("b", "a")).withColumn("least", F.least("a", F.min("b").over(near))).where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")))
        smaller = both_ways(larger.withColumn("least", F.min("b").over(near)), ("a", "least"), ("b", "least"))
        links = materialize(smaller.where("a <> b").distinct(), "links")
        before, now = now, signature(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``root``; see :func:`connected`) after ``links`` (a, b) between them and to further nodes.

    Only the roots are connected anew, so the work grows with the links and not with the size of the groups.
    """
    for side in ("a", "b"):
        roots = groups.select(F.col("node").alias(side), F.col("root").alias("top"))
        links = links.join(roots, side, "left").withColumn(side, F.coalesce("top", side)).drop("top")
    over = connected(links).select(F.col("node").alias("root"), F.col("root").alias("top"))
    # What has no group here was alone until now.
    return materialize(groups.join(over, "root", "full").select(F.coalesce("node", "root").alias("node"), F.coalesce("top", "root").alias("root")), "groups")
