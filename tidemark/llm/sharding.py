"""Stable assignment of rows to shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone. When
shards are appended, only the rows that the new shards need move, and they move
only into those (Lamping and Veach, 2014). No table of ring positions is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import fresh_name
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each unsigned 64-bit key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    at = np.zeros(len(keys), np.int64)
    while len(moving):
        shard[moving] = at
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        at = ((shard[moving] + 1) * step).astype(np.int64)
        moving, at = moving[at < shards], at[at < shards]
    return shard.astype(np.int32)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard number of a key of any type (a null key is a key like any other)."""
    @F.pandas_udf("int")
    def shard_of(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy(np.int64).view(np.uint64), shards))
    return shard_of(F.xxhash64(key))


def shard_rows(df: DataFrame, key: str, shards: int, spread: int = 512) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Slots are numbered in ``spread`` parts of each shard, chosen by a hash of
    the whole row: a small table of part sizes gives each part its first slot,
    so no task sorts a whole shard, even where one key has many rows. Rows
    equal in every column share a part and are numbered in any order. An empty
    table gives an empty result. Columns named ``shard`` or ``slot`` are
    replaced.
    """
    rows = df.drop("shard", "slot")
    part = fresh_name("part", rows.columns)
    start = fresh_name("start", rows.columns)
    content = [F.col(f"`{c}`") for c in rows.columns]
    rows = (rows.withColumn("shard", jump_shard(F.col(f"`{key}`"), shards))
            .withColumn(part, F.pmod(F.xxhash64(*content), F.lit(spread)).cast("int")))
    sizes = rows.groupBy("shard", part).count()
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(start))
    within = Window.partitionBy("shard", part).orderBy(F.col(f"`{key}`"), F.xxhash64(*content))
    return (rows.join(starts, ["shard", part])
            .withColumn("slot", F.col(start) + F.row_number().over(within) - 1)
            .select(*content, "shard", "slot"))
