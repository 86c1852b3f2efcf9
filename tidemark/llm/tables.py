"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work location and read it back.

    This cuts the lineage: later steps, and tasks repeated after the loss of an
    executor, start from the files instead of computing ``df`` again.
    """
    path = work_location(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``materialize`` whose files are deleted at the end of the block.

    Results that outlive the block must be written elsewhere.
    """
    root = work_location(spark, job)

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    try:
        yield keep
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def hashed_sample(df: DataFrame, most: int, *columns: str) -> DataFrame:
    """Nearly ``most`` rows of ``df``, and never more, chosen by a hash of ``columns``; all rows if there are no more.

    Each row is judged where it is read, so the tasks together pass on about
    ``most`` rows however many they are.
    """
    total = df.count()
    if total <= most:
        return df
    # Four standard deviations below the limit, so that it cuts rows off only where very many are equal.
    level = int((most - 4 * most ** 0.5) / total * (1 << 53))
    return df.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) < max(level, 0)).limit(most)


def fresh_name(prefix: str, taken: list[str]) -> str:
    """A column name that no input column has, whatever its case."""
    used = {c.lower() for c in taken}
    name = prefix
    while name.lower() in used:
        name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    return name
