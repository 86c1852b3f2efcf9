"""Export of a database laid out by collection group, so that one group is read without the others."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import hashing as H
from tidemark.functions import names as N
from tidemark.operators import replicate as R
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.session import work_location
from tidemark.sources.tables import complete_partitions, partition_values, read_table

GROUP = "group_key"


def group_key(collection: Column) -> Column:
    """Folder name of a collection group: safe on every file system, whatever the id holds."""
    return F.coalesce(F.concat(F.lit("g"), F.sha2(collection, 256)), F.lit("none"))


def write_export(docs: DataFrame, location: str) -> str:
    """Write well-formed ``docs`` with all their columns below ``location`` and return the new folder.

    Every export gets a folder of its own (``export=N``), and readers take the newest
    complete one, so a repeated export replaces the last and an unfinished one is never
    read. A group's documents lie in files of their own. Adaptive execution splits
    large groups over tasks and joins small ones.
    """
    spark = docs.sparkSession
    number = max(partition_values(spark, location, "export"), default=0) + 1
    target = os.path.join(location, f"export={number}")
    held = R.well_formed(docs).withColumn("collection_id", N.collection_id(N.relative_path("name")))
    keyed = held.withColumn(GROUP, group_key(F.col("collection_id")))
    keyed.hint("rebalance", GROUP).write.partitionBy(GROUP).parquet(target)
    return target


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """All documents of the newest complete export, with their ``collection_id``."""
    numbers = complete_partitions(spark, location, "export")
    if not numbers:
        raise ValueError(f"no complete export below {location}")
    return spark.read.parquet(os.path.join(location, f"export={numbers[-1]}"))


def read_collection_group(spark: SparkSession, location: str, collection: str) -> DataFrame:
    """The documents of one collection group; no file of another group is read."""
    found = read_export(spark, location).where((F.col(GROUP) == group_key(F.lit(collection))) & (F.col("collection_id") == collection))
    return found.drop(GROUP, "collection_id")


def read_collection_groups(spark: SparkSession, location: str, collections: DataFrame) -> DataFrame:
    """The documents of the groups that ``collections`` (``collection_id``) names, skipping the files of all others."""
    wanted = collections.select(group_key(F.col("collection_id")).alias(GROUP)).distinct()
    return read_export(spark, location).join(wanted, GROUP, "left_semi").drop(GROUP, "collection_id")


def export_collections(spark: SparkSession, folder: str, run: MigrationRun = RUN, location: str | None = None) -> DataFrame:
    """Export the source by collection group and return each group's document count, newest version and checksum."""
    location = location or work_location(spark, "export")
    docs = read_table(spark, folder, "source_docs")
    R.malformed(docs).write.parquet(os.path.join(work_location(spark, "export-quarantine"), "names"))
    write_export(docs, location)
    exported = read_export(spark, location)
    # Digests are columns before they are aggregated: Spark takes no reflective call, as doubles need, inside an aggregate.
    digests = exported.select("collection_id", "version_ns", H.fingerprint_digest(F.col("fields"), run.fields_schema(exported), run.hints).alias("digest"))
    sums = digests.groupBy("collection_id").agg(F.count(F.lit(1)).alias("doc_count"), F.max("version_ns").alias("newest_ns"),
                                                *[F.bit_xor(x).alias(f"x{i}") for i, x in enumerate(H.digest_lanes(F.col("digest")))])
    checksum = H.lanes_to_hex([F.coalesce(f"x{i}", F.lit(0).cast("bigint")) for i in range(H.XOR_LANES)])
    return sums.select("collection_id", "doc_count", "newest_ns", checksum.alias("checksum"))
