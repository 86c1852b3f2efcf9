"""Jobs on the contents of documents: moving references to the new database, and a census of field types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import hashing as H
from tidemark.functions import tagged as TG
from tidemark.operators import replicate as R
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.session import work_location
from tidemark.sources.tables import read_table, store


def relink_typed(docs: DataFrame, references: list[str], old: str, new: str) -> DataFrame:
    """``docs`` with the prefix ``old`` of the top-level ``references`` fields replaced by ``new``, and the number ``relinked``."""
    fields, changed = F.col("fields"), F.lit(0).cast("bigint")
    for name in references:
        value = F.col("fields").getField(name)
        moved = F.coalesce(value.startswith(old), F.lit(False))
        fields = fields.withField(name, F.when(moved, F.concat(F.lit(new), F.substring(value, len(old) + 1, 1 << 30))).otherwise(value))
        changed = changed + moved.cast("bigint")
    return docs.withColumn("relinked", changed).withColumn("fields", fields)


def relink_references(spark: SparkSession, folder: str, run: MigrationRun = RUN, location: str | None = None) -> DataFrame:
    """Point references inside the migrated documents at the destination database.

    Writes the documents to ``typed`` and ``tagged`` below ``location``, a new folder, and returns
    for each one the number of references changed and its content hash afterwards.
    """
    location = location or work_location(spark, "relink")
    old, new = run.source_root, run.destination_root
    typed = relink_typed(R.well_formed(read_table(spark, folder, "dest_docs")), sorted(run.hints.references), old, new)
    typed = store(typed, os.path.join(location, "typed"))
    tagged = R.well_formed(read_table(spark, folder, "tagged_docs")).where(F.col("side") == "destination")
    tagged = tagged.withColumn("r", TG.relinked(F.col("body"), old, new))
    tagged = tagged.withColumn("body", F.col("r.body")).withColumn("relinked", F.col("r.relinked")).drop("r")
    tagged = store(tagged, os.path.join(location, "tagged"))
    digest = H.hex_without_leading_zeros(TG.tagged_digests(F.col("body"))["digest"])
    return (typed.select(F.lit("typed").alias("form"), "name", "relinked", run.content_hash(typed).alias("content_hash"))
            .unionByName(tagged.select(F.lit("tagged").alias("form"), "name", "relinked", digest.alias("content_hash"))))


def schema_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and value type of the schemaless documents, with the number of documents on each side that have it."""
    found = read_table(spark, folder, "tagged_docs").select("side", F.explode(TG.field_types(F.col("body"))).alias("f"))
    return found.groupBy("f.field", "f.type").agg(*[F.count(F.when(F.col("side") == side, 1)).alias(count)
                                                    for side, count in (("source", "src_docs"), ("destination", "dst_docs"))])
