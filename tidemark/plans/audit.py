"""Audit jobs over a folder of migration tables: write order, explained differences, references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit as A
from tidemark.operators import verify as V
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.session import work_location
from tidemark.sources.tables import read_table, store


def audit_write_order(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Writes of the destination's commit log that replaced a newer version or revived a deleted document."""
    return A.write_order_breaches(A.committed_writes(read_table(spark, folder, "commit_log")), run.segment_ns)


def explain_differences(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Every difference between the databases with its cause and the members that differ.

    A difference is a ``fault`` only if replication in flight does not account for it.
    """
    def side(table: str, label: str) -> DataFrame:
        return V.comparable_documents(read_table(spark, folder, table).select("name", "version_ns", "fields"), label, run.journal_marker)

    docs = side("source_docs", V.SOURCE).unionByName(side("dest_docs", V.DESTINATION))
    schema = run.fields_schema(docs)
    diffs = V.diff_documents(V.typed_digests(docs, schema, run.hints, run.shards)).select("path", "kind")
    diffs = store(diffs, f"{work_location(spark, 'explain')}/diffs")
    return A.explain(diffs, docs, read_table(spark, folder, "hwm_journal"), run.source_root, schema, run.hints)


def broken_references(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """References in migrated documents whose target the destination lacks, and whether the source has it."""
    found = A.broken_references(read_table(spark, folder, "dest_docs"), read_table(spark, folder, "source_docs"), F.col("fields.owner"))
    return found.withColumnRenamed("reference", "owner")
