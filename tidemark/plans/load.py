"""Load-traffic jobs over ``op_requests``.

Each public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import load as L
from tidemark.plans.settings import RUN, MigrationRun
from tidemark.sources.tables import read_table

LOAD_COLLECTION = "load_test_data"


def _collection_root(run: MigrationRun) -> str:
    return f"{run.source_root}{LOAD_COLLECTION}/"


def load_request_ingest(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Mutations of accepted load requests; a bad line rejects its whole request."""
    return L.ingest_requests(read_table(spark, folder, "op_requests"), _collection_root(run))


def rejected_requests(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Rejected load requests with the first reason (quarantine of the ingest)."""
    return L.rejected_requests(read_table(spark, folder, "op_requests"))


def load_final_documents(spark: SparkSession, folder: str, run: MigrationRun = RUN) -> DataFrame:
    """Final state of the load collection after all accepted requests in time order."""
    return L.final_documents(load_request_ingest(spark, folder, run))


def load_ops_mix_per_minute(spark: SparkSession, folder: str, run: MigrationRun = RUN
                            ) -> DataFrame:
    """Accepted operations per minute and op, with their share of the minute."""
    return L.ops_mix_per_window(load_request_ingest(spark, folder, run))
