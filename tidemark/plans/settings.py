"""Facts of one migration run, shared by the jobs in ``tidemark.plans``.

Library operators take every one of these as a parameter; the jobs bundle them
so that a run is described in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from tidemark.functions import hashing as H
from tidemark.functions.names import JOURNAL_MARKER, database_root


@dataclass(frozen=True)
class MigrationRun:
    source_project: str = "src-proj-41"
    source_database: str = "prod-db"
    destination_project: str = "dst-proj-07"
    destination_database: str = "replica-db"
    # Sync start (cutoff) 2026-03-02T06:00:00Z and backfill read 06:02:00Z, in ns.
    cutoff_ns: int = 1772431200000000000
    backfill_arrival_ns: int = 1772431320000000000
    journal_marker: str = JOURNAL_MARKER
    shards: int = 100
    # Typed columns that hold a reference and a geo point.
    hints: H.ValueHints = field(default_factory=lambda: H.ValueHints(
        references=frozenset({"owner"}), geo_points=frozenset({"location"})))
    # Arrival-order segment length of the skew-splitting scans.
    segment_ns: int = 1_000_000_000

    @property
    def source_root(self) -> str:
        return database_root(self.source_project, self.source_database)

    @property
    def destination_root(self) -> str:
        return database_root(self.destination_project, self.destination_database)

    def fields_schema(self, df: DataFrame, column: str = "fields") -> T.StructType:
        """Schema of a (possibly nested) struct column."""
        dt = df.schema
        for part in column.split("."):
            dt = dt[part].dataType
        return dt

    def content_hash(self, df: DataFrame, column: str = "fields") -> Column:
        """Verifier fingerprint of a typed fields column of ``df``."""
        from pyspark.sql import functions as F
        return H.fingerprint(F.col(column), self.fields_schema(df, column), self.hints)


RUN = MigrationRun()
