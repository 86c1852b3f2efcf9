"""Keyed high-water-mark state on a stream: one mark per document, never expiring.

The state store holds one long per document key (RocksDB, in the query's
checkpoint), seeded from the destination journal. Each micro-batch hands a
key's rows to one function call, which orders them by (arrival, event id) -
rows reach it unsorted and possibly in several chunks - and labels them with
a vectorised running maximum.

A tombstone is just a mark, so it blocks an older change however late that
change arrives; that is why there is no watermark and no TTL here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.functions import names as N
from tidemark.operators import replicate as R
from tidemark.operators.replicate import DELETE, NOOP_DELETE, NOOP_WRITE, WRITE
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

MARK_SCHEMA = T.StructType([T.StructField("hwm_ns", T.LongType())])
LABELLED_SCHEMA = T.StructType([
    T.StructField("journal_key", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("version_ns", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("seq_ns", T.LongType()),
    T.StructField("hwm_before", T.LongType()),
    T.StructField("op", T.StringType()),
])


def label_in_order(rows: pd.DataFrame, mark: int) -> tuple[pd.DataFrame, int]:
    """Label one key's rows against ``mark``; return the rows and the new mark.

    Works on numpy arrays: a stable sort by (seq_ns, event_id), the running
    maximum of the earlier versions, and the outcome per row.
    """
    n = len(rows)
    if n > 1:
        rows = rows.sort_values(["seq_ns", "event_id"], kind="stable")
    versions = rows["version_ns"].to_numpy(dtype=np.int64)
    before = np.full(n, mark, dtype=np.int64)
    if n > 1:
        before[1:] = np.maximum(np.maximum.accumulate(versions[:-1]), mark)
    applies = versions > before
    deleted = rows["deleted"].to_numpy(dtype=bool)
    op = np.where(deleted, np.where(applies, DELETE, NOOP_DELETE),
                  np.where(applies, WRITE, NOOP_WRITE))
    out = pd.DataFrame({
        "journal_key": rows["journal_key"].to_numpy(), "event_id": rows["event_id"].to_numpy(),
        "name": rows["name"].to_numpy(), "version_ns": versions, "deleted": deleted,
        "seq_ns": rows["seq_ns"].to_numpy(dtype=np.int64), "hwm_before": before, "op": op})
    new_mark = max(mark, int(versions.max())) if n else mark
    return out, new_mark


STATE_SCHEMA = T.StructType([T.StructField("hwm_ns", T.LongType())])
INPUT_COLUMNS = ["journal_key", "event_id", "name", "version_ns", "deleted", "seq_ns",
                 "initial_hwm_ns"]


def _label_group(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One key's rows of one micro-batch, labelled against the key's state."""
    parts = list(chunks)
    batch = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    if state.exists:
        mark = int(state.get[0])
    else:
        initial = batch["initial_hwm_ns"].max()
        mark = 0 if pd.isna(initial) else int(initial)
    labelled, new_mark = label_in_order(batch, mark)
    state.update((new_mark,))
    yield labelled


def hwm_filter_stream(muts: DataFrame, journal: DataFrame | None = None) -> DataFrame:
    """Label a stream of mutations with keyed HWM state (append mode, no timeout).

    ``muts`` has ``journal_key``, ``event_id``, ``name``, ``version_ns``,
    ``deleted`` and ``seq_ns`` (one row per event). A key's state starts from
    its ``journal`` mark (null counting as 0), attached by a stream-static
    join that only matters the first time the key is seen; afterwards the
    state store holds the mark. Output: :data:`LABELLED_SCHEMA`.
    """
    rows = muts.select(*INPUT_COLUMNS[:6])
    if journal is not None:
        marks = journal.select("journal_key", F.col("hwm_ns").alias("initial_hwm_ns"))
        rows = rows.join(marks, "journal_key", "left")
    else:
        rows = rows.withColumn("initial_hwm_ns", F.lit(None).cast("bigint"))
    return rows.select(*INPUT_COLUMNS).groupBy("journal_key").applyInPandasWithState(
        _label_group, LABELLED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


class HighWaterMarkProcessor(StatefulProcessor):
    """The same keyed labelling for ``transformWithStateInPandas``, seeded with initial state.

    Loads the journal into the state store once, at the first batch, instead
    of joining it to every micro-batch; each state access is a call to the
    state server, so it suits streams with few keys per batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.mark = handle.getValueState("hwm", MARK_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        value = initialState["hwm_ns"].max()
        self.mark.update((0 if pd.isna(value) else int(value),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        mark = self.mark.get()[0] if self.mark.exists() else 0
        labelled, new_mark = label_in_order(batch, mark)
        self.mark.update((new_mark,))
        yield labelled

    def close(self) -> None:
        pass


def hwm_filter_stream_seeded(muts: DataFrame, journal: DataFrame | None = None) -> DataFrame:
    """:func:`hwm_filter_stream` on ``transformWithStateInPandas`` with the journal as initial state."""
    grouped = muts.select(*INPUT_COLUMNS[:6]).groupBy("journal_key")
    initial = None
    if journal is not None:
        initial = journal.select("journal_key", "hwm_ns").groupBy("journal_key")
    return grouped.transformWithStateInPandas(
        statefulProcessor=HighWaterMarkProcessor(), outputStructType=LABELLED_SCHEMA,
        outputMode="Append", timeMode="None", initialState=initial)


def live_mutations(deliveries: DataFrame, database: str, cutoff_ns: int) -> DataFrame:
    """Stream of live mutations: one per event id, after the sync start, named only."""
    name = R.change_name()
    return (deliveries.where((F.col("database") == database) & F.col("event_ns").isNotNull()
                             & (F.col("event_ns") > F.lit(cutoff_ns)) & name.isNotNull())
            .dropDuplicates(["event_id"])
            .select(F.col("event_id"), name.alias("name"),
                    F.col("event_ns").alias("version_ns"),
                    R.change_is_delete().alias("deleted"), F.col("arrival_ns").alias("seq_ns"))
            .withColumn("journal_key", N.journal_key("name")))
