"""Streams equal their batch definitions, across micro-batches and restarts."""

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import models
from tidemark.operators import monitor as M
from tidemark.operators import replicate as R
from tidemark.plans import live, replication
from tidemark.session import work_location
from tidemark.sources.tables import read_change_feed, read_table, table_path
from tidemark.streaming import hwm_state as HS


def _split_feed(folder: str, parts: int) -> list[str]:
    """The feed in arrival order, cut into ``parts`` files (delivery batches)."""
    table = pq.read_table(table_path(folder, "change_feed")).sort_by("arrival_ns")
    out = tempfile.mkdtemp(prefix="tidemark-feed-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_live_replication_survives_a_restart(spark, odd):
    files = _split_feed(odd, 4)
    feed_dir = tempfile.mkdtemp(prefix="tidemark-feed-in-")
    location = work_location(spark, "live-restart-test")
    for f in files[:2]:
        shutil.copy(f, feed_dir)
    live.run_live_replication(spark, odd, location, max_files_per_trigger=1, feed_location=feed_dir,
                              compact_every=3)
    for f in files[2:]:
        shutil.copy(f, feed_dir)
    state = live.run_live_replication(spark, odd, location, max_files_per_trigger=1,
                                      feed_location=feed_dir, compact_every=3)
    assert len(state.committed_batches()) == 4
    assert os.path.isdir(os.path.join(state.location, "bases", "covered=2"))
    docs = R.rekey(state.documents(), models.DEST_ROOT)
    from tidemark.plans.settings import RUN
    got = {r.name: r.content_hash for r in docs.select("name", RUN.content_hash(docs).alias("h"))
           .withColumnRenamed("h", "content_hash").collect()}
    assert got == models.live_replication(odd)
    outcomes = state.outcomes()
    assert outcomes.count() == outcomes.select("event_id").distinct().count()


def test_hwm_stream_equals_batch_labelling(spark, odd):
    files = _split_feed(odd, 3)
    feed_dir = os.path.dirname(files[0])
    location = work_location(spark, "hwm-stream-test")
    muts = HS.live_mutations(read_change_feed(spark, feed_dir, stream=True, max_files_per_trigger=1),
                             "prod-db", models.CUTOFF_NS)
    labelled = HS.hwm_filter_stream(muts, read_table(spark, odd, "hwm_journal"))
    out = os.path.join(location, "out")
    query = (labelled.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(location, "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = {r.event_id: r.op for r in spark.read.parquet(out).collect()}
    batch = replication.classify_live_changes(spark, odd).where(F.col("op") != "NOOP_TIMEDELAY")
    assert got == {r.event_id: r.op for r in batch.collect()}


def test_sliding_rates_equal_batch(spark, odd):
    streamed = {(r.window_start, r.op): r.ops_per_second for r in live.live_ops_sliding(spark, odd).collect()}
    points = M.extract_log_metrics(read_table(spark, odd, "function_logs"))
    batch = {(r.window_start, r.op): r.ops_per_second
             for r in M.ops_per_second(points, "5 minutes", "1 minute").collect()}
    assert streamed == batch


def test_hourly_replication_resumes(spark, odd):
    location = work_location(spark, "hourly-test")
    first = sorted(map(tuple, live.hourly_incremental_replication(spark, odd, location=location).collect()))
    outcomes = os.path.join(location, "state", "outcomes")
    batches = sorted(os.listdir(outcomes))
    for b in batches[-2:]:  # pretend the run stopped before its last two hours
        shutil.rmtree(os.path.join(outcomes, b))
    again = sorted(map(tuple, live.hourly_incremental_replication(spark, odd, location=location).collect()))
    assert again == first


def test_hourly_replication_compaction_keeps_counts(spark, odd):
    plain = live.hourly_incremental_replication(spark, odd, compact_every=0)
    location = work_location(spark, "hourly-compacted")
    compacted = live.hourly_incremental_replication(spark, odd, location=location, compact_every=3)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, plain.collect()))
    assert os.listdir(os.path.join(location, "state", "bases"))


def _events_frame(spark, rows):
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("event_id", T.StringType()), T.StructField("event_ns", T.LongType()),
        T.StructField("first_arrival_ns", T.LongType()), T.StructField("deliveries", T.LongType()),
        T.StructField("name", T.StringType()), T.StructField("is_delete", T.BooleanType()),
        T.StructField("fields", T.StructType([T.StructField("stage", T.StringType())]))])
    return spark.createDataFrame(rows, schema)


def test_rebatching_and_replay_give_the_same_state(spark):
    """Batches of any size, and a replayed batch, end in the state one batch gives."""
    import random
    from tidemark.streaming.replication import ReplicationState, initial_state
    rng = random.Random(7)
    names = [f"projects/p/databases/d/documents/c/{k}" for k in "abcde"]
    rows = []
    for i in range(60):
        deleted = rng.random() < 0.25
        rows.append((f"e{i:03d}", rng.randint(1, 40) * 1_000_000_000 + i, i * 1_000_000_000, 1,
                     rng.choice(names), deleted, None if deleted else {"stage": f"s{i}"}))
    cutoff = 5_000_000_000
    journal = spark.createDataFrame([(models.journal_key(names[0]), 30_000_000_000),
                                     (models.journal_key(names[1]), None)], "journal_key string, hwm_ns long")

    def run(cuts, replay=None):
        state = ReplicationState(spark, work_location(spark, "rebatch"), ["fields"], 2_000_000_000)
        state.bootstrap(initial_state(None, journal, ["fields"]))
        bounds = [0, *cuts, len(rows)]
        for b, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            state.apply_events(_events_frame(spark, rows[lo:hi]), b, cutoff)
            if b == replay:
                state.apply_events(_events_frame(spark, rows[lo:hi]), b, cutoff)
        docs = {r.name: r.fields.stage for r in state.documents().collect()}
        ops = {r.event_id: r.op for r in state.outcomes().collect()}
        return docs, ops

    one = run([])
    assert run([7, 20, 21, 45]) == one
    assert run([30], replay=0) == one
    seq, hwm = {}, {names[0]: 30_000_000_000}
    for eid, v, _, _, n, d, f in rows:
        if v <= cutoff:
            assert one[1][eid] == "NOOP_TIMEDELAY"
            continue
        applies = v > hwm.get(n, 0)
        assert one[1][eid] == (("DELETE" if d else "WRITE") if applies else ("NOOP_DELETE" if d else "NOOP_WRITE"))
        if applies:
            hwm[n] = v
            seq[n] = None if d else f["stage"]
    assert one[0] == {n: s for n, s in seq.items() if s is not None}


def test_seeded_keyed_state_gives_the_same_labels(spark, tiny):
    """The transformWithState variant, journal loaded as initial state, labels alike."""
    location = work_location(spark, "hwm-seeded-test")
    deliveries = read_change_feed(spark, table_path(tiny, "change_feed"), stream=True)
    muts = HS.live_mutations(deliveries, "prod-db", models.CUTOFF_NS)
    labelled = HS.hwm_filter_stream_seeded(muts, read_table(spark, tiny, "hwm_journal"))
    out = os.path.join(location, "out")
    query = (labelled.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(location, "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = {r.event_id: r.op for r in spark.read.parquet(out).collect()}
    assert got == {r.event_id: r.op for r in live.hwm_filter_stream(spark, tiny).collect()}


def test_keyed_state_and_sliding_rates_resume_after_a_stop(spark, odd):
    from tidemark.sources.tables import read_stream_like
    from tidemark.streaming import monitoring as SM
    files = _split_feed(odd, 4)
    feed_dir = tempfile.mkdtemp(prefix="tidemark-feed-in-")
    location = work_location(spark, "hwm-restart-test")
    out = os.path.join(location, "out")

    def run_once():
        muts = HS.live_mutations(read_change_feed(spark, feed_dir, stream=True, max_files_per_trigger=1),
                                 "prod-db", models.CUTOFF_NS)
        labelled = HS.hwm_filter_stream(muts, read_table(spark, odd, "hwm_journal"))
        (labelled.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(location, "ck"))
         .trigger(availableNow=True).start().awaitTermination())

    for f in files[:2]:
        shutil.copy(f, feed_dir)
    run_once()
    for f in files[2:]:
        shutil.copy(f, feed_dir)
    run_once()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == len({r.event_id for r in rows})
    batch = replication.classify_live_changes(spark, odd).where(F.col("op") != "NOOP_TIMEDELAY")
    assert {r.event_id: r.op for r in rows} == {r.event_id: r.op for r in batch.collect()}

    # Sliding rates: the log table cut in two, streamed, stopped and resumed.
    logs = pq.read_table(table_path(odd, "function_logs")).sort_by("ts")
    logs_dir = tempfile.mkdtemp(prefix="tidemark-logs-")
    half = logs.num_rows // 2
    pq.write_table(logs.slice(0, half), os.path.join(logs_dir, "part-000.parquet"))
    result, ck = os.path.join(location, "rates"), os.path.join(location, "rates-ck")
    SM.sliding_ops_stream(read_stream_like(spark, logs_dir), result, ck).awaitTermination()
    pq.write_table(logs.slice(half), os.path.join(logs_dir, "part-001.parquet"))
    SM.sliding_ops_stream(read_stream_like(spark, logs_dir), result, ck).awaitTermination()
    streamed = {(r.window_start, r.op): r.ops_per_second
                for r in SM.ops_per_second_from(spark.read.parquet(result)).collect()}
    assert streamed == {(r.window_start, r.op): r.ops_per_second
                        for r in live.live_ops_sliding(spark, odd).collect()}


def _shuffled_feed(folder: str, order: str, parts: int) -> str:
    """The feed cut into files by arrival, with the rows of each file in another order."""
    out = tempfile.mkdtemp(prefix="tidemark-feed-")
    for i, path in enumerate(_split_feed(folder, parts)):
        table = pq.read_table(path)
        rows = list(range(table.num_rows))
        rows.reverse() if order == "reversed" else random.Random(5).shuffle(rows)
        pq.write_table(table.take(rows), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


@pytest.mark.parametrize("order, parts", [("reversed", 1), ("shuffled", 1), ("reversed", 3)])
def test_streams_label_by_first_arrival_whatever_the_row_order(spark, odd, order, parts):
    feed = _shuffled_feed(odd, order, parts)
    expected = {r.event_id: (r.op, r.hwm_before) for r in replication.classify_live_changes(spark, odd).collect()}
    marks = live.run_hwm_stream(spark, odd, work_location(spark, "order-test"), max_files_per_trigger=1, feed_location=feed)
    got = marks.collect()
    assert len(got) == len({r.event_id for r in got})
    assert {r.event_id: (r.op, r.hwm_before) for r in got} == {k: v for k, v in expected.items() if v[0] != "NOOP_TIMEDELAY"}
    state = live.run_live_replication(spark, odd, work_location(spark, "order-test"), max_files_per_trigger=1, feed_location=feed)
    assert {r.event_id: (r.op, r.hwm_before) for r in state.outcomes().collect()} == expected


def test_hourly_replication_leaves_the_documents_of_the_stream(spark, odd):
    from tidemark.plans.settings import RUN
    state = live.run_hourly_replication(spark, odd, work_location(spark, "hourly-docs"))
    docs = R.rekey(state.documents(), models.DEST_ROOT)
    got = {r.name: r.h for r in docs.select("name", RUN.content_hash(docs).alias("h")).collect()}
    assert got == models.live_replication(odd)
