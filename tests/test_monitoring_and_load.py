"""Log-line metrics and load-request validation on hand-made rows, including odd ones."""

import datetime as dt
from tidemark.operators import load as L
from tidemark.operators import monitor as M
from tidemark.plans import monitoring as MP

TS = dt.datetime(2026, 3, 2, 10, 0, 5)


def _logs(spark, messages, service="replica-sink", resource="run_revision"):
    rows = [(f"id{i}", TS + dt.timedelta(seconds=i), resource, service, "INFO", m)
            for i, m in enumerate(messages)]
    return spark.createDataFrame(
        rows, "insert_id string, ts timestamp, resource_type string, service_name string, "
              "severity string, message string")


def test_metric_lines(spark):
    # Log messages below are made up for the test.
    messages = [
        "MIGRATION_METRIC: doc_count source=live op=WRITE",
        "MIGRATION_METRIC: lag_ms source=live lag=12",
        "MIGRATION_METRIC: lag_ms source=live lag=12ms",
        "MIGRATION_METRIC: lag_ms source=live lag=-40",
        "MIGRATION_METRIC: potential_lag_ms source=backfill lag=7",
        "migration_metric: doc_count source=live op=WRITE",
        "MIGRATION_METRIC: doc_count source= op=",
        "Traceback (most recent call last):\n  File x\nMIGRATION_METRIC: doc_count source=live op=DELETE\n",
        "MIGRATION_METRIC: lag_ms source=live lag=",
    ]
    got = {r.insert_id: (r.metric, r.origin, r.op, r.value)
           for r in M.extract_log_metrics(_logs(spark, messages)).collect()}
    assert got == {
        "id0": ("doc_count", "live", "WRITE", 1),
        "id1": ("lag_ms", "live", None, 12),
        "id2": ("lag_ms", "live", None, 12),
        "id3": ("lag_ms", "live", None, None),
        "id4": ("potential_lag_ms", "backfill", None, 7),
        "id6": ("doc_count", None, None, 1),
        "id7": ("doc_count", "live", "DELETE", 1),
        "id8": ("lag_ms", "live", None, None),
    }
    assert M.extract_log_metrics(_logs(spark, messages[:1], service="replica-sink-canary")).count() == 0


def test_lag_distribution_and_activity(spark):
    messages = [f"MIGRATION_METRIC: lag_ms source=live lag={v}" for v in (5, 15, 1_000_000_001)]
    points = M.extract_log_metrics(_logs(spark, messages))
    r = M.lag_distribution(points).first()
    assert (r.n, r.min_value, r.max_value, r.underflow, r.bucket_0, r.overflow) == (3, 5, 1_000_000_001, 0, 2, 1)
    counts = M.extract_log_metrics(_logs(spark, ["MIGRATION_METRIC: doc_count source=live op=WRITE"]))
    a = M.replication_activity(counts, "2026-03-02 10:03:00").first()
    assert (a.reporting, a.drained) == (True, True)
    a = M.replication_activity(counts, "2026-03-02 10:01:00").first()
    assert (a.reporting, a.drained) == (True, False)


def _requests(spark, bodies):
    return spark.createDataFrame([(i, 60_000_000_000 * i, b) for i, b in enumerate(bodies)],
                                 "request_id long, request_ns long, body string")


def test_request_validation(spark):
    bodies = [
        "a=insert\nb=update\nc=delete",
        "  \n\t a=insert=\n",          # surrounding white space; trailing '=' part dropped
        "",                              # empty
        "   \n  ",                       # blank
        "a=insert\nb=Insert",            # mis-cased op
        "a=insert\nb",                   # missing '='
        "a=b=insert",                    # extra '='
        "a=insert \nb=delete",           # trailing space in the op
        "a=",                            # only an id
        "a=update\n\nb=delete",          # empty line
    ]
    got = {r.request_id: (r.reason, r.bad_line, r.line) for r in L.rejected_requests(_requests(spark, bodies)).collect()}
    assert got == {
        2: ("empty_body", None, None), 3: ("empty_body", None, None),
        4: ("bad_op", 2, "b=Insert"), 5: ("bad_format", 2, "b"), 6: ("bad_format", 1, "a=b=insert"),
        7: ("bad_op", 1, "a=insert "), 8: ("bad_format", 1, "a="), 9: ("bad_format", 2, ""),
    }
    muts = L.ingest_requests(_requests(spark, bodies), "root/load_test_data/").collect()
    assert sorted((m.request_id, m.line_no, m.name, m.op, m.deleted) for m in muts) == [
        (0, 1, "root/load_test_data/a", "insert", False), (0, 2, "root/load_test_data/b", "update", False),
        (0, 3, "root/load_test_data/c", "delete", True), (1, 1, "root/load_test_data/a", "insert", False)]
    final = {r.name: (r.last_request_id, r.last_op) for r in L.final_documents(
        L.ingest_requests(_requests(spark, bodies), "r/")).collect()}
    assert final == {"r/a": (1, "insert"), "r/b": (0, "update")}


def _samples(spark, rows):
    return spark.createDataFrame(
        [(TS + dt.timedelta(seconds=s), metric, series, job, "prod-db", float(v))
         for s, metric, series, job, v in rows],
        "ts timestamp, metric string, series string, job_name string, database_id string, "
        "value double")


def test_counter_throughput(spark):
    write, noop = "backfill/doc_count_write", "backfill/doc_count_noop_write"
    rows = [
        # worker a: 10 -> 30 -> restart to 5 -> 25 adds 20 + 5 + 20
        (0, write, "a", "migrationbackfill-1", 10), (10, write, "a", "migrationbackfill-1", 30),
        (20, write, "a", "migrationbackfill-1", 5), (30, write, "a", "migrationbackfill-1", 25),
        # worker b: a single sample adds nothing but still opens the run
        (-10, write, "b", "migrationbackfill-2", 99),
        # same series name under the no-op metric: counted apart
        (0, noop, "a", "migrationbackfill-1", 1), (40, noop, "a", "migrationbackfill-1", 4),
        # another job and a database metric: ignored
        (0, write, "c", "nightly-export-1", 0), (90, write, "c", "nightly-export-1", 500),
        (95, "db/write_ops_count", "prod-db", None, 7),
    ]
    got = {r.metric: (r.seconds, r.total, r.per_second)
           for r in M.counter_throughput(_samples(spark, rows)).collect()}
    assert got == {write: (50.0, 45.0, 0.9), noop: (50.0, 3.0, 0.06)}
    inc = M.counter_increase(_samples(spark, rows))
    assert sum(r.written for r in inc.collect()) == 45.0
    only_one = M.counter_throughput(_samples(spark, rows[4:5])).collect()
    assert {(r.metric, r.seconds, r.total, r.per_second) for r in only_one} == {
        (write, 0.0, 0.0, None), (noop, 0.0, 0.0, None)}


def test_backfill_progress_on_a_stream(spark, tmp_path):
    write = "backfill/doc_count_write"
    first = [(0, write, "a", "migrationbackfill-1", 10), (10, write, "a", "migrationbackfill-1", 30),
             (20, write, "b", "migrationbackfill-1", 5), (70, write, "a", "migrationbackfill-1", 40)]
    later = [(7200, write, "a", "migrationbackfill-1", 50)]  # moves the watermark past the first minutes
    folder = f"{tmp_path}/samples"
    for rows in (first, later):
        _samples(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(_samples(spark, first).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    query = (M.backfill_progress(stream.withWatermark("ts", "1 minute")).writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
             .trigger(availableNow=True).format("parquet").start(f"{tmp_path}/result"))
    query.awaitTermination()
    got = {(r.window_start.minute, r.value) for r in spark.read.parquet(f"{tmp_path}/result").collect()}
    assert got == {(0, 25.0), (1, 40.0)}
    batch = {(r.window_start.hour, r.window_start.minute, r.value) for r in M.backfill_progress(_samples(spark, first + later)).collect()}
    assert batch == {(10, 0, 25.0), (10, 1, 40.0), (12, 0, 50.0)}


def test_approximate_percentiles_keep_their_rank_error(spark, tmp_path):
    # Log messages below are made up for the test.
    values = [(i * 7919) % 3000 for i in range(3000)]  # every value from 0 to 2999 once
    messages = [f"MIGRATION_METRIC: lag_ms source=live lag={v}" for v in values]
    _logs(spark, messages).repartition(5).write.parquet(f"{tmp_path}/function_logs.parquet")
    accuracy = 100
    row, = MP.approx_lag_percentiles(spark, str(tmp_path), accuracy=accuracy).collect()
    assert row.n == 3000
    for share, found in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert abs(found + 1 - share * 3000) <= 3000 / accuracy + 1
