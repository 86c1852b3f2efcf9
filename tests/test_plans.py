"""Physical-plan checks: no Python on the typed path, pushed filters, pruned columns."""

import re

from tidemark.plans import monitoring, replication, verification


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_hashing_stays_in_the_jvm(spark, tiny):
    for df in (verification.fingerprint_documents(spark, tiny), verification.shard_checksums(spark, tiny),
               verification.diff_documents(spark, tiny)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_database_filter_reaches_the_scan(spark, tiny):
    plan = _plan(replication.change_feed_intake(spark, tiny))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(database,prod-db\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(event_ns\)", plan)


def _scan_schemas(df) -> list[str]:
    """The columns each file scan of ``df``'s physical plan reads, nested fields included."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [leaves.apply(i).requiredSchema().simpleString() for i in range(leaves.size())]


def test_labelling_reads_names_not_documents(spark, tiny):
    schemas = _scan_schemas(replication.live_outcomes_by_collection(spark, tiny))
    feed_scans = [s for s in schemas if "event_id" in s]
    assert feed_scans
    for s in feed_scans:
        assert "data:struct<value:struct<name:string>,old_value:struct<name:string>>" in s
        assert "fields" not in s


def test_counter_rates_read_only_counter_columns(spark, tiny):
    schemas = _scan_schemas(monitoring.backfill_throughput(spark, tiny))
    assert schemas and all("database_id" not in s for s in schemas)
