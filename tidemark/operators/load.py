"""Load traffic: request bodies of ``<doc id>=<op>`` lines turned into mutations.

A request is validated as a whole: its body is trimmed (every character up to
U+0020 at either end), an empty body is rejected, and each line must split at
``=`` into exactly two parts - trailing empty parts dropped, so ``a=insert=``
is valid and ``a=`` is not - with an op of exactly ``insert``, ``update`` or
``delete``. One bad line rejects the request. Validation runs per row with
array functions, so no request is ever grouped or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import ns_to_timestamp

OPS = ("insert", "update", "delete")


def _parts(line: Column) -> Column:
    return F.split(F.regexp_replace(line, "=+\\z", ""), "=")


def _line_problem(line: Column) -> Column:
    parts = _parts(line)
    return (F.when(F.size(parts) != 2, F.lit("bad_format"))
            .when(~F.try_element_at(parts, F.lit(2)).isin(*OPS), F.lit("bad_op")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``lines`` (array), ``reason``, ``bad_line`` and ``line`` (null for accepted requests)."""
    trimmed = F.regexp_replace(F.col("body"), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
    checked = (requests.withColumn("_body", trimmed)
               .withColumn("lines", F.when(F.col("_body") != "", F.split(F.col("_body"), "\n")))
               .withColumn("_problems", F.transform("lines", _line_problem))
               .withColumn("_first", F.array_position(
                   F.transform("_problems", lambda p: p.isNotNull()), F.lit(True)).cast("int")))
    empty = F.col("lines").isNull()
    bad = F.col("_first") > 0
    return checked.select(
        *requests.columns, "lines",
        F.when(empty, F.lit("empty_body"))
        .when(bad, F.element_at("_problems", F.col("_first"))).alias("reason"),
        F.when(~empty & bad, F.col("_first")).alias("bad_line"),
        F.when(~empty & bad, F.element_at("lines", F.col("_first"))).alias("line"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Rejected requests with the first reason and the offending line."""
    return (validate_requests(requests).where(F.col("reason").isNotNull())
            .select("request_id", "reason", "bad_line", "line"))


def ingest_requests(requests: DataFrame, collection_root: str) -> DataFrame:
    """Mutations of the accepted requests, one per line (insert and update both replace)."""
    ok = validate_requests(requests).where(F.col("reason").isNull())
    lines = ok.select("request_id", "request_ns", F.posexplode("lines").alias("_pos", "_line"))
    parts = _parts(F.col("_line"))
    return lines.select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.concat(F.lit(collection_root), F.element_at(parts, 1)).alias("name"),
        F.element_at(parts, 2).alias("op"), (F.element_at(parts, 2) == "delete").alias("deleted"),
        F.col("request_ns").alias("version_ns"))


def final_documents(muts: DataFrame) -> DataFrame:
    """Per name the last mutation in (request time, request id, line) order; deletes remove."""
    last = F.max_by(F.struct("request_id", "op"), F.struct("version_ns", "request_id", "line_no"))
    return (muts.groupBy("name").agg(last.alias("l"))
            .where(F.col("l.op") != "delete")
            .select("name", F.col("l.request_id").alias("last_request_id"),
                    F.col("l.op").alias("last_op")))


def ops_mix_per_window(muts: DataFrame, window: str = "1 minute") -> DataFrame:
    """Accepted operations per window and op, with each op's share of the window."""
    counts = (muts.groupBy(F.window(ns_to_timestamp(F.col("version_ns")), window).alias("w"), "op")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "op", "n"))
    per_window = Window.partitionBy("window_start")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_window))
