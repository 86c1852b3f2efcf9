"""Secret scanning with an incremental ledger of scanned contents.

A text is a version of a path and is known by the SHA-256 of its bytes. The
ledger holds one row for each content and rule version that was scanned, with
the findings. A run scans only contents that the ledger lacks, once each however
many paths hold them, and joins the findings back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import fresh_name
from tidemark.session import ship_with_tasks, work_location

ship_with_tasks(__name__)

# A private key from its first line to its END line. Without one (a text cut off), to the
# last of its base64: after fields such as "Version: 1", lines with one run of it and no
# other word, or long runs parted by spaces, quotes or written-out line breaks.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]|-(?!----BEGIN ))*?-----END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:[^\S\n]*\n[^\S\n]*[A-Za-z-]+:\x20[^\n]*)*(?:[^\S\n]*\n(?=[^\S\n]*\n))?"
    r"(?:[^\S\n]*\n[^A-Za-z0-9+/=\n]{0,16}[A-Za-z0-9+/=]+(?:\\[nrt]|[^A-Za-z0-9/=\n]){0,16}(?=\n|\Z)"
    r"|(?:\\[nrt]|[^A-Za-z0-9/=]){1,16}[A-Za-z0-9+/=]{20,})*"
    r"(?:(?<=[A-Za-z0-9+/=]{60})(?:\\[nrt]|[^A-Za-z0-9/=\n]){1,16}[A-Za-z0-9+/=]+)?)")

# Kind, pattern, and the group whose length decides with its least length. Letters
# of "assign" match in either case. Kinds are in the order in which they are listed.
RULES = [
    ("assign", r"(?ia)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("forge", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    ("key", PRIVATE_KEY, 0, 0),
]
RULE_VERSION = "2"

FINDINGS = "array<struct<start:long,rank:int,kind:string,end:long>>"


def find_secrets(text: str, rules: list[tuple]) -> list[dict]:
    """Leftmost matches of each rule that are long enough, by start and then rule."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(rules):
        found += [{"start": m.start(), "rank": rank, "kind": kind, "end": m.end()}
                  for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda x: (x["start"], x["rank"]))


def scan_secrets(df: DataFrame, path: str, text: str, ledger: str | None = None, rules: list[tuple] = RULES,
                 version: str = RULE_VERSION) -> DataFrame:
    """Findings for every row of ``df``: ``path``, ``blob`` (SHA-256) and ``findings``.

    ``findings`` lists code-point spans (end exclusive) with their kind, by start
    and then by the order of the rules; it is empty for a clean, empty or null
    text. Paths may be null or repeated.

    ``ledger`` names a folder that earlier runs wrote; new results are appended
    to it. Without it, the run starts a ledger in the session's work folder.
    Change ``version`` with the rules: then everything is scanned again.
    """
    spark = df.sparkSession
    ledger = ledger or work_location(spark, "secret-ledger")
    rows = df.select(F.col(f"`{path}`").alias("path"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    schema = f"blob string, version string, findings {FINDINGS}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    known = spark.read.schema(schema).parquet(ledger) if exists else spark.createDataFrame([], schema)

    # One path stands for each unseen content. Only the contents' names are grouped;
    # each text then moves once, to the task that scans it.
    unseen = (rows.groupBy("blob").agg(F.min(F.struct(F.xxhash64("path").alias("at"), "path")).alias("one"))
              .join(known.where(F.col("version") == version).select("blob"), "blob", "left_anti")
              .select("blob", F.col("one.path").alias("path")))
    texts = (rows.alias("r").join(unseen.alias("u"), F.col("r.path").eqNullSafe(F.col("u.path")) & (F.col("r.blob") == F.col("u.blob")))
             .select("r.blob", "r.text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in rules]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch in batches:
            found = pa.array([find_secrets(t.as_py(), compiled) for t in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([version] * len(batch)), found], names=["blob", "version", "findings"])

    texts.mapInArrow(scan, schema).write.mode("append").parquet(ledger)
    # A row repeated in full can be scanned twice; its findings are the same.
    results = (spark.read.schema(schema).parquet(ledger).where((F.col("version") == version) & (F.size("findings") > 0))
               .dropDuplicates(["blob"]).select("blob", "findings"))
    return (rows.select("path", "blob").join(results, "blob", "left")
            .select("path", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")))


def redact(df: DataFrame, path: str, text: str, mark: str = "[secret]", **options) -> DataFrame:
    """``df`` with every found span of ``text`` replaced by ``mark``; other columns stay.

    Overlapping spans are replaced together. Rows are matched by path and content,
    so paths may repeat. Null texts stay null.
    """
    found = (scan_secrets(df, path, text, **options).where(F.size("findings") > 0)
             .dropDuplicates(["blob"]).select("blob", "findings"))
    blob, spans = fresh_name("blob", df.columns), fresh_name("spans", df.columns)
    rest = F.col(f"`{text}`")
    joined = df.withColumn(blob, F.sha2(rest, 256)).join(found.toDF(blob, spans), blob, "left")
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(state, x):
        piece = F.substring(rest, (state["at"] + 1).cast("int"), F.greatest(x["start"] - state["at"], F.lit(0)).cast("int"))
        mark_it = F.when(x["start"] >= state["at"], F.lit(mark)).otherwise(F.lit(""))
        return F.struct(F.concat(state["out"], piece, mark_it).alias("out"), F.greatest(state["at"], x["end"]).alias("at"))

    cleaned = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(rest, (s["at"] + 1).cast("int"), F.length(rest))))
    return joined.withColumn(text, F.when(F.col(spans).isNull(), rest).otherwise(cleaned)).select(*(f"`{c}`" for c in df.columns))
