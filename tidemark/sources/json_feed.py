"""The change feed as a queue delivers it: one JSON record per line, some of them broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import change_feed_schema

RECORD, BROKEN = "value", "broken"
TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def read_records(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of the text files below ``location``, each a record."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(location)


def parse_records(records: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Each record's columns by the declared ``schema``, and its text in ``broken`` if it cannot be used.

    A record is used only if it is exactly one complete JSON object whose members have the
    declared types: the readable start of a cut record counts for nothing. Members may come in any
    order, missing ones are null and unknown ones are ignored. Binary values are in base64.
    """
    schema = schema or change_feed_schema()
    declared = T.StructType([*schema.fields, T.StructField("_unreadable", T.StringType())])
    parsed = F.from_json(RECORD, declared, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable", **TIMESTAMPS})
    # Brackets around the record make a list of one exactly if nothing follows the object.
    whole = (F.json_array_length(F.concat(F.lit("["), RECORD, F.lit("]"))) == 1) & F.ltrim(RECORD).startswith("{")
    rows = records.select(RECORD, parsed.alias("row"), F.coalesce(whole, F.lit(False)).alias("whole"))
    usable = F.col("whole") & F.col("row._unreadable").isNull()
    return rows.select(F.when(~usable, F.col(RECORD)).alias(BROKEN), *[F.when(usable, F.col(f"row.{f.name}")).alias(f.name) for f in schema.fields])
