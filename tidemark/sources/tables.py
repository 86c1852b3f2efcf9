"""Readers for the migration's tables, batch and streaming, with declared schemas.

All tables are Parquet. Batch reads leave schema discovery to the Parquet
footer; streaming reads need a declared schema, which is given here for the
change feed (the only unbounded input) and derived from the batch schema for
the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import is_file

# Typed document fields shared by the snapshot, the destination and the feed.
DOCUMENT_FIELDS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("updatedDuring", T.BooleanType()),
    T.StructField("owner", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("location", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("blob", T.BinaryType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("meta", T.StructType([
        T.StructField("client", T.StringType()),
        T.StructField("revision", T.LongType()),
        T.StructField("note", T.StringType()),
    ])),
])


def document_image(fields: T.StructType = DOCUMENT_FIELDS) -> T.StructType:
    return T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("update_ns", T.LongType()),
        T.StructField("fields", fields),
    ])


def change_feed_schema(fields: T.StructType = DOCUMENT_FIELDS) -> T.StructType:
    """Declared schema of the change feed (one row per delivery)."""
    return T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ns", T.LongType()),
        T.StructField("arrival_ns", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("data", T.StructType([
            T.StructField("value", document_image(fields)),
            T.StructField("old_value", document_image(fields)),
        ])),
    ])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def partition_values(spark: SparkSession, location: str, key: str) -> list[int]:
    """Sorted integer values of the ``key=<n>`` sub-folders of a partitioned folder.

    Read from the folder listing alone, so no data file is scanned.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = key + "="
    return sorted(int(status.getPath().getName()[len(prefix):]) for status in fs.listStatus(root)
                  if status.isDirectory() and status.getPath().getName().startswith(prefix))


def complete_partitions(spark: SparkSession, location: str, key: str) -> list[int]:
    """Those of :func:`partition_values` whose folder was written to the end."""
    def complete(value: int) -> bool:
        done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(location, f"{key}={value}"), "_SUCCESS")
        return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)

    return [value for value in partition_values(spark, location, key) if complete(value)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def store(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: what follows starts from the files."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_change_feed(spark: SparkSession, location: str, stream: bool = False,
                     schema: T.StructType | None = None,
                     max_files_per_trigger: int | None = None,
                     database: str | None = None) -> DataFrame:
    """The change feed as a batch or as a stream, always with a declared schema.

    ``location`` is a Parquet file or a folder of files. As a stream, each new
    file is a delivery batch; ``max_files_per_trigger`` bounds micro-batches.
    With ``database`` only that database's deliveries are kept (the filter
    reaches the Parquet scan).
    """
    feed = _read_change_feed(spark, location, stream, schema, max_files_per_trigger)
    return feed if database is None else feed.where(F.col("database") == database)


def _read_change_feed(spark: SparkSession, location: str, stream: bool,
                      schema: T.StructType | None, max_files_per_trigger: int | None) -> DataFrame:
    schema = schema or change_feed_schema()
    if not stream:
        return spark.read.schema(schema).parquet(location)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, location):
        # A single file: stream the folder, restricted to that file's name.
        reader = reader.option("pathGlobFilter", os.path.basename(location))
        location = os.path.dirname(location)
    return reader.load(location)


def read_stream_like(spark: SparkSession, location: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Stream a Parquet table with the schema of its current files."""
    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, location):
        reader = reader.option("pathGlobFilter", os.path.basename(location))
        location = os.path.dirname(location)
    return reader.load(location)
