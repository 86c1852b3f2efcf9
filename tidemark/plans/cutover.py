"""Cutover: once the live stream has stopped, drop the journal and keep the documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def remove_folder_made_here(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def cleanup_after_cutover(spark: SparkSession, docs: DataFrame, journal: DataFrame,
                          location: str) -> DataFrame:
    """Write the final documents, then remove the journal; return the documents.

    ``location`` must be a new folder of this run: the destination and its
    journal are materialised below it, the documents are kept, and the
    journal folder (made here) is deleted. Fails while the session still runs a
    stream: a late change could no longer be checked against its mark.
    """
    if spark.streams.active:
        raise RuntimeError("stop the live streams before the journal is removed")
    journal_path = os.path.join(location, "journal")
    docs_path = os.path.join(location, "documents")
    journal.write.mode("errorifexists").parquet(journal_path)
    docs.write.mode("errorifexists").parquet(docs_path)
    remove_folder_made_here(spark, journal_path)
    return spark.read.parquet(docs_path)
