"""Prepare a document table for training: filter, remove near duplicates, redact, mix and pack.

``run`` writes the result of each stage to the session's shared work folder and
reads it again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs, mixing, packing, quality, secrets, simhash
from tidemark.llm.tables import fresh_name, materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs, "doc_id", "text", shingle=3, distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count the characters anew."""
    cleaned = secrets.redact(docs, "doc_id", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the tokens of sources, languages and topics have their target shares.

    Documents of rare kinds may be drawn more than once; each draw is a row.
    """
    topic = fresh_name("topic", docs.columns)
    powers = {topic if c == "topic" else c: p for c, p in jobs.MIX.items()}
    mixed = mixing.mix_sources(docs.withColumn(topic, mixing.topic_of(F.col("text"))), "doc_id", "text", powers)
    draw = fresh_name("draw", mixed.columns)
    drawn = mixed.withColumn(draw, F.explode(F.array_repeat(F.lit(1), F.col("mix_draws").cast("int"))))
    return drawn.select(*(f"`{c}`" for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 4096."""
    return packing.pack_documents(docs, "doc_id", "text", packing.tokenizer_json(), 2).withColumnRenamed("key", "doc_id")


STAGES = [("quality", keep_good), ("near copies", drop_near_copies), ("secrets", redact_secrets), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
