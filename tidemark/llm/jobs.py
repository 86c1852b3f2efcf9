"""The operators of this package on a folder of tables, as jobs of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import classes, collocations, jaccard, licenses, mixing, packing, quality, repeats, secrets, sharding, simhash, topk
from tidemark.llm.tables import read_table


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, and its shard if one more shard were added."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         sharding.jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))


def pack_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), "doc_id", "text", packing.tokenizer_json(tokenizer), end)
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), "doc_id", "text").drop("spans").withColumnRenamed("key", "doc_id")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets found in each document: counts by kind and a digest of the spans, not the secrets themselves."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"), "doc_id", "text", ledger)
    base = F.filter("findings", lambda x: x["kind"].isin("assign", "access", "hex"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept for training."""
    judged = quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "anomalies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates that it is in."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text", shingle=3, distance=3)
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


# Powers of the present shares: sources are evened out most, languages and topics less.
MIX = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document, the probability that it is drawn for the mix, and whether and how often it is."""
    docs = read_table(spark, folder, "documents").withColumn("topic", mixing.topic_of(F.col("text")))
    mixed = mixing.mix_sources(docs, "doc_id", "text", MIX)
    return mixed.select("doc_id", "source", "lang", "topic", F.col("mix_tokens").alias("tokens"), F.col("mix_weight").alias("weight"),
                        F.least(F.lit(1.0), "mix_probability").alias("probability"), F.col("mix_drawn").alias("drawn"), F.col("mix_draws").alias("draws"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document; a fifth of them, chosen by id, is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    scores = classes.score_texts(read_table(spark, folder, "documents"), "doc_id", "text", ~held_out)
    return scores.select(F.col("key").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector."""
    return topk.top_matches(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes that occur more than once."""
    found = repeats.drop_repeats(read_table(spark, folder, "documents"), "doc_id", "text")
    return found.select(F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.collocations(read_table(spark, folder, "documents"), "text", "lang")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct 3-word shingles and the group of documents that share 90 % of theirs."""
    found = jaccard.similar_documents(read_table(spark, folder, "documents"), "doc_id", "text", shingle=3, percent=90)
    return found.select(F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
