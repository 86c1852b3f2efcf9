"""License detection by diagonal voting over word k-grams.

Every rolling word k-gram of a text that also occurs in a license text is joined
with its places there. Hits of one copied passage share the difference between
both positions, the diagonal. Hits are counted by diagonal, neighbouring
diagonals (a word added or lost) are merged, and a span counts only if it holds
enough of the license's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import text as words
from tidemark.llm.tables import materialize
from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

# Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Characteristic sentences of license grants and notices, by label.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
}


def template_grams(templates: dict[str, str], k: int) -> list[tuple[str, int, int, int]]:
    """Label, length in words, place and hash of every word k-gram of the templates."""
    hasher, found = words.Hasher(), []
    for label, sentence in templates.items():
        own = np.array([hasher.word(w) for w in sentence.split()])
        hashes, whole = words.grams(own, np.array([0, len(own)]), k)
        found += [(label, len(own), i, int(h)) for i, h in enumerate(hashes[whole].view(np.int64).tolist())]
    return found


def scan_licenses(df: DataFrame, key: str, text: str, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, k: int = 4, drift: int = 3,
                  least: float = 0.7) -> DataFrame:
    """Licenses named or quoted in each text.

    Words are runs of ASCII letters (in either case), digits and non-ASCII
    characters. One row per row of ``df``: its key, ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``, the number of places where a phrase stands
    and the smallest and largest word index of these; ``base_labels`` from the
    phrases alone; ``labels`` with those of verified template spans; ``score``,
    the largest share of a template's words found in one span (0 without any);
    and ``spans`` (label, first and last word, share). Null texts count as
    empty and have no labels. Keys may be null or repeated.

    Diagonals at most ``drift`` apart are merged. A span is verified if its
    k-grams cover at least the share ``least`` of the template.
    """
    spark = df.sparkSession
    known = template_grams(templates, k)
    wanted = np.unique(np.array([x[3] for x in known], np.int64).view(np.uint64))
    schema = f"row long, key {df.schema[key].dataType.simpleString()}, n_words long, n_base long, first_word long, " \
             "last_word long, base_labels array<string>, hits array<struct<at:long,gram:long>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = words.Hasher()
        named = [(label, [hasher.word(w) for w in phrase.split()]) for phrase, label in phrases.items()]
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for group in words.groups(batch.column(1)):
                data = words.LOWER[group.data]
                starts, ends, first = words.runs(group, words.ALPHANUMERIC[data])
                own = hasher.ranges(hasher.sums(data), starts, ends)
                doc = np.repeat(np.arange(len(group)), np.diff(first))
                places: list[list[int]] = [[] for _ in range(len(group))]
                labels: list[set[str]] = [set() for _ in range(len(group))]
                for label, phrase in named:
                    for at in np.flatnonzero(own == phrase[0]).tolist():
                        if at + len(phrase) <= first[doc[at] + 1] and all(own[at + j] == w for j, w in enumerate(phrase)):
                            places[doc[at]].append(at - int(first[doc[at]]))
                            labels[doc[at]].add(label)
                hashes, whole = words.grams(own, first, k)
                hits: list[list[dict]] = [[] for _ in range(len(group))]
                for at in np.flatnonzero(whole & np.isin(hashes, wanted)).tolist():
                    hits[doc[at]].append({"at": at - int(first[doc[at]]), "gram": int(hashes[at].view(np.int64))})
                columns = [pa.array(range(row, row + len(group)), pa.int64()), batch.column(0).slice(group.first, len(group)),
                           pa.array(np.diff(first)), pa.array([len(p) for p in places], pa.int64()),
                           pa.array([min(p, default=None) for p in places], pa.int64()),
                           pa.array([max(p, default=None) for p in places], pa.int64()),
                           pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                           pa.array(hits, pa.list_(pa.struct([("at", pa.int64()), ("gram", pa.int64())])))]
                row += len(group)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["row", "key", "n_words", "n_base", "first_word", "last_word", "base_labels", "hits"]
    found = materialize(df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
                        .mapInArrow(scan, schema), "license-hits")
    places = spark.createDataFrame(known, "label string, size int, place int, gram long")
    hits = (found.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
            .join(F.broadcast(places), "gram"))  # one row for each word of the templates at most
    votes = (hits.withColumn("diagonal", F.col("at") - F.col("place"))
             .groupBy("row", "label", "size", "diagonal")
             .agg(F.collect_set("place").alias("places"), F.min("at").alias("low"), F.max("at").alias("high")))
    order = Window.partitionBy("row", "label").orderBy("diagonal")
    new_span = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > drift).cast("int"), F.lit(1))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + k - 1))))
    spans = (votes.withColumn("new", new_span).withColumn("span", F.sum("new").over(order))
             .groupBy("row", "label", "size", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                  F.min("low").alias("first"), (F.max("high") + k - 1).alias("last"))
             .withColumn("share", F.size(covered) / F.col("size")).where(F.col("share") >= least)
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last", "label", "share"))).alias("spans")))
    every = F.array_union("base_labels", F.coalesce("spans.label", F.array().cast("array<string>")))
    return (found.drop("hits").join(spans, "row", "left")
            .select("key", "n_words", "n_base", "first_word", "last_word",
                    F.array_join("base_labels", ",").alias("base_labels"),
                    F.array_join(F.array_sort(every), ",").alias("labels"),
                    F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"), "spans"))
