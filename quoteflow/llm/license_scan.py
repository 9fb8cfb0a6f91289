"""Licence statements in documents, found by diagonal voting.

All two-word grams of every text are joined to the same grams of short templates.  A
shared gram votes for the diagonal "place in text minus place in template"; a template
that stands unchanged in a text gathers all its votes on one diagonal.  Phrases such as
"mit license" count only if complete.  Longer notices may have words added or left out:
neighbouring diagonals are merged, and the merged span must hold most of the notice and
not be much longer than it.

Words are digits, letters and characters outside ASCII, lower case.  Null texts are
empty.  Rows that repeat a key keep their own results; a null key is a key like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm import word_hashes as wh

GRAM = 2
#: Each gram of a template has its own bit of a 64-bit vote.
MAX_TEMPLATE_WORDS = 64 + GRAM - 1
#: Grams of all templates together that may be sent to every executor.
MAX_BROADCAST_GRAMS = 200_000

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common licence notices and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc-by",
    "licensed under a creative commons attribution": "cc-by",
}


def _grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and for each gram within one text its first word's index and hash."""
    lower = wh.lower_ascii(data)
    begin, end = wh.word_bounds(lower, starts, wh.LETTERS_AND_DIGITS)
    n_words = wh.per_text(begin, starts)
    words = wh.span_hashes(wh.prefix_hashes(lower), begin, end)
    at = wh.whole_windows(np.repeat(np.arange(len(n_words)), n_words), GRAM)
    return n_words, at, wh.window_hashes(words, GRAM)[at].view(np.int64)


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, a hash that tells texts under one key apart, and the text."""
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def rolling_grams(keyed: DataFrame) -> DataFrame:
    """One row for every gram of every text: key, text_hash, position of its first word, gram."""
    schema = T.StructType([*keyed.schema.fields[:2], T.StructField("position", T.LongType()),
                           T.StructField("gram", T.LongType())])

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, starts in wh.text_blocks(batch["text"]):
                n_words, at, grams = _grams(data, starts)
                text_of_word = np.repeat(np.arange(high - low), n_words)[at]
                first = np.cumsum(n_words) - n_words
                rows = pa.array(text_of_word + low)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(rows), batch["text_hash"].take(rows),
                     pa.array(at - first[text_of_word]), pa.array(grams)], ["key", "text_hash", "position", "gram"])

    return keyed.mapInArrow(roll, schema)


def word_counts(keyed: DataFrame) -> DataFrame:
    """One row per document: key, text_hash, n_words."""
    schema = T.StructType([*keyed.schema.fields[:2], T.StructField("n_words", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [wh.per_text(wh.word_bounds(lower, starts, wh.LETTERS_AND_DIGITS)[0], starts)
                      for _, _, data, starts in wh.text_blocks(batch["text"]) for lower in [wh.lower_ascii(data)]]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["text_hash"], pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64())],
                ["key", "text_hash", "n_words"])

    return keyed.mapInArrow(count, schema)


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Where each gram stands in each template; broadcast only if the templates are few."""
    rows = []
    for number, (words, label) in enumerate([*phrases.items(), *notices.items()]):
        data = np.frombuffer(words.encode(), np.uint8)
        n_words, at, grams = _grams(data, np.array([0, len(data)]))
        if not GRAM <= n_words[0] <= MAX_TEMPLATE_WORDS:
            raise ValueError(f"a template has {GRAM} to {MAX_TEMPLATE_WORDS} words, not {n_words[0]}: {words[:60]}")
        rows += [(int(gram), number, label, number < len(phrases), int(place), len(at)) for place, gram in zip(at, grams, strict=True)]
    grams = spark.createDataFrame(rows, "gram long, template int, label string, phrase boolean, place int, grams int")
    return F.broadcast(grams) if len(rows) <= MAX_BROADCAST_GRAMS else grams


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
         notices: dict[str, str] = NOTICES, min_share: float = 0.75, max_gap: int = 3) -> DataFrame:
    """One row per document: key, n_words, phrase places, labels, and the best template's share.

    n_base, first_word and last_word cover all places of phrases; base_labels come from
    phrases alone, labels from notices too.  score is the largest share of a template's
    grams found in one span, 0 where nothing was found.
    """
    keyed = _keyed(docs, key, text)
    votes = (rolling_grams(keyed).join(template_grams(docs.sparkSession, phrases, notices), "gram")
             .groupBy("key", "text_hash", "template", "label", "phrase", "grams",
                      (F.col("position") - F.col("place")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("votes"),
                  F.min("position").alias("first"), F.max("position").alias("last"))
             .where("bit_count(votes) >= if(phrase, grams, least(grams, 3))"))
    order = Window.partitionBy("key", "text_hash", "template").orderBy("diagonal")
    spans = (votes.withColumn("apart", F.when(F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > max_gap), 1)
                              .otherwise(0))
             .withColumn("span", F.sum("apart").over(order))
             .groupBy("key", "text_hash", "template", "label", "phrase", "grams", "span")
             .agg(F.expr("bit_count(bit_or(votes))").alias("found"), F.min("diagonal").alias("start"),
                  (F.max("last") - F.min("first") + 1).alias("length"))
             .withColumn("share", F.col("found") / F.col("grams"))
             .where((F.col("share") >= min_share) & (F.col("length") <= 1.5 * F.col("grams") + max_gap)))
    found = spans.groupBy("key", "text_hash").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    counts = word_counts(keyed).alias("c")
    found = found.alias("f")
    return (counts.join(found, F.expr("c.key <=> f.key and c.text_hash = f.text_hash"), "left")
            .select(F.col("c.key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
