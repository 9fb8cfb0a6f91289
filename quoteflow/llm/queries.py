"""Ready jobs over a folder of corpus tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import embedding_join
from quoteflow.llm import jaccard_join
from quoteflow.llm import language_scores as ngram_scores
from quoteflow.llm import license_scan
from quoteflow.llm import packing
from quoteflow.llm import periodic_runs
from quoteflow.llm import personal_data as pii
from quoteflow.llm import piece_encoding
from quoteflow.llm import prefix_trie
from quoteflow.llm import quality_rules
from quoteflow.llm import shared_passages
from quoteflow.llm import url_filter
from quoteflow.llm import warc
from quoteflow.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.fit_rules(docs, table(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group and number of links; one of a group is kept."""
    joined = jaccard_join.join(table(spark, folder, "documents"), new_work_dir(spark, "similar-documents"))
    return joined.select("doc_id", "n_links", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


#: Which parts of the web to take pages from; longer rules decide over shorter ones.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host and path of every page's URL and whether the rules allow it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives, read these back and describe each record's payload."""
    pages = table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    work = new_work_dir(spark, "archives")
    records = warc.read(warc.write(pages, work), work)
    return records.select(F.col("record_id").alias("page_id"),
                          F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                          "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, cut and packed into training sequences of at most 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers and secrets in every document."""
    docs = table(spark, folder, "documents")
    return pii.find(docs, pii.fit(docs))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicate group and number of links; one of a group is kept."""
    joined = embedding_join.join(table(spark, folder, "embeddings"), new_work_dir(spark, "similar-vectors"))
    return joined.select("vec_id", "n_links", "component_id", F.expr("vec_id <=> component_id").alias("kept"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's words are, by the n-gram counts of all other documents."""
    return ngram_scores.score(table(spark, folder, "documents"), new_work_dir(spark, "language-scores"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of a 32,000-piece model, and whether these give its text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), "text")
    decoded = piece_encoding.decode_documents(piece_encoding.encode_documents(keyed, model, "document"), model)
    return decoded.select("document.doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                          (F.xxhash64("text") == F.col("document.text_hash")).alias("restored"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has too."""
    removed = shared_passages.remove(table(spark, folder, "documents"), new_work_dir(spark, "shared-passages"))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeating_texts(docs: DataFrame) -> DataFrame:
    """How often each document falls into repeating itself, its longest such run and what is left without them."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_runs.find(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.expr("-longest.start").alias("start"), "longest.length",
        F.expr("-longest.period").alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """What conversations share from their first turn on, and the tokens that storing it once saves."""
    return prefix_trie.build(turns, branches, new_work_dir(turns.sparkSession, "conversation-trie"))
