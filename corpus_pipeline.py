"""Documents to packed training sequences, stage by stage.

Each stage takes the session, its predecessor's documents and the folder of corpus tables.
Its result is written as Parquet and read again before the next stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import jaccard_join
from quoteflow.llm import packing
from quoteflow.llm import personal_data
from quoteflow.llm import quality_rules
from quoteflow.llm.queries import table
from quoteflow.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, table(spark, folder, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return jaccard_join.keep_one(docs, new_work_dir(spark, "similar-documents"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    hidden = personal_data.redact(docs, personal_data.fit(docs))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut into pieces that fill sequences of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
