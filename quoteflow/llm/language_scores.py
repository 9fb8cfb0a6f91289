"""Language-model scores of documents: stupid backoff over n-gram counts of the whole corpus.

A word is scored by how often it follows the two words before it, by its frequency after one
word if that n-gram is new, and by its own frequency else, each step back at a discount.
Every document is scored by the counts of all others: its own n-grams are taken off.

Documents are gathered into chunks.  A chunk asks for the counts of its different n-grams,
which go to the partition of their hash; there the count table is summed, and every chunk
gets the totals of what it asked for.  Frequent n-grams are summed within chunks first, so
no partition has more than one row of them per chunk.

Words stand between blanks.  Null texts are empty; texts without words have score null, and
so has a document without others.  Rows may repeat a key.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm import word_hashes as wh

ORDER = 3
DISCOUNT = 0.4
CHUNK_WORDS = 1_000_000
#: The count table has at least two to this power of partitions.
LEAST_BITS = 6


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed numbers, their bytes ordered by weight."""
    width = numbers.dtype.itemsize
    return pa.compress(numbers.view(np.uint8).reshape(-1, width).T.tobytes(), codec="zstd", asbytes=True)


def _unsqueeze(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents gathered by task: their keys and lengths, and the words as numbers."""
    schema = T.StructType([T.StructField("chunk", T.StringType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
                           T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("words", T.BinaryType()),
                           T.StructField("n_different", T.LongType()), T.StructField("numbers", T.BinaryType())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, words, size = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            names = pa.concat_arrays(keys)
            different, numbers, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            ends = pa.array([0, len(names)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(ends, names),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(lengths), pa.int64())),
                 pa.array([different[order].tobytes()], pa.binary()), pa.array([len(different)]),
                 pa.array([_squeeze(rank[numbers])], pa.binary())], schema.fieldNames())

        for batch in batches:
            for low, high, data, starts in wh.text_blocks(batch["text"]):
                begin, end = wh.word_bounds(data, starts, wh.BETWEEN_BLANKS)
                keys.append(batch["key"].slice(low, high - low))
                lengths.append(wh.per_text(begin, starts))
                words.append(wh.span_hashes(wh.prefix_hashes(data), begin, end))
                size += len(begin)
                if size >= CHUNK_WORDS:
                    yield chunk()
                    keys, lengths, words, size = [], [], [], 0
        if keys:
            yield chunk()

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(gather, schema)


def _ngrams(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the words at which an n-gram within one document ends, and its hash."""
    lengths = np.array(row["lengths"], np.int64)
    words = np.frombuffer(row["words"], np.uint64)[_unsqueeze(row["numbers"], int(lengths.sum()), np.uint32)]
    document = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for size in range(1, ORDER + 1):
        at = wh.whole_windows(document, size)
        yield at + size - 1, wh.window_hashes(words, size)[at] + np.uint64(size)


def _requests(bits: int):
    """The chunk's different n-grams with their counts, one row per order and partition of hashes.

    Ascending hashes are sent whole, as steps from one to the next.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for order, (_, hashes) in enumerate(_ngrams(row)):
                    hashes, times = np.unique(hashes, return_counts=True)
                    bounds = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(hashes)]
                    filled = [part for part in range(1 << bits) if bounds[part] < bounds[part + 1]]
                    slices = [slice(bounds[part], bounds[part + 1]) for part in filled]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([(order << bits) + part for part in filled], pa.int64()), pa.array([row["chunk"]] * len(filled), pa.string()),
                         pa.array([own.stop - own.start for own in slices], pa.int64()),
                         pa.array([_squeeze(np.diff(hashes[own], prepend=np.uint64(0))) for own in slices], pa.binary()),
                         pa.array([_squeeze(times[own]) for own in slices], pa.binary())], ["part", "chunk", "size", "steps", "times"])

    return ask


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each partition of the count table and answer its chunks; rows come ordered by part."""
    def answer(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        sizes = [row[2] for row in rows]
        hashes = np.concatenate([np.cumsum(_unsqueeze(row[3], row[2], np.uint64)) for row in rows])
        times = np.concatenate([_unsqueeze(row[4], row[2], np.int64) for row in rows])
        _, place = np.unique(hashes, return_inverse=True)
        total = np.zeros(int(place.max()) + 1, np.int64)
        np.add.at(total, place, times)
        for row, own in zip(rows, np.split(total[place], np.cumsum(sizes)[:-1]), strict=True):
            yield pa.RecordBatch.from_pydict({"chunk": [row[1]], "part": [row[0]], "size": [len(own)], "totals": [_squeeze(own)]})

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("part", "chunk", "size", "steps", "times")), strict=True):
            if held and held[0][0] != row[0]:
                yield from answer(held)
                held = []
            held.append(row)
    if held:
        yield from answer(held)


def document_scores(row: dict, totals: np.ndarray, corpus_words: int) -> np.ndarray:
    """Sum of the logarithms of each document's word scores, by the counts of all others."""
    lengths = np.array(row["lengths"], np.int64)
    document = np.repeat(np.arange(len(lengths)), lengths)
    elsewhere, used = [], 0
    for ends, hashes in _ngrams(row):
        different, place = np.unique(hashes, return_inverse=True)
        _, back, times = np.unique(document[ends] * len(different) + place, return_inverse=True, return_counts=True)
        counts = np.zeros(len(document), np.int64)
        counts[ends] = totals[used:used + len(different)][place] - times[back]
        elsewhere.append(counts)
        used += len(different)
    others = (corpus_words - lengths)[document]
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.log(np.maximum(elsewhere[0], DISCOUNT) / others) + (ORDER - 1) * np.log(DISCOUNT)
        for size in range(2, ORDER + 1):
            before = np.concatenate([[1], elsewhere[size - 2][:-1]])
            longer = np.log(elsewhere[size - 1] / before) + (ORDER - size) * np.log(DISCOUNT)
            # An n-gram whose beginning is new is new itself: a count it has belongs to another of equal hash.
            score = np.where((elsewhere[size - 1] > 0) & (before > 0), longer, score)
    return np.bincount(document, score, len(lengths))


def score(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_words, log_score, and word_score, its mean per word.

    ``folder`` is a new one in shared storage, for the chunks.
    """
    spark, key_type = docs.sparkSession, docs.schema[key].dataType
    chunks(docs, key, text).write.parquet(f"{folder}/chunks")
    held = spark.read.parquet(f"{folder}/chunks")
    size = held.agg(F.count("*").alias("chunks"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("words")).first()
    corpus_words, bits = size["words"] or 0, max(LEAST_BITS, (size["chunks"] - 1).bit_length())
    totals = (held.mapInArrow(_requests(bits), "part long, chunk string, size long, steps binary, times binary")
              .repartition(1 << bits, "part").sortWithinPartitions("part")
              .mapInArrow(_totals, "chunk string, part long, size long, totals binary"))
    parts = held.withColumn("part", F.lit(-1).cast("long")).unionByName(totals, allowMissingColumns=True)
    schema = T.StructType([T.StructField("key", key_type), T.StructField("n_words", T.LongType()), T.StructField("log_score", T.DoubleType())])

    def finish(row: dict, answers: list[np.ndarray], keys: pa.Array) -> pa.RecordBatch:
        scores = document_scores(row, np.concatenate([*answers, np.zeros(0, np.int64)]), corpus_words)
        lengths = np.array(row["lengths"], np.int64)
        return pa.RecordBatch.from_arrays([keys, pa.array(lengths), pa.array(scores, mask=(lengths == 0) | (lengths == corpus_words))], schema.fieldNames())

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by chunk and part: first the chunk itself, then its totals."""
        row, keys, answers = None, None, []
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["part"][i].as_py() < 0:
                    if row is not None:
                        yield finish(row, answers, keys)
                    row = {name: batch[name][i].as_py() for name in ("lengths", "words", "numbers")}
                    keys, answers = batch["keys"][i].values, []
                else:
                    answers.append(_unsqueeze(batch["totals"][i].as_py(), batch["size"][i].as_py(), np.int64))
        if row is not None:
            yield finish(row, answers, keys)

    return (parts.repartition("chunk").sortWithinPartitions("chunk", "part").mapInArrow(assemble, schema)
            .withColumn("word_score", F.col("log_score") / F.col("n_words")).withColumnRenamed("key", key))
