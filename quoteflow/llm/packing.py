"""Packing of training examples into sequences of bounded size.

Examples are vectors: tokens, one segment, and tokens that bear loss.  The dot-product
heuristic fills one sequence at a time with the example that best matches the room left in
all three, until none fits.  Each task packs its own examples, so nothing is shuffled; at
its end at most one sequence isn't full.

Documents may be cut.  Full sequences are cut off long ones, the rests are packed as above,
and the gap that remains in a sequence is filled with the head of another rest.  What is
left when a task ends is cut into sequences whose lengths are powers of two.

Null texts are empty and consist of the separator alone.  Keys may repeat or be null.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm import tokens as tk

#: Examples considered together.
POOL = 1024
#: Segments asked for by an example that has its place: more than any limit.
PLACED = 1 << 40
#: Characters tokenized together.
POOL_CHARS = 4_000_000

Piece = tuple[int, int, int]


def fill(demands: np.ndarray, limits: np.ndarray, cut: bool = False) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of (example, start, end), and the last one if it isn't full.

    ``demands`` has a row of tokens, segments and loss tokens per example, none above the
    limits.  With ``cut``, an example may be cut; all its tokens but the last bear loss.
    """
    shares = np.ascontiguousarray((demands / limits).T)
    left = np.ascontiguousarray(demands.T)
    start, waiting = np.zeros(len(demands), np.int64), len(demands)
    sequences: list[list[Piece]] = []
    room, sequence = limits.astype(np.int64), []
    while waiting:
        fits = (left[0] <= room[0]) & (left[1] <= room[1]) & (left[2] <= room[2])
        best = int(np.argmax(np.where(fits, (room / limits) @ shares, -1.0)))
        if fits[best]:
            sequence.append((best, int(start[best]), int(start[best] + left[0, best])))
            room = room - left[:, best]
            left[1, best] = PLACED
            left[0, best] = 0
            waiting -= 1
            continue
        head = int(min(room[0], room[2])) if cut and room[1] >= 1 else 0
        if head:
            best = int(np.argmax(left[0]))
            sequence.append((best, int(start[best]), int(start[best]) + head))
            start[best] += head
            left[:, best] -= (head, 0, head)
            shares[:, best] = left[:, best] / limits
        sequences.append(sequence)
        room, sequence = limits.astype(np.int64), []
    if sequence and room[0] == 0:
        sequences.append(sequence)
        sequence = []
    return sequences, sequence


def _powers_of_two(sequence: list[Piece]) -> list[list[Piece]]:
    """The pieces cut anew into sequences whose lengths are powers of two."""
    total, made = sum(end - start for _, start, end in sequence), []
    while total:
        room, part = 1 << (total.bit_length() - 1), []
        total -= room
        while room:
            example, start, end = sequence[0]
            taken = min(room, end - start)
            part.append((example, start, start + taken))
            room -= taken
            sequence = [(example, start + taken, end), *sequence[1:]] if start + taken < end else sequence[1:]
        made.append(part)
    return made


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", max_tokens: int = 1024,
                   max_segments: int = 1024, separator: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, and where it stands in which sequence.

    A document is its token ids and the separator.  ``start`` and ``length`` are in tokens,
    ``ids_crc32`` is the checksum of the piece's ids as 32-bit numbers, and ``ids`` holds
    these themselves if wanted.  Fewer segments than tokens leave sequences of very short
    documents unfilled.
    """
    limits = np.array([max_tokens, max_segments, max_tokens])
    end_of_text = separator.to_bytes(4, "little")
    key_type = docs.schema[key].dataType
    fields = [T.StructField("key", key_type), *(T.StructField(name, T.LongType()) for name in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))]
    schema = T.StructType(fields + [T.StructField("ids", T.BinaryType())] * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        kept: list[tuple[object, bytes, int, int]] = []  # key, ids, and the part not yet placed

        def rows(known: list[tuple], sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            out: list[tuple] = []
            for sequence in sequences:
                offset = 0
                for example, start, end in sequence:
                    name, ids, base, _ = known[example]
                    part = ids[4 * (base + start):4 * (base + end)]
                    out.append((name, base + start, end - start, zlib.crc32(part), len(ids) // 4, sequence_id, offset, part))
                    offset += end - start
                sequence_id += 1
            names = schema.fieldNames()
            columns = list(zip(*out, strict=True)) or [()] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_array), *(pa.array(column, pa.int64()) for column in columns[1:7]),
                 *([pa.array(columns[7], pa.binary())] if with_ids else [])], names)

        key_array = pa.null()
        for batch in batches:
            key_array = batch["key"].type
            keys, texts = batch["key"].to_pylist(), batch["text"]
            low = 0
            while low < len(keys):
                pool, size = [], 0
                while low + len(pool) < len(keys) and len(pool) < POOL and size < POOL_CHARS:
                    pool.append(texts[low + len(pool)].as_py() or "")
                    size += len(pool[-1])
                encoded = [ids + end_of_text for ids in tk.encode(pool, tokenizer)]
                known = kept + [(name, ids, 0, len(ids) // 4) for name, ids in zip(keys[low:low + len(pool)], encoded, strict=True)]
                low += len(pool)
                whole = [[(i, at, at + max_tokens)] for i, (_, _, base, end) in enumerate(known)
                         for at in range(0, end - base - max_tokens + 1, max_tokens)]
                begun = np.array([(end - base) // max_tokens * max_tokens for _, _, base, end in known])
                rest = np.array([end - base for _, _, base, end in known]) - begun
                some = np.flatnonzero(rest)
                loss = rest[some] - [end == len(ids) // 4 for _, ids, _, end in (known[i] for i in some)]
                full, last = fill(np.column_stack([rest[some], np.ones_like(some), loss]), limits, cut=True)
                moved = [[(int(some[i]), int(begun[some[i]]) + a, int(begun[some[i]]) + b) for i, a, b in s] for s in [*full, last]]
                yield rows(known, whole + moved[:-1])
                kept = [(known[i][0], known[i][1], known[i][2] + a, known[i][2] + b) for i, a, b in moved[-1]]
        if kept:
            yield rows(kept, _powers_of_two([(i, 0, end - base) for i, (_, _, base, end) in enumerate(kept)]))

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(pack, schema).withColumnRenamed("key", key)


def pack_examples(examples: DataFrame, key: str, tokens: str = "tokens", loss_tokens: str = "loss_tokens",
                  max_tokens: int = 1024, max_segments: int = 16, max_loss_tokens: int = 512) -> DataFrame:
    """Whole examples, such as chats, under all three limits: key, sequence_id, offset.

    An example above a limit has no sequence and no offset; null sizes count as 0.
    """
    limits = np.array([max_tokens, max_segments, max_loss_tokens])
    schema = T.StructType([T.StructField("key", examples.schema[key].dataType),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low in range(0, batch.num_rows, POOL):
                part = batch.slice(low, POOL)
                demands = np.column_stack([part["tokens"].to_numpy(), np.ones(len(part), np.int64), part["loss"].to_numpy()])
                small = np.flatnonzero((demands <= limits).all(axis=1))
                full, last = fill(demands[small], limits)
                place: dict[int, tuple[int, int]] = {}
                for sequence in [*full, last] if last else full:
                    offset = 0
                    for example, start, end in sequence:
                        place[int(small[example])] = (sequence_id, offset)
                        offset += end - start
                    sequence_id += 1
                found = [place.get(i, (None, None)) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays([part["key"], *(pa.array(column, pa.int64()) for column in zip(*found, strict=True))],
                                                 schema.fieldNames())

    source = examples.select(F.col(key).alias("key"), *(F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(alias)
                                                        for name, alias in ((tokens, "tokens"), (loss_tokens, "loss"))))
    return source.mapInArrow(pack, schema).withColumnRenamed("key", key)
