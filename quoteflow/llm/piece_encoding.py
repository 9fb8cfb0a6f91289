"""Encoding of texts into the pieces of a BPE model with byte fallback, and back.

Pieces never reach over a blank, so texts are cut before their blanks and each different
word is encoded once.  New words are put one after another and their suffixes sorted.  A
binary search for every piece then gives all places where it stands.  These edges, ordered
by where they end, are relaxed from left to right: the last piece up to a place is the one
that the model would leave unmerged beside the last piece before it.  That makes the result
equal to merging pairs by rank, word by word, without merging anything but pairs of pieces.

Characters without a piece become the pieces of their bytes.  Null texts are empty and have
no pieces.  Blanks and the model's own sign for them are the same, as in the model.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = "▁"
#: A blank or several, and what follows up to the next.
UNIT = re.compile(" +[^ ]*")
#: A byte that stands in no text, between words; only 0xFF is larger.
BORDER = 0xFE
#: Words and pairs of pieces remembered by a process; words once more, from the time before.
CACHED_WORDS = 300_000
CACHED_PAIRS = 2_000_000
#: Characters of new words indexed together.
INDEX_CHARS = 200_000


class Pieces:
    """A model's pieces in sorted order, its byte pieces, and what is known of pairs and words."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        names = [model.id_to_piece(i).replace(BLANK, " ") for i in range(len(model))]
        if any(re.search("[^ ] ", name) for name, other in zip(names, special, strict=True) if not other):
            raise ValueError("a piece of this model reaches over a blank")
        own = sorted((name.encode(), i) for i, (name, other) in enumerate(zip(names, special, strict=True)) if not other)
        self.ids = np.array([i for _, i in own])
        self.sizes = np.array([len(name) for name, _ in own])
        self.width = int(self.sizes.max())
        self.sorted = np.array([name for name, _ in own])
        self.after = np.array([name + b"\xff" for name, _ in own])
        self.one_char = np.array([len(name.decode()) == 1 for name, _ in own])
        self.rank = {name.decode(): model.get_score(i) for name, i in own}
        self.names = [name.decode() for name, _ in own]
        self.bytes = np.array([model.piece_to_id(f"<0x{i:02X}>") for i in range(256)])
        self.text = [b"" if model.is_control(i) or model.is_unknown(i) else names[i].encode() for i in range(len(names))]
        for value, i in enumerate(self.bytes.tolist()):
            self.text[i] = bytes([value])
        self.pairs, self.apart = np.zeros(0, np.int64), np.zeros(0, bool)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging by rank gives exactly these two pieces for their joint text."""
        symbols = list(self.names[left] + self.names[right])
        while len(symbols) > 2:
            best, at = max((self.rank.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)))
            if best == -np.inf:
                break
            symbols[-at:2 - at] = [symbols[-at] + symbols[1 - at]]
        return symbols == [self.names[left], self.names[right]] and symbols[0] + symbols[1] not in self.rank

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``stay_apart`` for many pairs; -1 stands for no piece and fits all."""
        fits = (left < 0) | (right < 0)
        keys = (left * len(self.ids) + right)[~fits]
        wanted = np.unique(keys)
        place = np.searchsorted(self.pairs, wanted)
        new = wanted[(place == len(self.pairs)) | (self.pairs[np.minimum(place, len(self.pairs) - 1)] != wanted)] if len(self.pairs) else wanted
        if len(new):
            found = np.array([self.stay_apart(*divmod(key, len(self.ids))) for key in new.tolist()])
            at = np.searchsorted(self.pairs, new)
            self.pairs, self.apart = np.insert(self.pairs, at, new), np.insert(self.apart, at, found)
        fits[~fits] = self.apart[np.searchsorted(self.pairs, keys)]
        return fits


@functools.cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


def _edges(data: np.ndarray, chars: np.ndarray, known: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece of every place where a piece stands; -1 for characters without one."""
    padded = np.concatenate([data, np.full(known.width, BORDER, np.uint8)])
    suffixes = np.ndarray((len(data),), f"S{known.width}", padded, strides=(1,))[chars]
    order = np.argsort(suffixes)
    ordered = suffixes[order]
    low, high = np.searchsorted(ordered, known.sorted), np.searchsorted(ordered, known.after)
    times = high - low
    piece = np.repeat(np.arange(len(times)), times)
    start = chars[order[np.arange(len(piece)) - np.repeat(np.cumsum(times) - times, times) + low[piece]]]
    alone = np.setdiff1d(chars, start[known.one_char[piece]], assume_unique=True)
    next_char = np.append(chars[1:], len(data))
    ends = next_char[np.searchsorted(chars, alone)]
    ends -= data[ends - 1] == BORDER
    return (np.concatenate([start, alone]), np.concatenate([start + known.sizes[piece], ends]),
            np.concatenate([piece, np.full(len(alone), -1)]))


def match(words: list[str], known: Pieces) -> list[bytes]:
    """Ids of each word as unsigned 32-bit numbers, by matching all words together."""
    data = np.frombuffer(b"".join([word.encode() + bytes([BORDER]) for word in words]), np.uint8)
    stops = np.flatnonzero(data == BORDER)
    begins = np.append(0, stops[:-1] + 1)
    chars = np.flatnonzero((data & 0xC0 != 0x80) & (data != BORDER))
    start, end, piece = _edges(data, chars, known)
    word = np.searchsorted(stops, start)
    order = np.lexsort((start, end, end - begins[word]))
    start, end, piece, reach = start[order], end[order], piece[order], (end - begins[word])[order]
    last, before = np.full(len(data) + 1, -1), np.full(len(data) + 1, -1)
    steps = np.append(np.flatnonzero(np.diff(reach, prepend=-1)), len(reach))
    for low, high in zip(steps, steps[1:], strict=False):
        s, e, p = start[low:high], end[low:high], piece[low:high]
        fits = (before[s] >= 0) | (s == begins[np.searchsorted(stops, s)])
        fits &= known.compatible(last[s], p)
        last[e[fits][::-1]], before[e[fits][::-1]] = p[fits][::-1], s[fits][::-1]
    at, row, found = stops.copy(), np.arange(len(words)), []
    while len(row):
        open_rows = at > begins[row]
        at, row = at[open_rows], row[open_rows]
        found.append((row, before[at], at, last[at]))
        at = before[at]
    row, start, end, piece = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((start, row))
    row, start, end, piece = row[order], start[order], end[order], piece[order]
    times = np.where(piece < 0, end - start, 1)
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    piece, start, row = np.repeat(piece, times), np.repeat(start, times), np.repeat(row, times)
    ids = np.where(piece < 0, known.bytes[data[np.minimum(start + step, len(data) - 1)]], known.ids[piece]).astype("<u4")
    return [part.tobytes() for part in np.split(ids, np.searchsorted(row, np.arange(1, len(words))))]


def encode(texts: list[str], path: str) -> list[bytes]:
    """Ids of each text as unsigned 32-bit little-endian numbers; ``path`` is a model file."""
    known = pieces(path)
    split = [UNIT.findall(" " + text.replace(BLANK, " ")) if text else [] for text in texts]
    if len(known.words) > CACHED_WORDS:
        known.words, known.older = {}, known.words
    if len(known.pairs) > CACHED_PAIRS:
        known.pairs, known.apart = known.pairs[:0], known.apart[:0]
    new, size = [], 0
    wanted = {word for words in split for word in words} - known.words.keys()
    known.words |= {word: known.older[word] for word in wanted & known.older.keys()}
    for word in sorted(wanted - known.older.keys()):
        new.append(word)
        size += len(word)
        if size >= INDEX_CHARS:
            known.words.update(zip(new, match(new, known), strict=True))
            new, size = [], 0
    if new:
        known.words.update(zip(new, match(new, known), strict=True))
    return [b"".join(map(known.words.__getitem__, words)) for words in split]


def decode(ids: np.ndarray, path: str) -> str:
    """The text of some ids, without the blank that encoding puts before it."""
    text = pieces(path).text
    return b"".join([text[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, and the ids of its pieces as ``piece_ids``."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("piece_ids", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                encoded = encode([own or "" for own in part["text"].to_pylist()], model)
                ends = np.cumsum([0, *(len(own) // 4 for own in encoded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays([part["key"], ids], ["key", "piece_ids"])

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, model: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """All rows and columns, and the decoded text in place of a column of that name; null ids are empty."""
    encoded = encoded.drop(text)
    place = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                texts = [decode(own.values.to_numpy(), model) if own.is_valid else "" for own in part.column(place)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))
