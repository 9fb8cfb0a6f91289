"""Personal data in documents: fixed patterns, and a semi-Markov conditional random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  They also label the
training windows of a random field, which scores whole candidate spans of up to four words
by their shape and context and chooses boundaries and kinds together.  Its spans are added
where no pattern has matched; they also cover secrets such as access tokens.

Only words near a digit or an @ can be personal data here, so the field looks at windows
around these; a window is as long as such words follow one another.  Positions count
characters, ends excluded.  Null texts are empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm import columns

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret"]
#: Longest span the field considers, in words.
MAX_WORDS = 4
TRAINING_DOCS = 2000
TRAINING_WINDOWS = 4000
#: Words scored together; longer windows are scored in slices of as many.
SCORED_WORDS = 8192
#: Characters of the texts searched together, but for a longer one.
SEARCHED_CHARS = 1_000_000

Span = tuple[int, int, str]

DIGIT_RUN = re.compile(r"[0-9]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Named values that label secrets for training.
SECRET = re.compile(r"(?i)\b(?:token|secret|password|api[_-]?key)\b\s*[=:]\s*[\"']?([A-Za-z0-9_+/-]{16,})")
NOT_DIGITS = re.compile(r"[^0-9]+")
SIGNAL = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
EDGES = "\"'`.,;:!?()[]{}<>|#*$%&=_-/\\"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches by start; of each kind leftmost ones that don't overlap.

    Each character is looked at a bounded number of times, whatever the text.
    """
    spans: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                free = domain.end()
                spans.append((start, free, "email"))
        at = text.find("@", at + 1)
    ip_free = card_free = 0
    for run in DIGIT_RUN.finditer(text):
        start = run.start()
        if start >= ip_free and (found := IP.match(text, start)):
            ip_free = found.end()
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
                spans.append((start, ip_free, "ip"))
        if start >= card_free and (found := CARD.match(text, start)):
            card_free = found.end()
            digits = NOT_DIGITS.sub("", found[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((start, card_free, "card"))
    at, free = text.find("+"), 0
    while at >= 0:
        if at >= free and (found := PHONE.match(text, at)):
            free = found.end()
            if 9 <= len(NOT_DIGITS.sub("", found[0])) <= 15:
                spans.append((at, free, "phone"))
        at = text.find("+", at + 1)
    return sorted(spans, key=lambda span: (span[0], BASE_KINDS.index(span[2])))


def signal_words(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the words with a digit or an @; no character is looked at twice."""
    end = 0
    while found := SIGNAL.search(text, end):
        start = found.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, found.start()).end()
        yield start, end


def windows(text: str) -> Iterator[list[tuple[int, int]]]:
    """Bounds of the words around each run of words with a digit or an @, three to each side."""
    held: list[tuple[int, int]] = []
    for start, end in signal_words(text):
        gap = text[held[-1][1]:start] if held and start - held[-1][1] < 200 else None
        between = [(held[-1][1] + w.start(), held[-1][1] + w.end()) for w in WORD.finditer(gap)] if gap is not None else None
        if between is not None and len(between) <= 2:
            held += between
        else:
            if held:
                yield held
            low = max(0, start - 100)
            held = [(low + w.start(), low + w.end()) for w in WORD.finditer(text[low:start])][-3:]
        held.append((start, end))
    if held:
        yield held


COUNTED = [str.isdigit, str.isalpha, lambda c: c in "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ" or c > "\x7f", "@".__eq__, ".".__eq__]


def _binned(values: np.ndarray, *bounds: int) -> np.ndarray:
    return np.searchsorted(np.array(bounds), values, "right")


def features(text: str, words: list[tuple[int, int]]) -> np.ndarray:
    """Numbers of the features that hold for each span, by first word and length in words."""
    n = len(words)
    tokens = [text[a:b] for a, b in words]
    counts = np.zeros((n + MAX_WORDS, len(COUNTED) + 1), np.int64)
    counts[1:n + 1] = [[*(sum(map(test, token)) for test in COUNTED), len(token)] for token in tokens]
    counts = np.cumsum(counts, axis=0)
    before = [0 if i == 0 else 3 if tokens[i - 1][-1] in "=:" else 1 for i in range(n)]
    plus = [token.lstrip("(\"'")[:1] == "+" for token in tokens]
    found = np.zeros((n, MAX_WORDS, 6), np.int64)
    for size in range(1, MAX_WORDS + 1):
        digits, letters, past_f, ats, dots, length = (counts[size:size + n] - counts[:n]).T
        d, l, p = _binned(digits, 1, 4, 9, 12, 16, 20), _binned(letters, 1, 4, 16), _binned(dots, 1, 2, 3, 4)
        valid = np.zeros(n, np.int64)
        for i in np.flatnonzero((digits >= 12) & (digits <= 19) & (letters == 0)):
            if i + size <= n:
                valid[i] = luhn(re.sub("[^0-9]", "", "".join(tokens[i:i + size])))
        parts = [(size - 1) * 14 + d * 2 + plus, 56 + d * 20 + p * 4 + l, 196 + np.minimum(ats, 2) * 20 + p * 4 + l,
                 256 + d * 2 + valid, 270 + np.array(before) * 28 + d * 4 + l,
                 382 + _binned(length, 8, 16, 24, 40, 64) * 4 + (past_f > 0) * 2 + (np.minimum(digits, letters) > 2)]
        found[:, size - 1] = np.column_stack(parts)
    return found


FEATURES = 406


def _scores(found: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each window's spans by start, length and kind; the last kind is "nothing".

    Spans that leave the window can't be chosen; words after its end are nothing.
    """
    scores = weights[found].sum(axis=3)
    scores[:, :, 1:, -1] = -np.inf
    ends = np.arange(found.shape[1])[None, :, None] + np.arange(1, MAX_WORDS + 1)[None, None, :]
    scores[ends > lengths[:, None, None]] = -np.inf
    past = np.arange(found.shape[1])[None, :] >= lengths[:, None]
    scores[past, 0, -1] = 0
    return scores


def _spread(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward sums and each span's probability."""
    many, n = scores.shape[:2]
    spans = np.logaddexp.reduce(scores, axis=3)
    ahead, back = np.full((many, n + 1), -np.inf), np.full((many, n + 1), -np.inf)
    ahead[:, 0] = back[:, n] = 0
    for t in range(1, n + 1):
        ahead[:, t] = np.logaddexp.reduce([ahead[:, t - s] + spans[:, t - s, s - 1] for s in range(1, min(t, MAX_WORDS) + 1)], axis=0)
    for t in range(n - 1, -1, -1):
        back[:, t] = np.logaddexp.reduce([back[:, t + s] + spans[:, t, s - 1] for s in range(1, min(n - t, MAX_WORDS) + 1)], axis=0)
    after = np.stack([np.pad(back[:, s:], ((0, 0), (0, s - 1)), constant_values=-np.inf)[:, :n] for s in range(1, MAX_WORDS + 1)], axis=2)
    return ahead, np.exp(ahead[:, :n, None, None] + scores + after[..., None] - ahead[:, n][:, None, None, None])


def _padded(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(f) for f in found])
    return np.stack([np.pad(f, ((0, lengths.max() - len(f)), (0, 0), (0, 0))) for f in found]), lengths


def train(labelled: list[tuple[str, list[tuple[int, int]], list[Span]]], steps: int = 120, rate: float = 0.3,
          decay: float = 1e-3) -> np.ndarray:
    """Weights that make the labelled spans of the windows most likely, by feature and kind."""
    weights = np.zeros((FEATURES, len(KINDS) + 1))
    if not labelled:
        weights[:, -1] = 1
        return weights
    found, lengths = _padded([features(text, words) for text, words, _ in labelled])
    gold = np.zeros((*found.shape[:3], len(KINDS) + 1))
    for row, (_, words, spans) in enumerate(labelled):
        taken = np.arange(found.shape[1]) < 0
        for start, end, kind in spans:
            inside = [i for i, (a, b) in enumerate(words) if a < end and b > start]
            if inside and len(inside) <= MAX_WORDS and not taken[inside].any():
                gold[row, inside[0], len(inside) - 1, KINDS.index(kind)] = 1
                taken[inside] = True
        gold[row, ~taken, 0, -1] = 1
    squares = np.full_like(weights, 1e-6)
    real = (np.arange(found.shape[1])[None, :] < lengths[:, None])[:, :, None, None]
    for _ in range(steps):
        with np.errstate(invalid="ignore"):
            likely = np.nan_to_num(_spread(_scores(found, lengths, weights))[1])
        wrong = (gold - likely) * real
        slope = np.stack([np.bincount(found.ravel(), np.repeat(wrong[..., k].ravel(), found.shape[3]), FEATURES)
                          for k in range(len(KINDS) + 1)], axis=1) / len(labelled) - decay * weights
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
    return weights


def _best_kinds(text: str, words: list[tuple[int, int]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each span's best kind and its score, in a window of any length."""
    kinds, scores = [], []
    for low in range(0, len(words), SCORED_WORDS):
        first, last = max(0, low - 1), min(len(words), low + SCORED_WORDS + MAX_WORDS)
        found = _scores(features(text, words[first:last])[None], np.array([last - first]), weights)[0, low - first:][:SCORED_WORDS]
        kinds.append(found.argmax(axis=2))
        scores.append(found.max(axis=2))
    return np.concatenate(kinds)[None], np.concatenate(scores)[None]


def _best_spans(texts: list[str], held: list[tuple[int, list]], weights: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The most likely spans of each window as first word, word after the last, kind."""
    lengths = np.array([len(words) for _, words in held])
    if len(held) == 1:
        kind, spans = _best_kinds(texts[held[0][0]], held[0][1], weights)
    else:
        scores = _scores(_padded([features(texts[i], words) for i, words in held])[0], lengths, weights)
        kind, spans = scores.argmax(axis=3), scores.max(axis=3)
    many, n = spans.shape[:2]
    best, size = np.full((many, n + 1), -np.inf), np.ones((many, n + 1), np.int64)
    best[:, 0] = 0
    for t in range(1, n + 1):
        options = np.stack([best[:, t - s] + spans[:, t - s, s - 1] for s in range(1, min(t, MAX_WORDS) + 1)])
        size[:, t], best[:, t] = options.argmax(axis=0) + 1, options.max(axis=0)
    chosen = []
    for row in range(many):
        t, own = int(lengths[row]), []
        while t > 0:
            s = int(size[row, t])
            if (k := int(kind[row, t - s, s - 1])) < len(KINDS):
                own.append((t - s, t, k))
            t -= s
        chosen.append(own[::-1])
    return chosen


def add_spans(texts: list[str], base: list[list[Span]], weights: np.ndarray) -> list[list[Span]]:
    """The pattern spans of each text and those of the field that overlap none of them."""
    held = [(i, words) for i, text in enumerate(texts) for words in windows(text)]
    held.sort(key=lambda window: len(window[1]))
    spans = [list(own) for own in base]
    low = 0
    while low < len(held):
        high = low + 1
        while high < len(held) and (high - low + 1) * len(held[high][1]) <= SCORED_WORDS and len(held[high][1]) <= 2 * len(held[low][1]):
            high += 1
        for (i, words), own in zip(held[low:high], _best_spans(texts, held[low:high], weights), strict=True):
            for first, last, kind in own:
                start, end = words[first][0], words[last - 1][1]
                if kind == KINDS.index("secret") and (value := re.search(r"[A-Za-z0-9_+/-]{8,}$", texts[i][start:end].rstrip(EDGES))):
                    start, end = start + value.start(), start + value.end()
                part = texts[i][start:end]
                start, end = start + len(part) - len(part.lstrip(EDGES)), end - len(part) + len(part.rstrip(EDGES))
                if start < end and all(end <= a or start >= b for a, b, _ in base[i]):
                    spans[i].append((start, end, KINDS[kind]))
        low = high
    return [sorted(own, key=lambda span: (span[0], KINDS.index(span[2]))) for own in spans]


def fit(docs: DataFrame, text: str = "text", max_docs: int = TRAINING_DOCS, max_windows: int = TRAINING_WINDOWS) -> np.ndarray:
    """Train the field on windows of at most ``max_docs`` different texts, labelled by patterns."""
    fitting = docs.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]")).withColumn("hash", F.xxhash64("text"))
    # Only hashes are sorted; texts follow for the chosen ones.
    last = fitting.select("hash").distinct().orderBy("hash").limit(max_docs).agg(F.max("hash")).first()[0]
    chosen = fitting.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("text").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {own[words[0][0]:words[-1][1]] for own in batch["text"].to_pylist() for words in windows(own) if len(words) <= 32}
            yield pa.RecordBatch.from_pydict({"part": pa.array(sorted(parts), pa.string())})

    parts = chosen.mapInArrow(cut, "part string").distinct().orderBy(F.xxhash64("part")).limit(max_windows).toPandas()["part"]
    labelled = []
    for part in parts:
        secrets = [(*found.span(1), "secret") for found in SECRET.finditer(part)]
        spans = pattern_spans(part)
        labelled.append((part, [word.span() for word in WORD.finditer(part)],
                         spans + [s for s in secrets if all(s[1] <= a or s[0] >= b for a, b, _ in spans)]))
    return train(labelled)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _found(column: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, list[str], list[list[Span]], list[list[Span]]]]:
    """Texts in small parts, with their pattern spans and all spans."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False))
    high = 0
    while (low := high) < len(column):
        before = sizes[low - 1] if low else 0
        high = min(low + 256, max(low + 1, int(np.searchsorted(sizes, before + SEARCHED_CHARS, "right"))))
        texts = [value or "" for value in column.slice(low, high - low).to_pylist()]
        base = [pattern_spans(own) for own in texts]
        yield low, texts, base, add_spans(texts, base, weights)


def find(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, pattern matches by kind, their checksum, and all spans."""
    names = ["key", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *(T.StructField(name, T.LongType()) for name in names[1:5]),
                           T.StructField(names[5], T.StringType()), T.StructField(names[6], T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts, base, spans in _found(batch["text"], weights):
                counts = [pa.array([sum(s[2] == kind for s in own) for own in base], pa.int64()) for kind in BASE_KINDS]
                sums = [hashlib.sha256(_joined(own).encode()).hexdigest() for own in base]
                yield pa.RecordBatch.from_arrays([batch["key"].slice(low, len(texts)), *counts, pa.array(sums),
                                                  pa.array([_joined(own) for own in spans])], names)

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(search, schema).withColumnRenamed("key", key)


def redact(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """All rows and columns, every span in the text replaced by its kind, such as ``<EMAIL>``."""
    place = columns.position(docs, text)
    docs = docs.select([F.col(text).cast("string").alias(name) if i == place else column
                        for i, (name, column) in enumerate(zip(docs.columns, columns.own(docs), strict=True))])

    def hide(own: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for start, end, kind in spans:
            if end > at:
                parts += [own[at:start], f"<{kind.upper()}>"] if start >= at else []
                at = end
        return "".join([*parts, own[at:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts, _, spans in _found(batch.column(place), weights):
                part = batch.slice(low, len(texts))
                hidden = [None if null else hide(own, found) for own, found, null in
                          zip(texts, spans, part.column(place).is_null().to_pylist(), strict=True)]
                yield part.set_column(place, batch.schema.names[place], pa.array(hidden, pa.string()))

    return docs.mapInArrow(replace, docs.schema)
