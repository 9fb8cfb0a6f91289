"""Quality rules for documents, learned as a decision list.

Every document gets a row of text statistics.  Two fixed rules reject texts of under ten
words and texts in which over a fifth of the words stand in repeated five-word windows.
Further rules are learned by sequential covering from labelled documents: one conjunction
of thresholds is grown at a time on two thirds of the rows, pruned on the rest, and kept
only if it is precise on both; the rows it covers are then set aside.  The list becomes
one ordered Spark conditional expression, so applying it is a plain projection.

Null texts count as empty.  Statistics cover whole texts.  A document without label, or a
label without document, takes no part in learning; without labelled rows of both kinds
only the fixed rules hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm import columns
from quoteflow.llm import word_hashes as wh

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = wh.byte_class((0x41, 0x5A))
DIGITS = wh.byte_class((0x30, 0x39))
MARKS = wh.byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
NOT_CONTINUED = ~wh.byte_class((0x80, 0xBF))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks"]

#: Ratios the learned rules may test, as SQL over the counts.
RATIOS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}

#: (ratio, "<=" or ">", threshold); all conditions of a rule must hold.
Rule = list[tuple[str, str, float]]


def _block_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The counts of each text of a block, one column for each of COUNTS."""
    texts = len(starts) - 1
    begin, end = wh.word_bounds(data, starts, wh.BETWEEN_BLANKS)
    n_words = wh.per_text(begin, starts)
    prefix = wh.prefix_hashes(data)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[starts])

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, starts)
    line_start, line_end = breaks[:-1], breaks[1:].copy()
    ends_in_break = data[line_end - 1] == 0x0A if len(line_end) else np.zeros(0, bool)
    line_end -= ends_in_break
    first = np.searchsorted(begin, line_start)
    filled = np.searchsorted(begin, line_end) > first
    line_start, line_end = line_start[filled], line_end[filled]
    line_text = np.searchsorted(starts, line_start, "right") - 1
    lines = np.bincount(line_text, minlength=texts)
    keys = wh.span_hashes(prefix, line_start, line_end) + line_text.astype(np.uint64) * wh.MIX
    different = np.bincount(line_text[np.unique(keys, return_index=True)[1]], minlength=texts)

    words = wh.span_hashes(prefix, begin, end)
    text_of_word = np.repeat(np.arange(texts), n_words)
    at = wh.whole_windows(text_of_word, WINDOW)
    windows = wh.window_hashes(words, WINDOW)[at] + text_of_word[at].astype(np.uint64) * wh.MIX
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows]
        np.add.at(steps, found, 1)
        np.add.at(steps, found + WINDOW, -1)
    repeated = np.bincount(text_of_word[np.cumsum(steps)[:-1] > 0], minlength=texts)

    in_word = wh.BETWEEN_BLANKS[data]
    return np.column_stack([n_words, total(in_word & NOT_CONTINUED[data]), total(SYMBOLS[data]),
                            lines - different, repeated, lines, total(UPPER[data]),
                            total(DIGITS[data]), total(MARKS[data])]).astype(np.int64)


def with_counts(docs: DataFrame, text: str = "text", column: str = "text_counts") -> DataFrame:
    """All rows and columns, and the text's counts in one more struct column.

    The struct column replaces one of its name.
    """
    docs = docs.drop(column)
    place = columns.position(docs, text)
    fields = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_block_counts(data, starts) for _, _, data, starts in wh.text_blocks(batch.column(place))]
            counts = np.vstack(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
            found = pa.StructArray.from_arrays([pa.array(counts[:, i]) for i in range(len(COUNTS))], COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, column])

    schema = T.StructType([*docs.schema.fields, T.StructField(column, fields)])
    return docs.mapInArrow(count, schema)


def fixed_rejection(counts: str = "text_counts") -> Column:
    """True for texts that are too short or repeat themselves."""
    c = F.col(counts)
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])


def _ratio(name: str, counts: str) -> Column:
    sql = RATIOS[name]
    for count in COUNTS:
        sql = sql.replace(count, f"`{counts}`.`{count}`")
    return F.expr(sql)


def rejection(rules: list[Rule], counts: str = "text_counts") -> Column:
    """The learned list as an ordered conditional expression: true where a rule rejects."""
    listed = None
    for rule in rules:
        holds = F.lit(True)
        for name, sign, threshold in rule:
            value = _ratio(name, counts)
            holds = holds & (value <= threshold if sign == "<=" else value > threshold)
        listed = F.when(holds, True) if listed is None else listed.when(holds, True)
    return F.lit(False) if listed is None else listed.otherwise(False)


def _covered(values: dict[str, np.ndarray], rule: Rule, rows: int) -> np.ndarray:
    held = np.ones(rows, dtype=bool)
    for name, sign, threshold in rule:
        held &= values[name] <= threshold if sign == "<=" else values[name] > threshold
    return held


def _precision(bad: np.ndarray, held: np.ndarray) -> float:
    """Share of bad rows among the covered, with one good row added for caution."""
    return float(bad[held].sum() / (held.sum() + 1))


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, held: np.ndarray,
                    cuts: int) -> tuple[float, tuple[str, str, float] | None]:
    """The threshold that gains most information about bad rows within the covered ones.

    It is moved half way towards the nearest bad row, away from the good ones.
    """
    before = np.log2(max(bad[held].mean(), 1e-9))
    best, chosen = 0.0, None
    for name, column in values.items():
        inside = column[held]
        for threshold in np.unique(np.quantile(inside, np.linspace(0, 1, cuts + 1)[:-1])):
            for sign, part in (("<=", inside <= threshold), (">", inside > threshold)):
                hits = int(bad[held][part].sum())
                if hits:
                    gain = hits * (np.log2(hits / (part.sum() + 1)) - before)
                    if gain > best:
                        nearest = inside[part & bad[held]]
                        nearest = nearest.max() if sign == "<=" else nearest.min()
                        best, chosen = gain, (name, sign, float(threshold + nearest) / 2)
    return best, chosen


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95,
                min_rows: int = 5, max_rules: int = 12, max_conditions: int = 4, cuts: int = 64) -> list[Rule]:
    """Sequential covering: rules in the order found, each precise on rows it wasn't grown on."""
    rules: list[Rule] = []
    grow = np.arange(len(bad)) % 3 != 2
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < max_rules and bad[left].any():
        rule: Rule = []
        held = left & grow
        while len(rule) < max_conditions and held.any() and not bad[held].all():
            _, condition = _best_condition(values, bad, held, cuts)
            if condition is None:
                break
            rule.append(condition)
            held &= _covered(values, [condition], len(bad))
        check = left & ~grow
        scored = [(_precision(bad, check & _covered(values, rule[:n], len(bad))), -n) for n in range(1, len(rule) + 1)]
        if not scored:
            break
        rule = rule[:-max(scored)[1]]
        held = left & _covered(values, rule, len(bad))
        unseen = held & ~grow
        if held.sum() < min_rows or not unseen.any() or min(bad[held].mean(), bad[unseen].mean()) < min_precision:
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              quality: str = "quality", max_training_rows: int = 20_000) -> list[Rule]:
    """Learn the list from labelled documents; quality 0 is to be rejected.

    At most ``max_training_rows`` labels, those with the smallest hashes of their keys,
    are joined to the documents, and only their statistics reach the driver.
    """
    chosen = (labels.where(F.col(quality).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("labelled")).agg(F.min(quality).alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_training_rows))
    known = docs.select(F.col(key).alias("labelled"), F.col(text).alias("text")).join(F.broadcast(chosen), "labelled")
    counted = with_counts(known.select("labelled", "label", "text")).where(~fixed_rejection())
    rows = (counted.select("labelled", "label", *[_ratio(name, "text_counts").alias(name) for name in RATIOS])
            .orderBy(F.xxhash64("labelled", F.lit(1)), *RATIOS).limit(max_training_rows).toPandas())
    bad = rows["label"].to_numpy() == 0
    if not len(rows) or bad.all() or not bad.any():
        return []
    return learn_rules({name: rows[name].to_numpy(dtype=float) for name in RATIOS}, bad)


def judge(docs: DataFrame, rules: list[Rule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, counts, and whether the fixed and all rules keep it."""
    counted = with_counts(docs.select(F.col(key), F.col(text).alias("text")), "text")
    return (counted.withColumn("base_failed", fixed_rejection())
            .withColumn("kept", ~F.col("base_failed") & ~rejection(rules))
            .select(key, "text_counts.*", "base_failed", "kept"))


def keep_good(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    column = columns.unused(docs, "text_counts")
    kept = with_counts(docs, text, column).where(~fixed_rejection(column) & ~rejection(rules, column))
    return kept.select(columns.own(docs))
