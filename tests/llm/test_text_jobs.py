"""Text operators against plain Python on small made-up rows, odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest

from quoteflow.llm import jaccard_join
from quoteflow.llm import language_scores
from quoteflow.llm import license_scan
from quoteflow.llm import packing
from quoteflow.llm import personal_data
from quoteflow.llm import piece_encoding
from quoteflow.llm import quality_rules
from quoteflow.llm import tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, key long, path string"


def prose(seed: int, count: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéß"), rng.integers(2, 8))) for _ in range(count))


def changed(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


LONG = prose(1, 20_000)
TEXTS = [None, "", " \n\t ", "one", "a b c d", "a b c d", "line\nline\n\nline\n line", "#*$ %&| <> x", "A\u2028B é\u00a0ü",
         "again and again and again and again and again and again", prose(2, 300), prose(2, 300), changed(prose(2, 300), [150]),
         changed(prose(2, 300), [20, 150]), changed(prose(2, 300), list(range(0, 300, 12))), prose(3, 80), prose(3, 80) + " end",
         LONG, changed(LONG, [5, 9000]), "MIT License. Apache  license; the GNU General Public License and mit-license"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond the text clash with names that operators use; a key is null and one repeated."""
    rows = [(i, text, "x", 7, "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[10], (None, "no key at all here", "x", 7, "y"), (3, "other text", "x", 7, "y")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(rows) -> collections.Counter:
    return collections.Counter(tuple(row) for row in rows)


def by_text(docs, per_text) -> collections.Counter:
    return collections.Counter((row.doc_id, *per_text(row.text or "")) for row in docs.collect())


def text_counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(docs, empty):
    judged = quality_rules.judge(docs, [])
    assert counted(judged.select("doc_id", *quality_rules.COUNTS[:5]).collect()) == by_text(docs, text_counts)
    assert quality_rules.judge(empty, []).count() == 0
    for row in judged.collect():
        assert row.kept == (row.n_words >= 10 and 5 * row.n_repeat_words <= row.n_words)


def test_quality_rules_generalise(spark):
    rng = np.random.default_rng(5)
    texts = [(i, " ".join(prose(i, 40).split(" ")) if i % 4 else " | ".join(prose(i, 40).split(" ")), int(i % 4 > 0)) for i in range(400)]
    rng.shuffle(texts)
    table = spark.createDataFrame([(int(i), str(t), int(q)) for i, t, q in texts], "doc_id long, text string, quality int")
    rules = quality_rules.fit_rules(table.where("doc_id < 300").select("doc_id", "text"), table.select("doc_id", "quality"))
    unseen = table.where("doc_id >= 300").select("doc_id", "text")
    kept = {row.doc_id for row in quality_rules.keep_good(unseen, rules).collect()}
    assert kept == {i for i in range(300, 400) if i % 4}
    assert quality_rules.fit_rules(unseen, table.limit(0)) == []


def shingles(text: str) -> set:
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_links(rows: list) -> tuple[list[int], list]:
    sets = [shingles(row.text or "") for row in rows]
    linked = [[j for j in range(len(rows)) if i != j and sets[i] and sets[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
              for i in range(len(rows))]
    smallest = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - seen
            seen |= new
            todo += new
        smallest.append(min((rows[j].doc_id for j in seen if rows[j].doc_id is not None), default=None))
    return [len(own) for own in linked], smallest


def test_similar_documents(spark, docs, empty, tmp_path):
    rows = docs.collect()
    links, smallest = brute_links(rows)
    found = jaccard_join.join(docs, f"{tmp_path}/a")
    assert counted(found.select("doc_id", "n_links", "component_id").collect()) == collections.Counter(
        (row.doc_id, n, c) for row, n, c in zip(rows, links, smallest, strict=True))
    assert max(links) >= 3
    kept = jaccard_join.keep_one(docs, f"{tmp_path}/b")
    assert kept.columns == docs.columns
    groups = {c for n, c in zip(links, smallest, strict=True) if n}
    assert kept.count() == links.count(0) + len(groups)
    assert jaccard_join.join(empty, f"{tmp_path}/c").count() == 0
    assert jaccard_join.keep_one(empty, f"{tmp_path}/d").count() == 0


def test_crowded_groups_keep_all_links(spark, tmp_path, monkeypatch):
    """One text changed at a different place each: more than a bucket, a block and a level hold."""
    monkeypatch.setattr(jaccard_join, "BUCKET", 16)
    monkeypatch.setattr(jaccard_join, "BLOCK", 50)
    base = prose(9, 240)
    rows = [(i, changed(base, [i])) for i in range(200)] + [(1000 + i, base) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.join(table, str(tmp_path)).collect()
    assert {(row.n_links, row.component_id) for row in found} == {(299, 0)}


def test_license_phrases(docs, empty):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})

    def brute(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(lower))
        found = [(i, label) for phrase, label in license_scan.PHRASES.items() for own in [phrase.split()]
                 for i in range(len(words)) if words[i:i + len(own)] == own]
        return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({x for _, x in found})))

    found = license_scan.scan(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert counted(found.collect()) == by_text(docs, brute)
    assert license_scan.scan(empty).count() == 0


def test_license_notices_with_changes(spark):
    notice = next(iter(license_scan.NOTICES)).split()
    texts = [" ".join(["before", *notice, "after"]), " ".join([*notice[:12], "very", *notice[12:]]), " ".join(notice[:9]), prose(4, 50)]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.labels for row in found} == {0: "mit", 1: "mit", 2: "", 3: ""}
    with pytest.raises(ValueError):
        license_scan.template_grams(spark, {"alone": "x"}, {})


#: Made-up personal data and strings that only look like it.
PERSONAL = ["Write to a.b+c@mail-1.example.com, b@c or @x.y now", "10.0.0.255 and 1.2.3.4.5.6.7.8 but 300.1.1.1", "x@y.z@w.v ..@a.b",
            "Card 4111 1111 1111 1111 or 4111-1111-1111-1112 and 42", "Call +1 (555) 010-0199 or +49 30 1234 or ++12345678901", "9" * 5000 + "@", "+1" * 400]


def test_personal_data_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, part):
        digits = re.sub("[^0-9]", "", part)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in part.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    for text in PERSONAL:
        want = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if good(kind, m[0])]
        assert personal_data.pattern_spans(text) == [(start, end, kind) for start, _, end, kind in sorted(want)]


def test_personal_data_report(spark):
    """Counts, checksum and spans of made-up rows, null and empty ones and a repeated key among them."""
    rows = [(i % 9, text) for i, text in enumerate([*PERSONAL, None, "", "no data at all", "mail c@d.example 1.2.3.4", PERSONAL[0]])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = personal_data.find(table, personal_data.fit(table)).collect()
    wanted = collections.Counter()
    for key, text in rows:
        spans = personal_data.pattern_spans(text or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        wanted[key, *(sum(s[2] == kind for s in spans) for kind in personal_data.BASE_KINDS), hashlib.sha256(listed.encode()).hexdigest()] += 1
    assert counted(row[:6] for row in found) == wanted
    for row in found:
        spans = [span.split(":") for span in row.spans.split(",") if span]
        assert [int(start) for _, start, _ in spans] == sorted(int(start) for _, start, _ in spans)
        assert sum(kind in personal_data.BASE_KINDS for kind, _, _ in spans) >= sum(row[1:5])


def test_spans_of_long_windows_are_the_same_in_slices(monkeypatch):
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(personal_data.FEATURES, len(personal_data.KINDS) + 1))
    texts = [" ".join(str(number) for number in rng.integers(0, 10 ** 9, 700)), "x 12 y", "mail a@b.example 3"]
    base = [personal_data.pattern_spans(text) for text in texts]
    whole = personal_data.add_spans(texts, base, weights)
    monkeypatch.setattr(personal_data, "SCORED_WORDS", 50)
    assert personal_data.add_spans(texts, base, weights) == whole and len(whole[0]) > 10


def test_words_without_an_end_are_searched_once():
    weights = np.zeros((personal_data.FEATURES, len(personal_data.KINDS) + 1))
    weights[:, -1] = 1
    texts = ["x" * 2_000_000, "日" * 500_000 + "1" + "本" * 500_000]
    assert personal_data.add_spans(texts, [[], []], weights) == [[], []]
    assert list(personal_data.signal_words("a b1c\u2003@ d 2")) == [(2, 5), (6, 7), (10, 11)]


def test_personal_data_is_redacted(spark, docs, empty):
    """The field learns from named tokens and then finds unnamed places beside patterns."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(300):
        secret = "".join(rng.choice(list("0123456789abcdef"), 40))
        rows.append((i, f'{prose(i, 6)} token = "{secret}" {prose(i + 1, 3)} 10.1.2.{i % 250} in {1900 + i % 100} end'))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    weights = personal_data.fit(table.where("doc_id < 200"))
    hidden = personal_data.redact(table.where("doc_id >= 200"), weights).collect()
    assert all('token = "<SECRET>"' in row.text and " <IP> in 19" in row.text for row in hidden)
    assert personal_data.find(empty, weights).count() == 0
    same = personal_data.redact(docs, weights)
    assert same.columns == docs.columns and counted(same.collect()) == counted(docs.collect())


def test_field_probabilities_equal_enumeration():
    """Forward sums against all ways to cut a short window."""
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(1, 4, personal_data.MAX_WORDS, 3))
    for start in range(4):
        scores[0, start, 4 - start:] = -np.inf
    total = 0.0

    def ways(at, value):
        nonlocal total
        if at == 4:
            total += math.exp(value)
        else:
            for size in range(1, 5 - at):
                for kind in range(3):
                    ways(at + size, value + scores[0, at, size - 1, kind])

    ways(0, 0.0)
    ahead, likely = personal_data._spread(scores)
    assert math.isclose(ahead[0, 4], math.log(total))
    assert math.isclose(sum(likely[0, s, n].sum() for s in range(4) for n in range(4 - s) if s <= 1 < s + n + 1), 1.0)


def test_language_scores(docs, empty, tmp_path, monkeypatch):
    monkeypatch.setattr(language_scores, "CHUNK_WORDS", 50)
    rows = [WORD.findall(row.text or "") for row in docs.collect()]

    def grams(words):
        return collections.Counter(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))

    total, size = sum(map(grams, rows), collections.Counter()), sum(map(len, rows))

    def brute(text):
        words = WORD.findall(text)
        own, score = grams(words), 0.0
        for i in range(len(words)):
            for n in range(min(3, i + 1), 0, -1):
                gram = tuple(words[i - n + 1:i + 1])
                count = total[gram] - own[gram]
                if n == 1 or count:
                    before = total[gram[:-1]] - own[gram[:-1]] if n > 1 else size - len(words)
                    score += math.log(max(count, 0.4) / before) + (3 - n) * math.log(0.4)
                    break
        return len(words), round(score, 4) if words else None

    found = language_scores.score(docs, f"{tmp_path}/a").collect()
    assert collections.Counter((r.doc_id, r.n_words, None if r.log_score is None else round(r.log_score, 4)) for r in found) == by_text(docs, brute)
    assert language_scores.score(empty, f"{tmp_path}/b").count() == 0


def test_ngrams_of_nearly_equal_hash_have_their_own_counts(spark, tmp_path):
    """The hashes of the first two texts differ only after 42 bits."""
    rows = [(0, "one two x776213"), (1, "three four y294695"), (2, "one two")]
    found = language_scores.score(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), f"{tmp_path}/a").collect()
    once, unseen = math.log(0.4), math.log(0.4 / 5) + 2 * math.log(0.4)
    want = {0: math.log(1 / 5) + 2 * once + once + unseen, 1: 3 * unseen, 2: math.log(1 / 6) + 2 * once + once}
    assert {row.doc_id: row.log_score for row in found} == pytest.approx(want)


def test_count_after_a_new_beginning_is_not_used():
    row = {"lengths": [3], "words": np.arange(3, dtype=np.uint64).tobytes(), "numbers": language_scores._squeeze(np.arange(3, dtype=np.uint32))}
    scores = language_scores.document_scores(row, np.array([1, 1, 1, 1, 1, 2]), 8)
    assert scores == pytest.approx(3 * (math.log(0.4 / 5) + 2 * math.log(0.4)))


def test_pieces_equal_the_library_and_come_back(docs, empty):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = np.random.default_rng(4)
    texts = ["", " ", "  a   b ", "\x00\n①é日本", "▁x▁", "a" * 300, *("".join(rng.choice(list("thean ing  é①\n."), 40)) for _ in range(300))]
    for text, ids in zip(texts, piece_encoding.encode(texts, model), strict=True):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == library.encode(text)
        assert piece_encoding.decode(ids, model) == text.replace("▁", " ")
    encoded = piece_encoding.encode_documents(docs, model)
    assert counted(piece_encoding.decode_documents(encoded, model).select("doc_id", "text").collect()) == by_text(docs, lambda text: (text,))
    assert piece_encoding.decode_documents(piece_encoding.encode_documents(empty, model), model).count() == 0


def test_very_short_documents_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    short = spark.createDataFrame([(i, "a b" if i % 2 else "") for i in range(6000)], "doc_id long, text string").coalesce(1)
    sizes = [row.size for row in packing.pack_documents(short, path).groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "size").collect()]
    assert sum(sizes) == 12_000 and sum(size == 1024 for size in sizes) == 11


def test_packed_documents_hold_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, with_ids=True).toPandas()
    texts = {row.doc_id: row.text or "" for row in docs.collect() if row.doc_id is not None}
    for key, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids[-1] == 0 and len(ids) == own["doc_tokens"].iloc[0]
        assert key in (3, 10) or ids[:-1] == tokenizer.encode(texts[key], add_special_tokens=False).ids
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        size = int(own["length"].sum())
        assert size <= 1024 and size & (size - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_very_long_white_space_has_token_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "a b"]
    for text, ids in zip(texts, tokens.encode(texts, path), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_name_of_a_special_token_is_one_id():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    quoted, before, after = (np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(["see  <|endoftext|> here", "see  ", " here"], path))
    assert quoted == [*before, 50256, *after]


def test_examples_stay_whole_under_all_limits(spark):
    rng = np.random.default_rng(6)
    rows = [(i, int(t), int(t * s * 0.55)) for i, (t, s) in enumerate(zip(rng.integers(1, 900, 600), rng.random(600), strict=True))]
    table = spark.createDataFrame([*rows, (600, 5000, 1), (601, None, None)], "id long, tokens long, loss_tokens long").coalesce(2)
    placed = packing.pack_examples(table, "id").toPandas().merge(table.toPandas().fillna(0), on="id")
    assert placed[placed["id"] == 600]["sequence_id"].isna().all()
    sums = placed.dropna().groupby("sequence_id").agg({"tokens": "sum", "loss_tokens": "sum", "id": "count"})
    assert (sums <= [1024, 512, 16]).all().all() and sums["id"].sum() == 601
    bound = max(placed["tokens"].sum() - 5000, 2 * placed["loss_tokens"].sum()) / 1024
    assert len(sums) <= 1.25 * bound
