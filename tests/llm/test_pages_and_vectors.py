"""URL rules, archives and vector links against plain Python on small made-up rows."""

from __future__ import annotations

import collections
import gzip
import hashlib
import io
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import components
from quoteflow.llm import embedding_join
from quoteflow.llm import url_filter
from quoteflow.llm import warc

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/fr/", "block"), ("org.x/", "block")]
URLS = [None, "", "no scheme", "http://", "http://Example.ORG/en/12?q#f", "https://m.example.org/es/", "https://example.org/es", "http://org", "http://org/",
        "http://a.com/fr/1", "http://a.com#/fr/", "x://y.org/a://b", "http://notexample.org/es/1", "http://ÄB.org/É?", "http://" + "a." * 500 + "org/" + "b" * 5000]


def test_url_rules(spark):
    def brute(url):
        rest = url.partition("://")[2] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        fits = [(len(rule), verdict, rule) for rule, verdict in RULES for own, _, start in [rule.partition("/")]
                if (host == own or host.endswith("." + own)) and path.startswith("/" + start)]
        return (url, host, path, max(fits)[2], max(fits)[1]) if fits else (url, host, path, None, "allow")

    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    judged = url_filter.judge(pages, rules)
    assert {tuple(row) for row in judged.select("url", "host", "path", "rule", "verdict").collect()} == {brute(url) for url in URLS}
    assert {row.verdict for row in url_filter.judge(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_archives_come_back_whole(spark, tmp_path):
    same = "é" * 600
    rows = [(1, "http://a/ b\n", same), (2, None, same), (5, "u", same), (5, "u", same), (None, "n", same), (7, "s", "short"), (8, "s", "short"), (9, "e", None), (10, "l", "long " * 400_000)]
    pages = spark.createDataFrame(rows, "record_id long, uri string, html string").withColumn("payload", F.encode("html", "UTF-8")).repartition(3)
    files = warc.write(pages, str(tmp_path))
    found = warc.read(files, str(tmp_path)).collect()
    want = collections.Counter()
    for key, _, text in rows:
        data = (text or "").encode()
        revisit = text == same and key != 5
        want[key, "revisit" if revisit else "response", 5 if revisit else None, hashlib.sha1(data).hexdigest(), len(data), None if revisit else data] += 1
    assert collections.Counter((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in found) == want
    assert warc.read(warc.write(pages.limit(0), f"{tmp_path}/none"), f"{tmp_path}/none").count() == 0


def test_damaged_archives_are_noticed():
    member = warc.record_bytes(1, "u", b"payload", warc._sha1(b"payload"), None)
    assert [record[-1] for record in warc.read_records(io.BytesIO(member * 3))] == [b"payload"] * 3
    wrong = gzip.compress(gzip.decompress(member).replace(b"payload", b"pAyload"))
    for damaged in (member[:-20], wrong):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))


def brute_links(vectors: list) -> tuple[list[int], np.ndarray]:
    sound = [v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    units = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(8) for v, ok in zip(vectors, sound, strict=True)])
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    root = components.smallest_linked(len(vectors), *np.nonzero(linked))
    return linked.sum(axis=1).tolist(), root


@pytest.mark.parametrize("tile", [16, 4096])
def test_vector_links(spark, tmp_path, monkeypatch, tile):
    monkeypatch.setattr(embedding_join, "TILE", tile)
    monkeypatch.setattr(embedding_join, "LEADING", 3)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] * rng.uniform(0.1, 9) + rng.normal(size=8) * 0.25).tolist() for i in range(250)]
    vectors += [vectors[0]] * 30 + [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0] * 5, []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node int").repartition(4)
    links, root = brute_links(vectors)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.join(table, f"{tmp_path}/a").collect()}
    assert found == {i: (n, int(c)) for i, (n, c) in enumerate(zip(links, root, strict=True))}
    assert sum(links) > 1000
    assert embedding_join.join(table.limit(0), f"{tmp_path}/b").count() == 0


def test_components_of_a_long_chain(spark, tmp_path):
    order = np.random.default_rng(1).permutation(300)
    chain = [(int(a), int(b)) for a, b in zip(order, order[1:], strict=False) if a != 7] + [(1000, 1001)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long"), str(tmp_path)).collect()}
    ids = {node: i for i, node in enumerate(sorted({x for pair in chain for x in pair}))}
    names = sorted(ids)
    root = components.smallest_linked(len(ids), np.array([ids[a] for a, _ in chain]), np.array([ids[b] for _, b in chain]))
    assert found == {node: names[root[i]] for node, i in ids.items()}
