"""Corpus jobs against plain Python, over whole stored tables."""

import hashlib
import re
from collections import Counter

import duckdb
import pytest

from deedlake.llm import jobs, warc
from deedlake.testing import bag_difference

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(folder, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_contamination(spark, folder):
    windows = {}
    for item, text in _rows(folder, "benchmark", "item_id, text"):
        words = _words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    expected = []
    for doc_id, text in _rows(folder, "documents", "doc_id, text"):
        words, hit, items = _words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    items |= found
                    hit.update(range(i, i + size))
        expected.append((doc_id, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                         len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert bag_difference(jobs.find_contamination(spark, folder), expected) == []


def test_url_verdicts(spark, folder):
    expected = []
    for page_id, url in _rows(folder, "pages", "page_id, url"):
        _, scheme, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host, best = host.translate(LOWER), None
        for verdict, rule_host, rule_path in jobs.URL_RULES:
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
                best = max(best or (0,), (len(rule_host + rule_path), rule_host + rule_path, verdict))
        expected.append((page_id, host, path, best and best[1], best[2] if best else "allow"))
    assert bag_difference(jobs.judge_urls(spark, folder), expected) == []


def test_archived_pages(spark, folder):
    pages = [(i, (html or "").encode()) for i, html in _rows(folder, "pages", "page_id, html")]
    first = {}
    for page_id, payload in pages:
        if len(payload) >= 100:
            first[payload] = min(page_id, first.get(payload, page_id))
    expected = []
    for page_id, payload in pages:
        response = first.get(payload, page_id) == page_id
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if response else "revisit",
                         None if response else first[payload]))
    assert bag_difference(jobs.archive_pages(spark, folder), expected) == []


def test_mixed_sources(spark, folder):
    docs = _rows(folder, "documents", "doc_id, source, text")
    sizes, words = Counter(), Counter()
    for doc_id, source, text in docs:
        words[doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_sources, rest = {}, set(order), sum(sizes.values())
    while open_sources:
        shares = {s: rest * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        above = {s for s in open_sources if shares[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in above} or shares
        if not above:
            break
        rest -= sum(target[s] for s in above)
        open_sources -= above
    out, taken, source_of = jobs.mix_sources(spark, folder).collect(), Counter(), {d: s for d, s, _ in docs}
    assert len(out) == len(docs)
    for row in out:
        source = source_of[row["doc_id"]]
        assert row["target"] == pytest.approx(target[source]) and row["source_size"] == sizes[source]
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    assert sum(r["size"] for r in out) == sum(words.values())
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_pages_of_one_id_are_spread_over_shards(spark, tmp_path):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"http://x/{i}", f"{i} " * 40) for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages, str(tmp_path / "pages"), shard_bytes=12_000).collect()
    assert sum(f["records"] for f in files) == 900 and len(files) > 8
    assert max(f["records"] for f in files) < 2 * 900 / len(files)
    assert sorted(r["url"] for r in warc.read_archives(spark, str(tmp_path / "pages")).collect()) == sorted(u for _, u, _ in rows)
