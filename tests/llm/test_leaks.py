"""Leaked benchmark passages against brute force, over texts made up here."""

import random
import re

import pytest

from lurekit.llm import benchmark_leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(text, items):
    words, hit, leaked = WORD.findall(lower(text)), set(), set()
    for item, other in items:
        other = WORD.findall(lower(other))
        width = min(10, len(other))
        runs = {tuple(other[i : i + width]) for i in range(len(other) - width + 1)} if width else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in runs:
                hit.update(range(i, i + width))
                leaked.add(str(item))
    return len(words), len(hit), sorted(leaked) if hit else []


def sentence(r, n, vocabulary=300):
    return " ".join(r.choice(["é", "Ünd", "x-1", "it's", "ß"]) if r.random() < 0.1 else f"W{r.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables():
    r = random.Random(5)
    items = [(i, sentence(r, n)) for i, n in enumerate([40, 35, 10, 11, 9, 3, 2, 1, 25, 60])]
    items += [(20, None), (21, ""), (22, "?!"), (23, "a " * 30), (1, items[8][1]), (24, items[0][1]), (None, items[0][1])]
    texts = [None, "", " .,\n", "a " * 50, "A, a; " * 5000, "a " * 29 + "b", items[5][1].upper(), "one " + items[7][1] + " x"]
    for _ in range(60):
        item = WORD.findall(r.choice(items[:10])[1])
        start = r.randrange(len(item))
        texts.append(f"{sentence(r, r.randrange(30))}\n{'  '.join(item[start : start + r.randrange(5, 30)])}.{sentence(r, r.randrange(20))}")
    return items, texts


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_leaks_match_brute_force(spark, tables, monkeypatch, item_bytes):
    """The result is the same whether one scan holds all items or several share them."""
    monkeypatch.setattr(benchmark_leaks, "ITEM_BYTES", item_bytes)
    items, texts = tables
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)] + [(1, texts[1]), (8, texts[8])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = benchmark_leaks.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    known = [x for x in items if x[0] is not None]
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == sorted((str(i), *expected(t, known)) for i, t in rows)
    by_id = dict(rows)
    for r in found:
        for item, start, end in r.spans:
            assert r.doc_id is None or expected(by_id[r.doc_id][start:end], [(i, t) for i, t in known if str(i) == item])[2] == [item]


def test_empty_tables(spark, tables):
    items = spark.createDataFrame(tables[0], "item_id long, text string")
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert benchmark_leaks.find_leaks(documents.limit(0), items).count() == 0
    assert [tuple(r)[:3] for r in benchmark_leaks.find_leaks(documents, items.limit(0)).collect()] == [(1, 2, 0)]
