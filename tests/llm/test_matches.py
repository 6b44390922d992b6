"""Joins of documents and vectors against brute force, over rows made up here."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lurekit.llm import matching, nearest, repeated_passages, shingle_join


def words(n, seed):
    r = random.Random(seed)
    return [f"w{r.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Null, empty and short texts, copies, edited copies in chains, and a passage that others share."""
    base, passage, out = words(120, 1), words(60, 2), [None, "", " ", "one two", "One  TWO", "one two three"]
    for k in range(25):
        base = [*base]
        base[random.Random(k).randrange(120)] = f"new{k}"
        out.append(" ".join(base))
    out += [out[8], out[8].upper()]
    out += [" ".join([*words(90, 100 + k), *passage, *words(70, 200 + k)]) for k in range(12)]
    out += [" ".join(words(n, n)) for n in (4, 5, 6, 30, 40, 900)]
    return out


def documents(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, doc long").repartition(5)


def test_linked_documents(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(documents(spark, texts)).collect()}
    assert rows == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert shingle_join.link_documents(documents(spark, texts).limit(0)).count() == 0


def test_linked_sets_share_a_key():
    for n in (1, 2, 3, 7, 20, 33, 64, 65, 100, 500, 1300, 9000):
        for seed in range(20):
            r = np.random.default_rng(seed)
            a = np.unique(r.integers(0, 2**64, n, "u8"))
            gone = len(a) // 8
            b = np.unique(np.concatenate([a[gone:], r.integers(0, 2**64, gone, "u8")]))
            common = len(np.intersect1d(a, b))
            if 100 * common >= 75 * (len(a) + len(b) - common):
                assert len(np.intersect1d(shingle_join.block_keys(a), shingle_join.block_keys(b)))
                assert shingle_join.may_link(shingle_join.long_sketch(a), shingle_join.long_sketch(b))


def test_long_texts_with_a_common_passage_are_not_compared(spark, monkeypatch):
    """Only the edited copy of the first text reaches the comparison of whole texts."""
    passage, pairs = words(60, 1), []
    chosen = [" ".join([*words(3000, 50 + k), *passage]) for k in range(8)]
    edited = chosen[0].split()
    edited[1000:1100] = words(100, 9)
    verify = shingle_join.verify
    monkeypatch.setattr(shingle_join, "verify", lambda found, documents: pairs.extend(map(tuple, found.collect())) or verify(found, documents))
    rows = [(i, t, i) for i, t in enumerate([*chosen, " ".join(edited)])] + [(None, chosen[1], 0)]
    found = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string, doc long")).collect()
    assert pairs == [(0, 8)]
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (8, 0), *((i, i) for i in range(8))}


def test_repeated_passages(spark, texts):
    chosen = [None, "", *texts[-18:]]
    df = documents(spark, chosen)
    found = repeated_passages.find_repeats(df)
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(range(3, 14))
    for r in rows:
        own, other = chosen[r.doc_id].split(), chosen[r.copy_of].split()
        assert own[r.start : r.end] == other[r.copy_start : r.copy_start + r.end - r.start] and r.end - r.start == 60
    cut = {r.doc_id: r.text for r in repeated_passages.cut_repeats(df, found).collect()}
    for i, t in enumerate(chosen):
        assert cut[i] == (" ".join([*t.split()[:90], *t.split()[150:]]) if 3 <= i < 14 else t)


def test_every_shared_passage_is_found(spark):
    """Copies within a document, runs of one word, and neighbours that share less than another document."""
    p, a, b = words(60, 1), words(20, 2), words(20, 3)
    core = words(40, 4)
    chosen = [
        [*words(80, 5), *p, *words(30, 6)],
        [*p, *words(33, 7), *p, *words(21, 8), *p, *words(40, 9), *p, *p],
        ["same"] * 70,
        [*words(9, 10), *["same"] * 400, *words(9, 11)],
        [*a[-5:], *core, *b[:5], *words(30, 12)],
        [*words(9, 13), *core, *b[:9], *words(30, 14)],
        [*a[-9:], *core, *words(30, 15)],
        [*words(30, 16), *a, *core, *b, *words(30, 17)],
        [*words(70, 18), *a, *core, *b],
    ]
    first, expected = {}, {}
    for i, text in enumerate(chosen):
        starts = range(len(text) - 49)
        expected[i] = {w for k in starts if first.setdefault(tuple(text[k : k + 50]), i) < i for w in range(k, k + 50)}
    found = {i: set() for i in expected}
    for r in repeated_passages.find_repeats(documents(spark, [" ".join(t) for t in chosen])).collect():
        assert r.copy_of < r.doc_id and chosen[r.doc_id][r.start : r.end] == chosen[r.copy_of][r.copy_start : r.copy_start + r.end - r.start]
        found[r.doc_id].update(range(r.start, r.end))
    assert found == expected and len(expected[1]) == 300 and len(expected[7]) == 50


def test_nearest_vectors(spark):
    r = np.random.default_rng(3)
    vectors = np.floor(r.normal(0, 60, (400, 8)))
    vectors[50:90] = vectors[50]  # ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    rows = nearest.nearest(df, df.where("vec_id % 50 = 0"), "vec_id", "embedding", 5).collect()
    expected = []
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate([i for i in np.lexsort((range(400), -scores)).tolist() if i != q][:5])]
    assert sorted(map(tuple, rows)) == expected
    repeated = df.union(df.where("vec_id = 0")).union(df.where("vec_id = 0")).union(df.where("vec_id = 0")).union(df.where("vec_id = 0")).union(df.where("vec_id = 0"))
    assert sorted(map(tuple, nearest.nearest(repeated, df.where("vec_id = 0"), "vec_id", "embedding", 5).collect())) == expected[:5]
    odd = spark.createDataFrame([(1, None), (2, [None, 1.0]), (3, [float("nan")]), (4, [0.5, 0.25])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.embedding) for r in nearest.whole_numbers(odd, "embedding", 256).collect()] == [(4, [128.0, 64.0])]
    assert nearest.nearest(df.limit(0), df.limit(0), "vec_id", "embedding", 5).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 50])
def test_keys_across_batches(size, monkeypatch):
    keys, docs = np.array([1, 2, 2, 3, 4, 4, 4, 5, 6, 6]), np.array([9, 1, 2, 9, 1, 2, 3, 9, 1, 2])
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i : i + size]), pa.array(docs[i : i + size])], ["key", "doc"]) for i in range(0, 10, size)]

    def run(function):
        return [k for b in function(iter(batches)) for k in b.column(0).to_pylist()]

    assert run(matching.repeated_keys) == [2, 2, 4, 4, 4, 6, 6]
    assert run(matching.distinct_groups) == [2, 2, 4, 4, 4]
    monkeypatch.setattr(matching, "LONG_GROUP", 1)
    assert {2, 4} <= set(run(matching.distinct_groups))


def test_tasks_name_the_same_group_alike():
    """Each task sees other keys of the same documents; another region or other documents are another group."""
    region = 1 << 48

    def names(keys, docs):
        batch = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], ["key", "doc"])
        return [(n, d) for b in matching.distinct_groups(iter([batch])) for n, d in zip(b["name"].to_pylist(), b["doc"].to_pylist())]

    one, two = names([1, 1, 5, 5], [7, 8, 7, 8]), names([3, 3], [7, 8])
    assert one == two and len(one) == 2
    assert not {*one} & {*names([region + 1, region + 1, region + 2, region + 2], [7, 8, 7, 9])}
