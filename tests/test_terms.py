import math
import os

import pytest
from collections import Counter

from pyspark.sql import functions as F

from lurekit.operators import prepare, terms
from lurekit.plans import mail


def _llr(c12, c1, c2, n):
    if c1 == n or c2 == n:
        return 0.0

    def ll(k, m, x):
        return k * math.log(max(x, 1e-10)) + (m - k) * math.log(max(1 - x, 1e-10))

    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    return -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))


def _prepared_rows(spark, texts):
    rows = [(i, "2025-01-01 00:00:00", "box", t, lab) for i, (t, lab) in enumerate(texts)]
    df = spark.createDataFrame(rows, "msg_id long, ingested_at string, mailbox string, body string, category string")
    df = df.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    return prepare.prepare_messages(df)


def test_top_words_tie_goes_to_first_seen(spark):
    p = _prepared_rows(spark, [("zebra apple", "1"), ("apple zebra mango the ox", "1"), ("ham words", "0")])
    got = [(r.rank, r.word, r.n) for r in terms.top_words(p).collect()]
    assert got == [(1, "zebra", 2), (2, "apple", 2), (3, "mango", 1)]


def test_only_safe_class_gives_empty_top_words_and_na_summary(spark):
    p = _prepared_rows(spark, [("hello there friend", "ham")])
    assert terms.top_words(p).count() == 0
    s = terms.eda_summary(p).first()
    assert s.top_words == "N/A" and s.avg_phishing_length is None and s.n_phishing == 0


def test_class_corpus_threshold(spark):
    p = _prepared_rows(spark, [("abcdefghi", "1"), ("", "1"), ("abcdefghij", "0")])
    got = {r.label: (r.n_chars, r.has_text) for r in terms.class_corpus(p).collect()}
    assert got == {1: (9, False), 0: (10, True)}


def test_collocations_match_plain_python(spark, sf001):
    p = mail.prepared(spark, sf001).cache()
    got = {(r.label, r.first, r.second): r.score for r in terms.collocations(p).collect()}
    rows = p.select("label", "cleaned_text").collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(r.cleaned_text)
    corpus = {r.label: r.has_text for r in terms.class_corpus(p).collect()}
    from lurekit.functions import STOP_WORDS

    stop = set(STOP_WORDS)
    expected = {}
    for label, texts in by_label.items():
        if not corpus[label]:
            continue
        words, pairs = Counter(), Counter()
        for t in texts:
            toks = t.split(" ") if t else []
            words.update(w for w in toks if w not in stop)
            pairs.update((a, b) for a, b in zip(toks, toks[1:]) if a not in stop and b not in stop)
        n = sum(words.values())
        for (a, b), c12 in pairs.items():
            s = _llr(c12, words[a], words[b], n)
            if s > 30:
                expected[(label, a, b)] = s
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-6 * max(1, abs(expected[k])) for k in expected)


def test_approx_top_words_within_bound(spark, sf001):
    p = mail.prepared(spark, sf001).cache()
    exact = {r.word: r.n for r in terms.word_frequencies(p).collect()}
    total = sum(exact.values())
    approx = terms.approx_top_words(p).collect()
    assert len(approx) == 20
    for r in approx:
        assert exact[r.word] - 0.001 * total <= r.n_est <= exact[r.word] + 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > twentieth + 0.002 * total}
    assert must <= {r.word for r in approx}


def test_approx_vocabulary_within_five_percent(spark, sf001):
    p = mail.prepared(spark, sf001).cache()
    exact = {r.label: r.n_words for r in terms.vocabulary_size_by_class(p).collect()}
    overall = terms.content_tokens(p.withColumn("msg_id", F.lit(0))).select("word").distinct().count()
    got = {r.label: r.approx_words for r in terms.approx_vocabulary_size(p).collect()}
    exact[None] = overall
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_length_quantiles_are_ranks(spark, sf001):
    p = mail.prepared(spark, sf001).cache()
    lengths = {}
    for r in p.select("label", "text_length").collect():
        lengths.setdefault(r.label, []).append(r.text_length)
    for r in terms.length_quantiles_by_class(p).collect():
        xs = sorted(lengths[r.label])
        n = len(xs)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
        assert r.p25 <= r.p50 <= r.p75 <= r.p99


def test_term_weights_shape(spark, sf001):
    got = terms.term_weights(mail.prepared(spark, sf001)).collect()
    per = Counter(r.label for r in got)
    assert all(v <= 100 for v in per.values())
    assert all(0 < r.weight <= 1 and r.n > 0 for r in got)


def test_term_weights_fold_plurals_and_take_pairs_from_their_words(spark):
    texts = ["gift card"] * 40 + ["gift cards", "gift"] + ["invoice"] * 3 + ["invoices"] * 2 + ["class"] * 2 + ["bonus"]
    rows = spark.createDataFrame([(1, t, len(t)) for t in texts] + [(0, "too short", 9)], "label int, cleaned_text string, text_length int")
    # gift: 42 less 40 in the pair; card: 41 with the folded plural less 40.
    # "class" and "bonus" are no plurals of a word that occurs.
    expected = {"gift card": 40, "invoice": 5, "gift": 2, "class": 2, "card": 1, "bonus": 1}
    assert {(r.label, r.term): (r.n, r.weight) for r in terms.term_weights(rows).collect()} == {(1, t): (n, n / 40) for t, n in expected.items()}
    assert [(r.term, r.n) for r in terms.term_weights(rows, max_words=2).orderBy("n").collect()] == [("invoice", 5), ("gift card", 40)]


def test_sample_rows_exact_repeatable_and_guarded(spark, sf001):
    rows = mail.mail(spark, sf001).select("msg_id", "body", "category")
    a = sorted(map(tuple, prepare.sample_rows(rows, 100, 42).collect()))
    b = sorted(map(tuple, prepare.sample_rows(rows.repartition(3), 100, 42).collect()))
    assert len(a) == 100 and a == b
    first = rows.orderBy("msg_id")
    assert prepare.sample_rows(first.limit(100), 100, 42).count() == 0
    assert prepare.sample_rows(first.limit(101), 100, 42).count() == 100


def test_copies_and_rows_without_id_are_drawn_one_by_one(spark):
    rows = spark.createDataFrame([(i // 2, f"text {i // 2}") for i in range(40)] + [(None, "a"), (None, "b")], "msg_id long, body string")
    sizes = set()
    for seed in range(5):
        drawn = prepare.draw_rows(rows, 20, seed)
        per_text = [r["count"] for r in drawn.groupBy("body").count().collect()]
        assert drawn.columns == rows.columns and sum(per_text) == 20
        sizes |= set(per_text)
    assert sizes == {1, 2}
    assert sorted(map(str, prepare.draw_rows(rows, 42, 1).collect())) == sorted(map(str, rows.collect()))


def test_only_drawn_rows_are_cleaned(spark, sf001):
    plan = mail.sample_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_replace") < plan.index("LeftSemi")


def test_class_distribution_laws(spark, sf001):
    got = mail.class_distribution(spark, sf001).collect()
    total = mail.mail(spark, sf001).count()
    assert sum(r.n for r in got) == total
    assert abs(sum(r.pct for r in got) - 100) < 1e-9
    assert {0, 1} <= {r.label for r in got}


def test_training_set_keeps_rows(spark, sf001):
    ts = mail.training_set(spark, sf001)
    assert ts.count() == mail.mail(spark, sf001).count()
    assert ts.where(F.col("text").rlike("[^a-z ]|  |^ | $")).count() == 0


def test_export_round_trip(spark, sf001, scratch):
    from lurekit.sources.sinks import read_training_csv, write_training_csv

    ts = mail.training_set(spark, sf001)
    path = os.path.join(scratch, "training")
    write_training_csv(ts, path)
    with pytest.raises(Exception):
        write_training_csv(ts, path)
    back = read_training_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ts.collect()))
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "text,label"


def test_word_rankings_ignore_partitioning(spark, sf001):
    p = mail.prepared(spark, sf001)
    a = [tuple(r) for r in terms.top_words_per_class(p).orderBy("label", "rank").collect()]
    b = [tuple(r) for r in terms.top_words_per_class(p.repartition(5)).orderBy("label", "rank").collect()]
    assert a == b
