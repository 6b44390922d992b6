"""Suggested, suspect and calibrated labels, and mergeable length summaries; all texts and labels are made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurekit.functions import clean_corpus_text, normalize_label
from lurekit.operators import calibration, classifier, labels, lengths


def test_label_suggestions(spark):
    said = {
        "Phishing Email": ("phishing", 0, 1), "legitimite": ("legitimate", 1, 0), "saef": (None, None, None), "SPAMM!": ("spam", 1, 1), "not safe, phishing": ("phishing", 0, None),
        "trve / fake": ("true", 1, 1), "ok": (None, None, None), "": (None, None, None), "positiv-negative": ("negative", 0, 0), "Fishing": ("phishing", 2, 1), "é": (None, None, None),
    }
    rows = [(k,) for k in said for _ in range(2)] + [("spam",), (None,), ("7",)]
    found = labels.label_suggestions(spark.createDataFrame(rows, "category string")).collect()
    assert {r.raw_label: (r.known_word, r.distance, r.suggested_label) for r in found} == said
    assert {r.n for r in found} == {2}


@pytest.mark.parametrize("seed", range(20))
def test_pooled_shares_are_the_nearest_rising_ones(seed):
    """The nearest rising value is the largest, over starts up to here, of the least mean from there on."""
    r = np.random.default_rng(seed)
    n = r.integers(1, 9, 12)
    hits = r.integers(0, n + 1)
    means = [[hits[a : b + 1].sum() / n[a : b + 1].sum() if b >= a else np.inf for b in range(12)] for a in range(12)]
    expected = [max(min(means[a][i:]) for a in range(i + 1)) for i in range(12)]
    assert np.allclose(calibration.pool_violators(n, hits), expected)


def test_suspect_labels_find_planted_errors(spark):
    r = random.Random(2)
    topics = {1: "verify account password urgent click bank locked".split(), 0: "meeting agenda lunch report notes team friday".split()}
    rows = []
    for i in range(600):
        k = i % 2
        wrong = r.random() < 0.08
        rows.append((i, " ".join(r.choices(topics[k], k=12)), str(k ^ wrong), wrong))
    df = spark.createDataFrame(rows + rows[:5] + [(900, " ", "1", True), (901, None, "1", True), (902, "lunch", "5", True)], "msg_id long, body string, category string, wrong boolean")
    found = classifier.suspect_labels(df).collect()
    assert sorted(x.msg_id for x in found) == [i for i, _, _, wrong in rows if wrong]
    assert all(x.suggested_label == 1 - x.label and 0.5 < x.probability <= 1 for x in found)


def test_length_profile_merges_within_its_error(spark, sf001):
    mail = spark.read.parquet(f"{sf001}/mail_messages.parquet")
    profile = lengths.length_profile(lengths.summarize_days(mail)).collect()
    rows = mail.select(F.date_format("ingested_at", "yyyy-MM-dd"), normalize_label("category"), F.length(clean_corpus_text("body"))).collect()
    first, groups = min(d for d, _, _ in rows), {}
    for day, label, length in rows:
        for key in (("day", day), ("month", f"{day[:7]}-01"), ("all", first)):
            groups.setdefault((*key, label), []).append(length)
    assert {(r.grain, str(r.period_start), r.label): r.n for r in profile} == {k: len(v) for k, v in groups.items()}
    for r in profile:
        own = np.array(groups[r.grain, str(r.period_start), r.label])
        for x, p in ((50, r.p50), (90, r.p90), (99, r.p99)):
            assert p in own and (own < p).sum() <= (x / 100 + 0.01) * len(own) and (own <= p).sum() >= (x / 100 - 0.01) * len(own)
