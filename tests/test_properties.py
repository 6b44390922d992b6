"""Cleaners and label rules: worked examples, and laws that hold for any text."""

import re
import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lurekit.functions import clean_corpus_text, clean_scoring_text, normalize_label

CORPUS = {
    "Dear USER, pay £5 now!": "dear user pay now",
    "see http://x.co/a?b=1 here": "see here",
    "a <b>bold</b> word": "a bold word",
    "a < b and no end": "a b and no end",
    "a <b\nc> d": "a b c d",
    "mail bob@ex.com today": "mail today",
    "one　two three": "one two three",
    "": "",
}
SCORING = {
    "mail bob@ex.com today": "mail bob ex com today",
    "see https://x.co/a here": "see url token here",
    "a <b\nc> d": "a d",
    "a <> b < c": "a b c",
    "don't": "don t",
}
LABELS = {
    " SPAM ": 1, "Phish\n": 1, "1.0": 1, "　true ": 1, "ham": 0, "No": 0, "Phishing Email": 0,
    "2": 2, "-1.9": -1, "1e2": 100, "1_0": 10, "1__0": 0, "nan": 0, "１": 0, "1e30": 0, None: 0,
    "9007199254740993": 9007199254740993, "9223372036854775807": 2**63 - 1, "9223372036854775808": 0, "-9223372036854775808": -(2**63),
}


def values(spark, texts, function):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r.v for r in df.select("i", function("t").alias("v")).orderBy("i").collect()]


def test_worked_examples(spark):
    assert values(spark, CORPUS, clean_corpus_text) == list(CORPUS.values())
    assert values(spark, SCORING, clean_scoring_text) == list(SCORING.values())
    assert values(spark, LABELS, normalize_label) == list(LABELS.values())


def test_a_million_open_tags_clean_within_seconds(spark):
    values(spark, ["a"], clean_corpus_text)
    start = time.monotonic()
    assert values(spark, ["<" * 1_000_000], clean_corpus_text) == [""]
    assert values(spark, ["<" * 1_000_000], clean_scoring_text) == [""]
    assert time.monotonic() - start < 20


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text(max_size=40), min_size=40, max_size=100))
def test_cleaned_text_is_words_and_stays_clean(spark, batch):
    for clean in (clean_corpus_text, clean_scoring_text):
        once = values(spark, batch, clean)
        assert all(re.fullmatch(r"([a-z]+( [a-z]+)*)?", x) for x in once)
        assert values(spark, [x for x in once if "www" not in x and "http" not in x], clean) == [x for x in once if "www" not in x and "http" not in x]
