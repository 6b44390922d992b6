import time

import pytest
from pyspark.sql import functions as F

from lurekit.functions import (
    clean_corpus_text,
    clean_scoring_text,
    is_blank,
    is_content_word,
    label_rule,
    normalize_label,
    scoring_words,
    text_length,
    word_count,
)

# [input, preparation-cleaned, scoring-cleaned]; addresses and links are made up for the test.
CLEANER_CASES = [
    ["Hello, World! 123", "hello world", "hello world"],
    ["Verify at http://x.co/a?b=1 NOW", "verify at now", "verify at url token now"],
    ["<p>Dear</p><p>user</p>", "dearuser", "dear user"],
    ['<a href="http://evil.com">Click here</a>', "", "click here"],
    ["Mail bob@ex.com today", "mail today", "mail bob ex com today"],
    ["a@b c@d e", "e", "a b c d e"],
    ["Don't re-send", "dont resend", "don t re send"],
    ["naïve café", "nave caf", "na ve caf"],
    ["İx", "ix", "i x"],
    ["a<b\nc>d", "ab cd", "a d"],
    ["a<b\rc>d", "ad", "a d"],
    ["x<>y", "xy", "x y"],
    ["1 < 2 and 3 > 2 ok", "ok", "ok"],
    ["Tom &amp; Jerry", "tom amp jerry", "tom amp jerry"],
    ["pay now", "pay now", "pay now"],
    ["x\u001fy", "x y", "x y"],
    ["see www.a.com now", "see now", "see url token now"],
    ["awwww cute", "a cute", "awwww cute"],
    ["http only", "http only", "http only"],
    ["https only", "only", "https only"],
    ["ht-tpx", "httpx", "ht tpx"],
    ["12345 !!!", "", ""],
    ["", "", ""],
    ["A　B C\tD", "a b c d", "a b c d"],
    ["HTTPS://X.CO/Login now", "now", "url token now"],
]

LABEL_CASES = [
    [" SPAM ", 1], ["\tPhish\n", 1], ["1.0", 1], ["True", 1], ["y", 1], ["ham", 0],
    ["0.0", 0], ["2", 2], ["-1", -1], ["0.9", 0], ["1.9", 1], ["-1.9", -1], ["1e2", 100],
    [".5e1", 5], ["+3.", 3], ["1_0", 10], ["1d", 0], ["1f", 0], ["0x1p3", 0], ["nan", 0],
    ["inf", 0], ["Phishing Email", 0], ["", 0], [None, 0], ["1e30", 0], ["１", 0],
    ["1__0", 0], ["_1", 0], ["Spam\n", 1], ["　yes ", 1], ["N/A", 0],
]


def test_cleaners_match_golden_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANER_CASES)], "i int, t string")
    got = df.select(
        "i", clean_corpus_text("t").alias("a"), clean_scoring_text("t").alias("b")
    ).orderBy("i").collect()
    for row, case in zip(got, CLEANER_CASES):
        assert (row.a, row.b) == (case[1], case[2]), case


def test_null_text(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(
        clean_corpus_text("t").alias("a"),
        clean_scoring_text("t").alias("b"),
        clean_corpus_text("t", null_text="nan").alias("c"),
    ).first()
    assert row.a == "" and row.b is None and row.c == "nan"


def test_long_token_and_open_tags_stay_fast(spark):
    # Made-up pathological bodies: a 20,000-character token with '@' and many '<' without '>'.
    body1 = "x" * 10000 + "@" + "y" * 10000 + " tail"
    body2 = "<" * 5000 + " words here"
    df = spark.createDataFrame([(body1,), (body2,)], "t string")
    got = [r.a for r in df.select(clean_corpus_text("t").alias("a")).collect()]
    assert got == ["tail", "words here"]


def test_cleaning_costs_little_more_than_one_pass(spark):
    text = F.concat(F.lit("Please review the attached notes, and send your comments by friday. "), F.col("id"))
    df = spark.range(0, 40_000, 1, 4).select(F.repeat(text, 4).alias("t")).cache()
    df.count()

    def seconds(column):
        took = []
        for _ in range(3):
            start = time.perf_counter()
            df.select(column.alias("x")).write.format("noop").mode("overwrite").save()
            took.append(time.perf_counter() - start)
        return min(took)

    assert seconds(clean_corpus_text("t")) < 15 * seconds(F.regexp_replace(F.lower("t"), "[^a-z ]+", ""))


def test_labels_match_golden_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(LABEL_CASES)], "i int, s string")
    got = df.select("i", normalize_label("s").alias("l")).orderBy("i").collect()
    for row, case in zip(got, LABEL_CASES):
        assert row.l == case[1], case


def test_label_rules(spark):
    df = spark.createDataFrame([("Spam",), ("no",), ("1e2",), ("Phishing Email",), (None,)], "s string")
    got = [r.r for r in df.select(label_rule("s").alias("r")).collect()]
    assert got == ["positive_word", "negative_word", "number", "fallback", "fallback"]


def test_measures_and_content_words(spark):
    df = spark.createDataFrame([("",), ("ab cde the",)], "t string")
    got = df.select(text_length("t").alias("n"), word_count("t").alias("w")).collect()
    assert [(r.n, r.w) for r in got] == [(0, 0), (10, 3)]
    w = spark.createDataFrame([("the",), ("ab",), ("cde",), ("this",)], "w string")
    assert [r.k for r in w.select(is_content_word("w").alias("k")).collect()] == [False, False, True, True]


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" 　 \n",), ("12345",)], "t string")
    assert [r.b for r in df.select(is_blank("t").alias("b")).collect()] == [None, True, True, False]


def test_scoring_words_are_those_of_the_cleaned_text(spark):
    df = spark.createDataFrame([(case[0],) for case in CLEANER_CASES] + [(None,), ("",), (" 1 ",)], "text string")
    expected = F.array_remove(F.split(F.coalesce(clean_scoring_text("text"), F.lit("")), " "), "")
    assert df.where(~scoring_words("text").eqNullSafe(expected)).count() == 0
    assert scoring_words("text")._jc.toString().count("regexp_replace") < clean_scoring_text("text")._jc.toString().count("regexp_replace")
