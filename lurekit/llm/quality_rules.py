"""Quality rules that vote, weighed by weak supervision.

Each rule votes for a clean text, against it, or abstains.  No rule decides
alone: expectation-maximisation estimates from all texts how often each rule
votes either way on clean and on poor ones, and a text is kept by its posterior
probability of being clean.  Everything is a column expression or a grouped
count; only counts of vote patterns, at most three to the power of the number
of rules, are read again by the iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.operators.reuse import materialize
from lurekit.plans.tables import read_table

SPACE = r"\x20\x09-\x0D"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Texts with fewer words, or with a larger share of repeated words, fail outright.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
ITERATIONS = 20


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where a lambda refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more, by sorting the windows' hashes.

    Sorting keeps the work near-linear for long texts; texts whose windows all
    differ, most of them, are not sorted.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _with(hashes, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twice = _with(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        steps = _with(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def measure(df: DataFrame, text_column: str) -> DataFrame:
    """Add the measures, ``n_lines`` and ``n_capitals``; a null text measures zero throughout."""
    text = F.coalesce(text_column, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    found = _with(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    lines = _with(filled, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    out = df.withColumns({"_words": found, "_lines": lines, "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"), "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long")})
    out = out.withColumns({name: F.col(f"_words.{name}").cast("long") for name in ("n_words", "word_chars", "n_repeat_words")} | {name: F.col(f"_lines.{name}").cast("long") for name in ("n_lines", "n_dup_lines")})
    return out.drop("_words", "_lines")


def votes() -> dict[str, Column]:
    """Each rule's vote from the measures: 1 clean, -1 poor, 0 abstains.

    A rule against some fault knows nothing of other faults, so it abstains
    where it finds none; only ``prose``, which looks at everything, votes for.
    """
    words, chars = F.col("n_words"), F.col("word_chars")
    against = {
        "symbols": F.col("n_symbols") * 20 > chars,
        "capitals": F.col("n_capitals") * 10 > 3 * chars,
        "repeats": F.col("n_repeat_words") * 100 > MOST_REPEATED_PERCENT * words,
        "lines": F.col("n_dup_lines") * 10 > 4 * F.col("n_lines"),
        "word_length": (chars < 2 * words) | (chars > 15 * words),
        "length": words < LEAST_WORDS,
    }
    prose = (F.col("n_symbols") * 100 <= chars) & (F.col("n_capitals") * 10 <= chars) & (F.col("n_repeat_words") * 10 <= words) & (chars >= 3 * words) & (chars <= 10 * words)
    return {k: F.when(found, -1).otherwise(0) for k, found in against.items()} | {"prose": F.when(prose, 1).otherwise(0)}


def fit_votes(measured: DataFrame) -> dict[str, dict[int, float]]:
    """Log-odds of a clean text per rule and vote, and of the share of clean texts under ``prior``.

    An abstention says nothing about a text.
    Starts from the belief that a text with any vote against it is poor.  An
    empty table gives even odds.
    """
    rules = votes()
    # Few rows, read by every iteration: one partition makes each a single task.
    patterns = materialize(measured.select(*(v.alias(k) for k, v in rules.items())).groupBy(*rules).agg(F.count("*").cast("double").alias("n")).repartition(1))
    clean = F.when(F.least(*rules) < 0, 0.1).otherwise(0.9)
    odds: dict[str, dict[int, float]] = {}
    for _ in range(ITERATIONS):
        counted = patterns.withColumn("p", clean)
        sums = [F.sum(F.col("n") * F.col("p")).alias("clean"), F.sum(F.col("n") * (1 - F.col("p"))).alias("poor")]
        sums += [F.sum(F.when(F.col(k) == v, F.col("n") * p)).alias(f"{k}{v}{side}") for k in rules for v in (-1, 1) for side, p in (("clean", F.col("p")), ("poor", 1 - F.col("p")))]
        row = counted.agg(*sums).first().asDict()  # one row
        good, bad = row["clean"] or 0.0, row["poor"] or 0.0
        before, odds = odds, {"prior": {0: math.log((good + 1) / (bad + 1))}}
        for k in rules:
            cast = {v: math.log(((row[f"{k}{v}clean"] or 0.0) + 1) / (good + 2)) - math.log(((row[f"{k}{v}poor"] or 0.0) + 1) / (bad + 2)) for v in (-1, 1)}
            odds[k] = {-1: cast[-1], 0: 0.0, 1: cast[1]}
        clean = posterior(odds, {k: F.col(k) for k in rules})
        if before and all(abs(odds[k][v] - before[k][v]) < 1e-3 for k in odds for v in odds[k]):
            break
    return odds


def posterior(odds: dict[str, dict[int, float]], given: dict[str, Column]) -> Column:
    """Probability that a text with these votes is clean."""
    total = F.lit(odds["prior"][0])
    for k, vote in given.items():
        total = total + F.when(vote < 0, odds[k][-1]).when(vote > 0, odds[k][1]).otherwise(odds[k][0])
    return 1 / (1 + F.exp(-total))


def judge(measured: DataFrame, odds: dict[str, dict[int, float]]) -> DataFrame:
    """Add ``base_failed``, ``clean_probability`` and ``kept`` to measured texts."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "clean_probability": posterior(odds, votes())}).withColumn("kept", ~F.col("base_failed") & (F.col("clean_probability") >= 0.5))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = materialize(measure(read_table(spark, folder, "documents").select("doc_id", "text"), "text").drop("text"))
    return judge(measured, fit_votes(measured)).select("doc_id", *MEASURES, "base_failed", "kept", "clean_probability")
