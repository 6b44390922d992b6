"""Label profiling: what analysts wrote, what it became, and class balance.

Raw labels have few distinct spellings, so the jobs aggregate on the raw
``category`` first (a partial, map-side aggregation with one shuffle) and only
then normalise the handful of distinct values.  The costly per-row work is the
scan; the rules run once per spelling instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurekit.functions import NEGATIVE_WORDS, POSITIVE_WORDS, label_rule, normalize_label
from lurekit.operators.keys import row_order_key

CLASS_NAMES = {0: "safe", 1: "phishing"}


def _counts_by_raw(mail: DataFrame, *extra: str) -> DataFrame:
    return mail.groupBy(*extra, "category").agg(F.count(F.lit(1)).alias("n"))


def label_counts(mail: DataFrame) -> DataFrame:
    """Rows per normalised label, most frequent first."""
    return (
        _counts_by_raw(mail)
        .select(normalize_label("category").alias("label"), "n")
        .groupBy("label")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "label")
    )


def distinct_labels(mail: DataFrame) -> DataFrame:
    """Distinct raw labels, null included, numbered by first appearance in table order."""
    first = mail.groupBy("category").agg(F.min(row_order_key("ingested_at", "msg_id")).alias("first_seen"))
    # One row per distinct spelling: the ranking window sees a small table.
    w = Window.orderBy("first_seen")
    return first.select(
        F.col("category").alias("raw_label"), F.row_number().over(w).cast("long").alias("seen_rank")
    ).orderBy("seen_rank")


def label_mapping_audit(mail: DataFrame) -> DataFrame:
    """Each raw spelling with its class, the deciding rule and its row count."""
    return _counts_by_raw(mail).select(
        F.col("category").alias("raw_label"),
        normalize_label("category").alias("label"),
        label_rule("category").alias("rule"),
        "n",
    )


def unmapped_labels(mail: DataFrame) -> DataFrame:
    """Non-null raw labels that became class 0 only because no rule matched."""
    audit = label_mapping_audit(mail)
    return (
        audit.where((F.col("rule") == "fallback") & F.col("raw_label").isNotNull())
        .select("raw_label", "n")
        .orderBy(F.desc("n"), "raw_label")
    )


def out_of_range_labels(mail: DataFrame) -> DataFrame:
    """Rows whose normalised label is neither 0 nor 1."""
    return (
        mail.select("msg_id", F.col("category").alias("raw_label"), normalize_label("category").alias("label"))
        .where(~F.col("label").isin(0, 1))
    )


def class_distribution(mail: DataFrame) -> DataFrame:
    """Count and percentage per class; classes 0 and 1 always present, others named 'other'."""
    return _shape_distribution(label_counts(mail).select("label", "n"))


def class_distribution_of(prepared: DataFrame) -> DataFrame:
    """``class_distribution`` of an already prepared table (integer ``label``)."""
    return _shape_distribution(prepared.groupBy("label").agg(F.count(F.lit(1)).alias("n")))


def _shape_distribution(counts: DataFrame) -> DataFrame:
    spark = counts.sparkSession
    floor = spark.createDataFrame([(0, 0), (1, 0)], "label long, n long")
    per = counts.unionByName(floor).groupBy("label").agg(F.sum("n").alias("n"))
    # Tiny table (one row per class): a global window is cheap here.
    total = F.sum("n").over(Window.partitionBy())
    name = (
        F.when(F.col("label") == 0, F.lit(CLASS_NAMES[0]))
        .when(F.col("label") == 1, F.lit(CLASS_NAMES[1]))
        .otherwise(F.lit("other"))
    )
    return per.select(
        "label",
        name.alias("class_name"),
        "n",
        F.when(total > 0, F.lit(100.0) * F.col("n") / total).alias("pct"),
    ).orderBy("label")


def class_distribution_by_mailbox(mail: DataFrame) -> DataFrame:
    """Per mailbox and class: rows and share of the mailbox."""
    per = (
        _counts_by_raw(mail, "mailbox")
        .select("mailbox", normalize_label("category").alias("label"), "n")
        .groupBy("mailbox", "label")
        .agg(F.sum("n").alias("n"))
    )
    box_total = F.sum("n").over(Window.partitionBy("mailbox"))
    return per.select("mailbox", "label", "n", (F.lit(100.0) * F.col("n") / box_total).alias("pct"))


def label_spellings_by_mailbox(mail: DataFrame) -> DataFrame:
    """Per mailbox, each raw spelling used, its class and row count."""
    return _counts_by_raw(mail, "mailbox").select(
        "mailbox", F.col("category").alias("raw_label"), normalize_label("category").alias("label"), "n"
    )


#: Words long enough to be misspelt, with their class; "ham" is also part of many other words.
KNOWN_WORDS = {w: k for k, listed in ((1, POSITIVE_WORDS), (0, NEGATIVE_WORDS)) for w in listed if w.isalpha() and len(w) > 3}


def label_suggestions(mail: DataFrame) -> DataFrame:
    """A class for each raw label that became safe only because no rule matched.

    A known word fits a label when one of the label's words differs from it in
    at most a quarter of its letters.  The nearest fitting word decides; its
    class is null when both classes are equally near.  Each distinct label is
    compared once, with the few known words.
    """
    unmapped = unmapped_labels(mail)
    said = F.filter(F.split(F.lower("raw_label"), "[^\\p{L}\\p{Nd}]+"), lambda w: w != "")
    tokens = unmapped.select("raw_label", "n", F.array_distinct(said).alias("said"))

    def fit(word: str, label: int) -> Column:
        near = F.array_min(F.transform("said", lambda w: F.levenshtein(w, F.lit(word))))
        return F.when(near <= len(word) // 4, F.struct(near.alias("distance"), F.lit(word).alias("known_word"), F.lit(label).cast("long").alias("label")))

    fits = [fit(word, label) for word, label in KNOWN_WORDS.items()]
    fitting = tokens.select("raw_label", "n", F.array_sort(F.array_compact(F.array(*fits))).alias("fits"))
    best = F.try_element_at("fits", F.lit(1))
    nearest = F.array_distinct(F.transform(F.filter("fits", lambda f: f["distance"] == best["distance"]), lambda f: f["label"]))
    return fitting.select("raw_label", "n", best["known_word"].alias("known_word"), best["distance"].alias("distance"), F.when(F.size(nearest) == 1, nearest[0]).alias("suggested_label"))
