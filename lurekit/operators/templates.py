"""Templates behind subject lines: the words that stay, with the varying ones marked.

Subjects of one template differ in names, numbers and dates.  They are sorted
into a prefix tree: first by their number of words, then by one word after the
other for ``DEPTH`` words.  Under each node the words that few messages share
become ``VARYING``, so subjects that differ only there go on together.  Below
the last level all remaining places are settled at once.

Every step counts words over all messages before it settles anything, so the
templates depend neither on the order nor on the partitioning of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurekit.functions import WS
from lurekit.operators.reuse import materialize

VARYING = "<*>"
#: Levels of the tree, one word each, below the number of words.
DEPTH = 3
#: A word stays if this many messages, and this share of those at its node, carry it at its place.
LEAST_MESSAGES, LEAST_SHARE = 3, 0.01
#: Replies, forwards and marks of outside senders, which mail programs put before a subject.
MARKERS = f"(?i)^(?:[{WS}]*(?:re:|fwd?:|\\[external\\]))+"


def subject_words(subject: Column | str) -> Column:
    """Lower-case words of a subject without markers; words that hold a digit are ``VARYING``."""
    bare = F.lower(F.regexp_replace(subject, MARKERS, ""))
    return F.transform(F.array_remove(F.split(bare, f"[{WS}]+"), ""), lambda w: F.when(w.rlike("\\p{Nd}"), VARYING).otherwise(w))


def _merged(subjects: DataFrame) -> DataFrame:
    """One row for all subjects with the same words."""
    sums = [F.sum(c).alias(c) for c in ("n_messages", "n_phishing", "n_subjects")]
    return subjects.groupBy("words").agg(*sums, F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"), F.min("example").alias("example"))


def _settle(subjects: DataFrame, depth: int, places: int | None) -> DataFrame:
    """Mark the varying words at ``places`` places (None: all) that follow the first ``depth`` words.

    At most ``1 / LEAST_SHARE`` words stay at a place of a node, which bounds
    the list that is joined to its subjects.
    """
    node = ["size", "path"]
    keyed = subjects.withColumns({"size": F.size("words"), "path": F.slice("words", 1, depth)})
    after = F.slice("words", depth + 1, F.size("words") if places is None else F.lit(places))
    counted = keyed.select(*node, "n_messages", F.posexplode(after).alias("at", "word")).groupBy(*node, "at", "word").agg(F.sum("n_messages").alias("n"))
    totals = counted.groupBy(*node, "at").agg(F.sum("n").alias("total"))
    often = counted.join(totals, [*node, "at"]).where((F.col("n") >= LEAST_MESSAGES) & (F.col("n") >= LEAST_SHARE * F.col("total")))
    stay = often.groupBy(*node).agg(F.collect_set(F.struct((F.col("at") + depth).alias("at"), "word")).alias("stay"))

    def settled(word: Column, at: Column) -> Column:
        open_place = at >= depth if places is None else (at >= depth) & (at < depth + places)
        known = F.coalesce(F.array_contains("stay", F.struct(at.alias("at"), word.alias("word"))), F.lit(False))
        return F.when(open_place & ~known, VARYING).otherwise(word)

    return _merged(keyed.join(stay, node, "left").withColumn("words", F.transform("words", settled)))


def find_templates(messages: DataFrame) -> DataFrame:
    """Templates of the subjects of ``messages`` (``subject``, ``label``, ``received_at``).

    One row per template: its text, how many messages, phishing messages and
    different subjects it stands for, the first and last receipt, and one
    subject as an example.  Null and blank subjects, and subjects of markers
    only, have no template.  Subjects of varying words only are left out too,
    as nothing ties them together.
    """
    same = messages.groupBy("subject").agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("label") == 1).alias("n_phishing"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    split = same.withColumns({"words": subject_words("subject"), "n_subjects": F.lit(1), "example": F.col("subject")}).where(F.size("words") > 0)
    tree = materialize(_merged(split))
    for level in range(DEPTH):
        tree = materialize(_settle(tree, level, 1))
    found = _settle(tree, DEPTH, None).where(F.exists("words", lambda w: w != VARYING))
    return found.select(F.array_join("words", " ").alias("template"), "n_messages", "n_phishing", "n_subjects", "first_received", "last_received", "example")
