"""Word statistics of prepared messages: frequencies, top words, pairs, sizes.

Input is a prepared table (see ``prepare_messages``) with at least ``label``,
``cleaned_text`` and, for the first-seen tie rule, ``ingested_at`` and
``msg_id``.  Words come from splitting the cleaned text on spaces, inside each
row; a class's corpus is never concatenated into one string.  Counting is a
hash aggregation with map-side combining, so a very frequent word or a very
large class does not end up in one task; per-group top-n uses a window that
Spark limits on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurekit.functions import is_content_word, is_stop_word
from lurekit.operators.keys import row_order_key
from lurekit.operators.reuse import materialize

WORD_CLOUD_MIN_CHARS = 10
COLLOCATION_THRESHOLD = 30.0


def _tokens(cleaned: Column) -> Column:
    return F.split(cleaned, " ")


def content_words(cleaned: Column | str = "cleaned_text") -> Column:
    """Array of the content words of a cleaned text, in text order."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.filter(_tokens(c), lambda w: is_content_word(w))


def content_tokens(prepared: DataFrame) -> DataFrame:
    """One row per content word of each message: msg_id, label, pos, word."""
    return (
        prepared.select("msg_id", "label", F.posexplode(_tokens(F.col("cleaned_text"))).alias("pos", "word"))
        .where(is_content_word("word"))
        .select("msg_id", "label", F.col("pos").cast("int").alias("pos"), "word")
    )


def word_frequencies(prepared: DataFrame, k: int = 1) -> DataFrame:
    """Occurrences of each content word in class ``k`` (copies count again)."""
    return (
        prepared.where(F.col("label") == F.lit(k).cast("long"))
        .select(F.explode(content_words()).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ranked_words(prepared: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and word: count and first sight (packed row key, word index).

    One generator emits, per message, a row for every occurrence (to count)
    and a row for each distinct word with the index of its first occurrence
    (``array_distinct`` keeps first occurrences in text order), so the word
    index only has to be compared within one message.  A single hash
    aggregation then yields the count and the earliest (row key, index); the
    cleaned text is computed once and shuffled once.
    """
    words = prepared.select(
        *group, row_order_key("ingested_at", "msg_id").alias("row_key"), content_words().alias("cw")
    )
    occurrences = F.transform("cw", lambda w: F.struct(w.alias("word"), F.lit(None).cast("int").alias("first_pos")))
    firsts = F.transform(F.array_distinct("cw"), lambda w, i: F.struct(w.alias("word"), i.alias("first_pos")))
    rows = words.select(*group, "row_key", F.explode(F.concat(occurrences, firsts)).alias("t"))
    first_row = F.when(F.col("t.first_pos").isNotNull(), F.col("row_key"))
    return rows.groupBy(*group, F.col("t.word").alias("word")).agg(
        F.count_if(F.col("t.first_pos").isNull()).alias("n"),
        F.min(first_row).alias("first_key"),
        F.min_by("t.first_pos", first_row).alias("first_pos"),
    )


def top_words(prepared: DataFrame, n: int = 20, k: int = 1) -> DataFrame:
    """The ``n`` most frequent content words of class ``k``; ties go to the word seen first."""
    ranked = ranked_words(prepared.where(F.col("label") == F.lit(k).cast("long")), [])
    top = ranked.orderBy(F.desc("n"), "first_key", "first_pos").limit(n)
    w = Window.orderBy(F.desc("n"), "first_key", "first_pos")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n").orderBy("rank")


def top_words_per_class(prepared: DataFrame, n: int = 20) -> DataFrame:
    """``top_words`` for every class, with first sight measured within the class."""
    ranked = ranked_words(prepared, ["label"])
    w = Window.partitionBy("label").orderBy(F.desc("n"), "first_key", "first_pos")
    return (
        ranked.select("label", "word", "n", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= n)
        .select("label", "rank", "word", "n")
    )


def top_words_by_mailbox(prepared: DataFrame, n: int = 10, k: int = 1) -> DataFrame:
    """The ``n`` most frequent content words of class ``k`` in each mailbox (ties by word)."""
    counts = (
        prepared.where(F.col("label") == F.lit(k).cast("long"))
        .select("mailbox", F.explode(content_words()).alias("word"))
        .groupBy("mailbox", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("mailbox").orderBy(F.desc("n"), "word")
    return (
        counts.select("mailbox", "word", "n", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= n)
        .select("mailbox", "rank", "word", "n")
    )


def _pairs(cleaned: Column) -> Column:
    """Adjacent (first, second) tokens of a cleaned text, neither a stop word."""
    toks = _tokens(cleaned)
    rest = F.greatest(F.size(toks) - 1, F.lit(0))
    nxt = F.arrays_zip(F.slice(toks, 1, rest).alias("first"), F.slice(toks, 2, rest).alias("second"))
    return F.filter(nxt, lambda p: (p["first"] != "") & ~is_stop_word(p["first"]) & ~is_stop_word(p["second"]))


def pair_counts(prepared: DataFrame) -> DataFrame:
    """Per class, occurrences of each adjacent non-stop word pair within messages."""
    return (
        prepared.select("label", F.explode(_pairs(F.col("cleaned_text"))).alias("p"))
        .groupBy("label", F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_bigrams_per_class(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent adjacent non-stop word pairs of each class."""
    w = Window.partitionBy("label").orderBy(F.desc("n"), "first", "second")
    return (
        pair_counts(prepared)
        .select("label", "first", "second", "n", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= n)
        .select("label", "rank", "first", "second", "n")
    )


def class_corpus(prepared: DataFrame) -> DataFrame:
    """Size of each class's corpus (its cleaned texts joined by spaces) without building it."""
    return (
        prepared.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum("text_length").alias("chars"),
            F.count_if(F.col("text_length") > 0).alias("non_empty"),
        )
        .select(
            "label",
            "n_docs",
            F.greatest(F.col("chars") + F.col("non_empty") - 1, F.lit(0)).cast("long").alias("n_chars"),
        )
        .withColumn("has_text", F.col("n_chars") >= WORD_CLOUD_MIN_CHARS)
    )


def avg_length_by_class(prepared: DataFrame) -> DataFrame:
    """Mean cleaned-text length per class."""
    return prepared.groupBy("label").agg(F.avg("text_length").alias("avg_length"))


def length_quantiles_by_class(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of cleaned length per class.

    ``percentile_approx`` keeps a bounded sketch per class (rank error at most
    ``1/accuracy`` of the class size) and merges sketches across partitions.
    """
    q = F.percentile_approx("text_length", [0.25, 0.5, 0.75, 0.99], accuracy)
    return prepared.groupBy("label").agg(q.alias("q")).select(
        "label",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def vocabulary_size_by_class(prepared: DataFrame) -> DataFrame:
    """Exact content tokens and distinct content words per class."""
    toks = prepared.select("label", F.explode(content_words()).alias("word"))
    return toks.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count_distinct("word").alias("n_words")
    )


def approx_vocabulary_size(prepared: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct content words per class, plus all classes (label null).

    One HyperLogLog sketch per class (about 1% error at ``lg_k=14``); the
    overall figure is the union of those sketches, so the words are scanned once.
    """
    toks = prepared.select("label", F.explode(content_words()).alias("word"))
    per = toks.groupBy("label").agg(F.hll_sketch_agg("word", lg_k).alias("sk"))
    overall = per.agg(F.hll_union_agg("sk").alias("sk")).select(F.lit(None).cast("long").alias("label"), "sk")
    return per.unionByName(overall).select("label", F.hll_sketch_estimate("sk").alias("approx_words"))


def approx_top_words(prepared: DataFrame, n: int = 20, k: int = 1, tracked: int = 10_000) -> DataFrame:
    """Approximate top ``n`` content words of class ``k`` in bounded memory.

    One frequent-items sketch per task tracks at most ``tracked`` words, and
    the sketches are merged.  With the default an estimate is off by less than
    0.03% of the class's content tokens.
    """
    words = prepared.where(F.col("label") == F.lit(k).cast("long")).select(F.explode(content_words()).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("word", "n_est")).orderBy(F.desc("n_est"), "word")


def _llr(c12: Column, c1: Column, c2: Column, big_n: Column) -> Column:
    """Dunning's log-likelihood ratio for a word pair."""

    def ll(k: Column, m: Column, x: Column) -> Column:
        return k * F.log(F.greatest(x, F.lit(1e-10))) + (m - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))

    p = c2 / big_n
    p1 = c12 / c1
    p2 = (c2 - c12) / (big_n - c1)
    score = -2 * (ll(c12, c1, p) + ll(c2 - c12, big_n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, big_n - c1, p2))
    return F.when((c1 == big_n) | (c2 == big_n), F.lit(0.0)).otherwise(score)


def class_token_stats(prepared: DataFrame) -> DataFrame:
    """One aggregation holding everything the collocation and word-cloud jobs need.

    Each message emits one document row (first and second null, with its
    cleaned length), one row per non-stop token (second null) and one row per
    adjacent non-stop pair.  Grouping by (label, first, second) gives document
    totals, word counts and pair counts from a single scan and shuffle; the
    jobs below only filter and join this small aggregate, so Spark reuses its
    shuffle instead of cleaning the text again for each branch.
    """
    toks = _tokens(F.col("cleaned_text"))
    unigrams = F.transform(
        F.filter(toks, lambda w: (w != "") & ~is_stop_word(w)),
        lambda w: F.struct(w.alias("first"), F.lit(None).cast("string").alias("second"), F.lit(None).cast("long").alias("len")),
    )
    pairs = F.transform(
        _pairs(F.col("cleaned_text")),
        lambda p: F.struct(p["first"].alias("first"), p["second"].alias("second"), F.lit(None).cast("long").alias("len")),
    )
    doc = F.array(
        F.struct(
            F.lit(None).cast("string").alias("first"),
            F.lit(None).cast("string").alias("second"),
            F.col("text_length").cast("long").alias("len"),
        )
    )
    rows = prepared.select("label", F.explode(F.concat(doc, unigrams, pairs)).alias("t"))
    return rows.groupBy("label", F.col("t.first").alias("first"), F.col("t.second").alias("second")).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("t.len").alias("chars"),
        F.count_if(F.col("t.len") > 0).alias("non_empty"),
    )


def _eligible(stats: DataFrame) -> DataFrame:
    docs = stats.where(F.col("first").isNull())
    n_chars = F.greatest(F.col("chars") + F.col("non_empty") - 1, F.lit(0))
    return docs.where(n_chars >= WORD_CLOUD_MIN_CHARS).select("label")


def _scored_pairs(stats: DataFrame, threshold: float) -> DataFrame:
    eligible = _eligible(stats)
    words = stats.where(F.col("first").isNotNull() & F.col("second").isNull()).join(eligible, "label", "left_semi")
    words = words.select("label", F.col("first").alias("word"), "c")
    totals = words.groupBy("label").agg(F.sum("c").alias("total_tokens"))
    pairs = stats.where(F.col("second").isNotNull()).join(eligible, "label", "left_semi").select(
        "label", "first", "second", F.col("c").alias("n")
    )
    w1 = words.select("label", F.col("word").alias("first"), F.col("c").alias("c1"))
    w2 = words.select("label", F.col("word").alias("second"), F.col("c").alias("c2"))
    scored = (
        pairs.join(w1, ["label", "first"])
        .join(w2, ["label", "second"])
        .join(totals, "label")
        .select(
            "label",
            "first",
            "second",
            "n",
            _llr(
                F.col("n").cast("double"),
                F.col("c1").cast("double"),
                F.col("c2").cast("double"),
                F.col("total_tokens").cast("double"),
            ).alias("score"),
        )
    )
    return scored.where(F.col("score") > threshold), words


def collocations(prepared: DataFrame, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Word pairs of each class scoring above ``threshold`` by log-likelihood ratio.

    Only classes whose corpus is long enough for a word cloud take part.  Word
    counts, pair counts and class totals come from ``class_token_stats``;
    nothing is collected.
    """
    scored, _ = _scored_pairs(materialize(class_token_stats(prepared)), threshold)
    return scored


def term_weights(prepared: DataFrame, max_words: int = 100, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """The ``max_words`` heaviest terms of each class, as a word cloud would weigh them.

    Terms are non-stop words with plurals folded into a singular that occurs in
    the class, plus collocated pairs (see ``collocations``) whose count is taken
    from both of their words.  ``weight`` is ``n`` over the class's largest ``n``.
    """
    pairs, words = _scored_pairs(materialize(class_token_stats(prepared)), threshold)
    singular = F.expr("substring(word, 1, length(word) - 1)")
    plural = words.where(F.col("word").endswith("s") & ~F.col("word").endswith("ss") & (F.length("word") > 1))
    folds = plural.select("label", "word", singular.alias("to")).join(
        words.select("label", F.col("word").alias("to")), ["label", "to"], "left_semi"
    )
    folded = (
        words.join(folds, ["label", "word"], "left")
        .select("label", F.coalesce("to", "word").alias("word"), "c")
        .groupBy("label", "word")
        .agg(F.sum("c").alias("c"))
    )
    taken = (
        pairs.select("label", F.explode(F.array("first", "second")).alias("word"), "n")
        .join(folds, ["label", "word"], "left")
        .select("label", F.coalesce("to", "word").alias("word"), "n")
        .groupBy("label", "word")
        .agg(F.sum("n").alias("taken"))
    )
    singles = (
        folded.join(taken, ["label", "word"], "left")
        .select("label", F.col("word").alias("term"), (F.col("c") - F.coalesce("taken", F.lit(0))).alias("n"))
        .where(F.col("n") > 0)
    )
    doubles = pairs.select("label", F.concat_ws(" ", "first", "second").alias("term"), "n")
    terms = singles.unionByName(doubles)
    w = Window.partitionBy("label").orderBy(F.desc("n"), "term")
    top = terms.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_words)
    heaviest = F.max("n").over(Window.partitionBy("label"))
    return top.select("label", "term", F.col("n").cast("long").alias("n"), (F.col("n") / heaviest).alias("weight"))


def eda_summary(prepared: DataFrame, top5: DataFrame | None = None) -> DataFrame:
    """One-row summary: totals and shares of each class, top five phishing words, mean lengths."""
    label = F.col("label")
    stats = prepared.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(label == 1).alias("n_phishing"),
        F.count_if(label == 0).alias("n_safe"),
        F.count_if(~label.isin(0, 1)).alias("n_other"),
        F.avg(F.when(label == 1, F.col("text_length"))).alias("avg_phishing_length"),
        F.avg(F.when(label == 0, F.col("text_length"))).alias("avg_safe_length"),
    )
    words = top5 if top5 is not None else top_words(prepared, n=5, k=1)
    joined_words = words.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda s: s["word"]), ", ").alias("w")
    )

    def pct(c: str) -> Column:
        return F.when(F.col("total") > 0, F.lit(100.0) * F.col(c) / F.col("total"))

    return (
        stats.join(joined_words, how="left")
        .select(
            "total",
            "n_phishing",
            "n_safe",
            "n_other",
            pct("n_phishing").alias("pct_phishing"),
            pct("n_safe").alias("pct_safe"),
            F.when(F.col("w") == "", F.lit("N/A")).otherwise(F.coalesce("w", F.lit("N/A"))).alias("top_words"),
            "avg_phishing_length",
            "avg_safe_length",
        )
    )

