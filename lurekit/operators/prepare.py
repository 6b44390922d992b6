"""Binding, preparation and inspection of labelled message tables.

A raw table has one text column and one label column under any of several
names.  ``bind_columns`` finds them, ``standardize`` renames them to ``text``
and ``label`` and ``prepare`` adds the normalised label, the cleaned text and
its measures.  All steps are narrow projections: the cleaning runs once per
row inside one stage, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurekit.functions import (
    WS,
    clean_corpus_text,
    clean_scoring_text,
    normalize_label,
    text_length,
    word_count,
)

# Column names that hold the message text and the label, compared lower-cased
# and stripped; the last matching column in table order wins.
TEXT_NAMES = ["text", "email", "content", "body", "message", "cleaned_text", "email_text", "v2"]
LABEL_NAMES = ["label", "target", "class", "category", "is_phishing", "phishing", "spam", "v1"]

_STRING_TYPES = (T.StringType, T.VarcharType, T.CharType)
_NUMERIC_LABEL_TYPES = (T.IntegerType, T.LongType, T.DoubleType)

# Order of raw rows: when a table was exported, then its export id.
ROW_ORDER = ("ingested_at", "msg_id")


class ColumnBindingError(ValueError):
    """No usable text or label column; the message lists the columns."""


def _norm_name(name: str) -> str:
    return str(name).lower().strip()


def bind_by_name(columns: Sequence[str]) -> tuple[str | None, str | None]:
    """Text and label columns by name; each later match replaces an earlier one."""
    text_col = label_col = None
    for c in columns:
        n = _norm_name(c)
        if n in TEXT_NAMES:
            text_col = c
        if n in LABEL_NAMES:
            label_col = c
    return text_col, label_col


def bind_columns(schema: T.StructType) -> tuple[str, str, str, str]:
    """Find the text and label columns of a schema.

    By name first (last match wins), then by type: the text is the first string
    column other than the label column, the label the first integer or double
    column other than the text column.  Returns ``(text, label, text_by, label_by)``
    and raises ``ColumnBindingError`` listing the columns when either is missing.
    """
    names = [f.name for f in schema.fields]
    text_col, label_col = bind_by_name(names)
    text_by = "name" if text_col is not None else None
    label_by = "name" if label_col is not None else None
    if text_col is None:
        for f in schema.fields:
            if isinstance(f.dataType, _STRING_TYPES) and f.name != label_col:
                text_col, text_by = f.name, "type"
                break
    if label_col is None:
        for f in schema.fields:
            if isinstance(f.dataType, _NUMERIC_LABEL_TYPES) and f.name != text_col:
                label_col, label_by = f.name, "type"
                break
    if text_col is None:
        raise ColumnBindingError(f"no text column among {names}")
    if label_col is None:
        raise ColumnBindingError(f"no label column among {names}")
    return text_col, label_col, text_by, label_by


def standardize(df: DataFrame, text_col: str | None = None, label_col: str | None = None) -> DataFrame:
    """Rename the bound columns to ``text`` and ``label``, keeping the others in place.

    A different column already called ``text`` or ``label`` is kept as
    ``text_orig`` or ``label_orig`` instead of being shadowed.
    """
    if text_col is None or label_col is None:
        t, lab, _, _ = bind_columns(df.schema)
        text_col = text_col or t
        label_col = label_col or lab
    out: list[Column] = []
    for c in df.columns:
        if c == text_col:
            out.append(F.col(f"`{c}`").alias("text"))
        elif c == label_col:
            out.append(F.col(f"`{c}`").alias("label"))
        elif c.lower() in ("text", "label"):  # Spark compares names without case
            out.append(F.col(f"`{c}`").alias(f"{c.lower()}_orig"))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def prepare(df: DataFrame, null_text: str = "") -> DataFrame:
    """Add the normalised label and the cleaned text with its measures.

    Input has ``text`` and ``label`` columns (see ``standardize``).  ``label`` is
    replaced by its integer class; ``cleaned_text``, ``text_length`` and
    ``word_count`` are appended.  Every row is kept.
    """
    cols = [c for c in df.columns if c not in ("label",)]
    return (
        df.select(*[F.col(f"`{c}`") for c in cols], normalize_label("label").alias("label"))
        .withColumn("cleaned_text", clean_corpus_text("text", null_text))
        .withColumns(
            {"text_length": text_length("cleaned_text"), "word_count": word_count("cleaned_text")}
        )
    )


def prepare_messages(mail: DataFrame) -> DataFrame:
    """Prepared rows of the raw mail table: body as text, category as label."""
    keep = [c for c in mail.columns if c not in ("body", "category")]
    return prepare(standardize(mail, "body", "category")).select(
        *keep, "text", "label", "cleaned_text", "text_length", "word_count"
    )


def normalize_labels(mail: DataFrame) -> DataFrame:
    """One row per raw row: msg_id, raw_label as stored, label."""
    return mail.select("msg_id", F.col("category").alias("raw_label"), normalize_label("category").alias("label"))


def training_set(prepared: DataFrame) -> DataFrame:
    """Two-column training set: cleaned text as ``text``, and ``label``."""
    return prepared.select(F.col("cleaned_text").alias("text"), "label")


def class_rows(prepared: DataFrame, k: int = 1) -> DataFrame:
    """Prepared rows of class ``k``."""
    return prepared.where(F.col("label") == F.lit(k).cast("long"))


def text_measures(mail: DataFrame) -> DataFrame:
    """msg_id with the length and word count of the cleaned body."""
    cleaned = clean_corpus_text("body")
    return mail.select("msg_id", cleaned.alias("c")).select(
        "msg_id", text_length("c").alias("text_length"), word_count("c").alias("word_count")
    )


def head_rows(df: DataFrame, n: int = 2, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """The first ``n`` rows in table order, all columns unchanged."""
    return df.orderBy(*order).limit(n)


def preview_cleaned(mail: DataFrame, chars: int = 200, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """First ``chars`` characters of the first row's cleaned body; no row for an empty table."""
    first = mail.select(*order, "body").orderBy(*order).limit(1)
    return first.select(F.substring(clean_corpus_text("body"), 1, chars).alias("preview"))


def profile_table(df: DataFrame) -> DataFrame:
    """Row count, column count and column names of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
    )


def has_more_rows(df: DataFrame, n: int) -> bool:
    """Whether a table has more than ``n`` rows; reads no more than it needs to tell."""
    return df.limit(n + 1).count() > n


def draw_rows(df: DataFrame, n: int = 100, seed: int = 42, id_col: str = "msg_id") -> DataFrame:
    """``n`` rows drawn uniformly without replacement; the same rows and seed give the same draw.

    Rows that share an id are numbered, and the ``n`` smallest hashes of seed,
    id and number are drawn, so every copy of a message has its own chance.
    Only the id column is read for the draw: draw from the raw table and clean
    the drawn rows afterwards.
    """
    keyed = df.withColumn("_id", F.xxhash64(id_col))
    copies = keyed.groupBy("_id").agg(F.count(F.lit(1)).alias("n")).select("_id", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("_copy"))
    drawn = copies.orderBy(F.xxhash64(F.lit(seed), "_id", "_copy"), "_id", "_copy").limit(n)
    # At most n ids, so they are safe to broadcast.
    found = keyed.join(F.broadcast(drawn.select("_id").distinct()), "_id", "left_semi")
    number = F.row_number().over(Window.partitionBy("_id").orderBy(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
    numbered = found.withColumn("_copy", number.cast("long"))
    return numbered.join(F.broadcast(drawn), ["_id", "_copy"], "left_semi").drop("_id", "_copy")


def sample_rows(df: DataFrame, n: int = 100, seed: int = 42, id_col: str = "msg_id") -> DataFrame:
    """Exactly ``n`` rows as ``draw_rows`` draws them; none when the table has ``n`` rows or fewer."""
    return draw_rows(df, n, seed, id_col) if has_more_rows(df, n) else df.limit(0)


def empty_cleaned_texts(mail: DataFrame) -> DataFrame:
    """Rows whose cleaned body is empty, with why: null, blank or stripped.

    The cleaned text comes out of a one-row generator so the filter on it is
    not pushed below earlier steps (such as a repartition that spreads a small
    table over all cores); the cleaner then runs where the rows are spread.
    """
    body = F.col("body")
    state = (
        F.when(body.isNull(), F.lit("null"))
        .when(~body.rlike(f"[^{WS}]"), F.lit("blank"))
        .otherwise(F.lit("stripped"))
    )
    cleaned = mail.select(
        "msg_id", "category", "body", F.inline(F.array(F.struct(clean_corpus_text("body").alias("cleaned"))))
    )
    return cleaned.where(F.col("cleaned") == "").select(
        "msg_id", normalize_label("category").alias("label"), state.alias("body_state")
    )


def cleaner_disagreement(mail: DataFrame) -> DataFrame:
    """Messages whose preparation-cleaned and scoring-cleaned bodies differ.

    Both cleaned texts come out of a one-row generator, so the filter on them
    stays above it and each cleaner runs once per message (a filter on a plain
    projection would be pushed below it and evaluate both cleaners twice).
    """
    both = mail.where(F.col("body").isNotNull()).select(
        "msg_id",
        normalize_label("category").alias("label"),
        F.inline(
            F.array(
                F.struct(
                    clean_corpus_text("body").alias("corpus_text"), clean_scoring_text("body").alias("scoring_text")
                )
            )
        ),
    )
    return both.where(F.col("corpus_text") != F.col("scoring_text"))


def cleaner_skew_by_class(mail: DataFrame) -> DataFrame:
    """Per class, how many non-null bodies clean differently under the two cleaners."""
    both = mail.where(F.col("body").isNotNull()).select(
        normalize_label("category").alias("label"),
        (clean_corpus_text("body") != clean_scoring_text("body")).alias("differ"),
    )
    return (
        both.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("differ").alias("n_differ"))
        .withColumn("pct_differ", F.lit(100.0) * F.col("n_differ") / F.col("n_rows"))
    )
