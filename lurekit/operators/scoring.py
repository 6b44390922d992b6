"""Scoring messages with saved linear models.

A model is an intercept and a weight per term; a message scores
``z = intercept + sum of the weights of the terms among its words`` (presence,
not count), is phishing when ``z > 0``, and its confidence is the logistic
probability of the predicted class.

A model is one row, read once per job and broadcast as a term table.  Each
message's distinct words are looked up there in one Arrow-batched step, so the
work follows the message and not the vocabulary, and batches and streams of any
model size run the same narrow stage with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.functions import WS, clean_scoring_text, normalize_label

DEFAULT_MODEL_ID = 9001


class ModelNotFound(LookupError):
    """The requested model id is not in the model table."""


@dataclass(frozen=True)
class LinearModel:
    model_id: int
    intercept: float
    terms: tuple[str, ...]
    weights: tuple[float, ...]


def split_blank(df: DataFrame, text_col: str = "email_text") -> tuple[DataFrame, DataFrame]:
    """Split into (valid, rejected) on the raw text, before any cleaning.

    Rejected rows are null texts (reason ``null``) and texts of only white
    space, the empty string included (reason ``blank``).  Texts such as
    ``12345`` are valid even though they clean to nothing.
    """
    t = F.col(text_col)
    has_char = t.rlike(f"[^{WS}]")
    valid = df.where(t.isNotNull() & has_char)
    rejected = df.where(t.isNull() | ~has_char).withColumn(
        "reason", F.when(t.isNull(), F.lit("null")).otherwise(F.lit("blank"))
    )
    return valid, rejected


def model_terms(models: DataFrame, model_id: int | None = None) -> DataFrame:
    """One row per model term: model_id, term, weight, intercept."""
    m = models if model_id is None else models.where(F.col("model_id") == model_id)
    return m.select(
        "model_id", "intercept", F.explode(F.arrays_zip("terms", "weights")).alias("tw")
    ).select("model_id", F.col("tw.terms").alias("term"), F.col("tw.weights").alias("weight"), "intercept")


def load_scoring_model(models: DataFrame, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Term rows of one model; fails when the id is absent."""
    if models.where(F.col("model_id") == model_id).limit(1).count() == 0:
        raise ModelNotFound(f"no scoring model with id {model_id}")
    return model_terms(models, model_id)


def load_models(models: DataFrame, model_id: int | None = None) -> list[LinearModel]:
    """Read one model, or all, to the driver."""
    m = models if model_id is None else models.where(F.col("model_id") == model_id)
    rows = m.select("model_id", "intercept", "terms", "weights").orderBy("model_id").collect()
    if model_id is not None and not rows:
        raise ModelNotFound(f"no scoring model with id {model_id}")
    return [
        LinearModel(int(r.model_id), float(r.intercept), tuple(r.terms), tuple(float(w) for w in r.weights))
        for r in rows
    ]


def scoring_words(text: Column | str) -> Column:
    """Words of the scoring-cleaned text."""
    return F.split(clean_scoring_text(text), " ")


@cache
def _lookups(model: LinearModel, application: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """The term lookup and the weighted sum of one model, over one broadcast table."""
    table = SparkSession.getActiveSession().sparkContext.broadcast(dict(zip(model.terms, model.weights)))
    intercept = model.intercept

    @F.pandas_udf("array<string>")
    def present(words: pd.Series) -> pd.Series:
        terms = table.value
        return words.map(lambda found: sorted({w for w in found if w in terms}) if found is not None else [])

    @F.pandas_udf("double")
    def total(terms: pd.Series) -> pd.Series:
        weights = table.value
        return terms.map(lambda found: intercept + sum(weights[t] for t in found)).astype("float64")

    return present, total


def present_terms(words: Column, model: LinearModel) -> Column:
    """Sorted distinct model terms among the words (the binary features)."""
    return _lookups(model, SparkSession.getActiveSession().sparkContext.applicationId)[0](words)


def linear_score(present: Column, model: LinearModel) -> Column:
    """intercept + sum of the weights of the present terms."""
    return _lookups(model, SparkSession.getActiveSession().sparkContext.applicationId)[1](present)


def verdict_columns(z: Column) -> list[Column]:
    """label, confidence and is_phishing from a linear score."""
    is_phishing = z > 0
    confidence = F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(z))), 4)
    return [
        F.when(is_phishing, F.lit("phishing")).otherwise(F.lit("safe")).alias("label"),
        confidence.alias("confidence"),
        is_phishing.alias("is_phishing"),
    ]


def vectorize(valid: DataFrame, model: LinearModel, text_col: str = "email_text") -> DataFrame:
    return valid.select("request_id", present_terms(scoring_words(text_col), model).alias("present_terms"))


def _scored(valid: DataFrame, model: LinearModel, text_col: str) -> DataFrame:
    present = valid.withColumn("_present", present_terms(scoring_words(text_col), model))
    return present.withColumn("z", linear_score(F.col("_present"), model)).drop("_present")


def score(
    requests: DataFrame,
    models: DataFrame,
    model_id: int = DEFAULT_MODEL_ID,
    text_col: str = "email_text",
) -> tuple[DataFrame, DataFrame]:
    """Score a table of requests with one model: (verdicts, rejects).

    Verdicts keep every input column and add z, label, confidence and
    is_phishing.  Rejects are the rows ``split_blank`` rejects, with a reason.
    """
    valid, rejected = split_blank(requests, text_col)
    (model,) = load_models(models, model_id)
    scored = _scored(valid, model, text_col)
    return scored.select(*valid.columns, "z", *verdict_columns(F.col("z"))), rejected


def score_batch(requests: DataFrame, models: DataFrame, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    verdicts, _ = score(requests, models, model_id)
    return verdicts.select("request_id", "label", "confidence", "is_phishing")


def predict_class(requests: DataFrame, models: DataFrame, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    verdicts, _ = score(requests, models, model_id)
    return verdicts.select("request_id", F.col("is_phishing").cast("int").alias("prediction"))


def vectorize_messages(requests: DataFrame, models: DataFrame, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    valid, _ = split_blank(requests)
    (model,) = load_models(models, model_id)
    return vectorize(valid, model)


def _all_model_scores(valid: DataFrame, models: list[LinearModel], text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one row per model: struct ``s`` of model_id, present terms and z.

    The cleaned words are computed once per row as a column and each model's
    present terms once per model; Catalyst does not inline a costly column that
    later expressions reference more than once.
    """
    words = valid.select(*keep, scoring_words(text_col).alias("_words"))
    present = words.select(
        *keep, *[present_terms(F.col("_words"), m).alias(f"_p{i}") for i, m in enumerate(models)]
    )
    per_model = [
        F.struct(
            F.lit(m.model_id).cast("long").alias("model_id"),
            F.col(f"_p{i}").alias("present"),
            linear_score(F.col(f"_p{i}"), m).alias("z"),
        )
        for i, m in enumerate(models)
    ]
    return present.select(*keep, F.explode(F.array(*per_model)).alias("s"))


def score_all_models(requests: DataFrame, models: DataFrame, text_col: str = "email_text") -> DataFrame:
    """Every valid request under every model: request_id, model_id, z and the verdict."""
    valid, _ = split_blank(requests, text_col)
    loaded = load_models(models)
    if not loaded:
        return valid.select("request_id").limit(0)
    scored = _all_model_scores(valid, loaded, text_col, ["request_id"])
    return scored.select("request_id", "s.model_id", "s.z", *verdict_columns(F.col("s.z")))


def term_hit_counts(requests: DataFrame, models: DataFrame, text_col: str = "email_text") -> DataFrame:
    """Per model and term, how many valid requests contain the term (0 when none)."""
    valid, _ = split_blank(requests, text_col)
    loaded = load_models(models)
    terms = model_terms(models).select("model_id", "term")
    if not loaded:
        return terms.withColumn("n_requests", F.lit(0).cast("long"))
    hits = (
        _all_model_scores(valid, loaded, text_col, [])
        .select("s.model_id", F.explode("s.present").alias("term"))
        .groupBy("model_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return terms.join(hits, ["model_id", "term"], "left").select(
        "model_id", "term", F.coalesce("n", F.lit(0)).cast("long").alias("n_requests")
    )


VERDICTS = ["phishing", "safe", "rejected"]


def verdict_counts(requests: DataFrame, models: DataFrame, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Rows judged phishing and safe, and rows rejected; all three always present."""
    verdicts, rejected = score(requests, models, model_id)
    return verdict_totals(verdicts.select(F.col("label").alias("verdict")).unionByName(
        rejected.select(F.lit("rejected").alias("verdict"))
    ))


def verdict_totals(verdicts: DataFrame) -> DataFrame:
    spark = verdicts.sparkSession
    counted = verdicts.groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(v,) for v in VERDICTS], "verdict string")
    return names.join(counted, "verdict", "left").select(
        "verdict", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _labelled_rows(mail: DataFrame) -> DataFrame:
    rows = mail.select("mailbox", "body", normalize_label("category").alias("label"))
    return rows.where(F.col("label").isin(0, 1) & F.col("body").isNotNull() & F.col("body").rlike(f"[^{WS}]"))


def labelled_scores(mail: DataFrame, models: DataFrame) -> DataFrame:
    """``model_id``, ``score``, ``n`` and ``n_phishing`` for every score that labelled mail gets."""
    scored = _all_model_scores(_labelled_rows(mail), load_models(models), "body", ["label"]).select("s.model_id", F.col("s.z").alias("score"), "label")
    return scored.groupBy("model_id", "score").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_phishing"))


def evaluate_model_table(mail: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: confusion counts, precision, recall and accuracy against analyst labels."""
    loaded = load_models(models)
    rows = _labelled_rows(mail)
    if not loaded:
        return rows.select(F.lit(None).cast("long").alias("model_id")).limit(0)
    preds = _all_model_scores(rows, loaded, "body", ["label"]).select(
        "label", "s.model_id", (F.col("s.z") > 0).cast("int").alias("prediction")
    )
    lab, pred = F.col("label"), F.col("prediction")
    agg = preds.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den)

    # A model is reported even when no message qualifies.
    counts = ["n", "tp", "fp", "tn", "fn"]
    agg = models.select("model_id").join(agg, "model_id", "left").fillna(0, counts)
    return agg.select(
        "model_id", *counts,
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
    )


def confusion_matrix_by_mailbox(mail: DataFrame, models: DataFrame, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per mailbox, label and prediction of one model: row counts."""
    (model,) = load_models(models, model_id)
    rows = _labelled_rows(mail)
    z = linear_score(present_terms(scoring_words("body"), model), model)
    return (
        rows.select("mailbox", "label", (z > 0).cast("int").alias("prediction"))
        .groupBy("mailbox", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )
