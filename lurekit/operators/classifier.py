"""Fitting and applying a phishing classifier with Spark MLlib.

Features are the words of the scoring-cleaned text, so training sees text
exactly as scoring will.  Words are hashed into a fixed-width binary vector
(no vocabulary pass, no driver-side dictionary) and an L2-regularised logistic
regression is fitted on classes 0 and 1, each class weighted to half of the
total weight so that the rarer phishing class is not drowned out.  The fitted ``PipelineModel`` is saved and loaded
with Spark's own format, and applying it is one narrow stage.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurekit.functions import normalize_label, scoring_words
from lurekit.operators.reuse import materialize
from lurekit.operators.scoring import split_blank

NUM_FEATURES = 1 << 16
REG_PARAM = 0.1
FOLDS = 5
#: The solver converges long before; reaching this many iterations is reported.
MAX_ITERATIONS = 200


def labelled_rows(mail: DataFrame) -> DataFrame:
    """Messages whose normalised label is 0 or 1, with their feature words."""
    rows = mail.select(
        "msg_id", normalize_label("category").alias("label"), scoring_words("body").alias("words")
    )
    return rows.where(F.col("label").isin(0, 1)).withColumn("target", F.col("label").cast("double"))


def hashing() -> HashingTF:
    return HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True)


def regression(reg_param: float = REG_PARAM, max_iter: int = MAX_ITERATIONS) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="target", weightCol="weight", regParam=reg_param, maxIter=max_iter)


def folded_features(rows: DataFrame, folds: int) -> DataFrame:
    """Labelled rows with their fold and hashed words, stored: every fold's model reads them many times."""
    hashed = hashing().transform(rows.withColumn("fold", fold_of("msg_id", folds)))
    return materialize(hashed.select("msg_id", "label", "target", "fold", "features"))


def balanced(train_rows: DataFrame) -> DataFrame:
    """Add ``weight`` so that each class carries half of the total weight."""
    share = train_rows.agg(F.avg("target").alias("p")).first().p or 0.5
    share = min(max(share, 1e-9), 1 - 1e-9)
    return train_rows.withColumn(
        "weight", F.when(F.col("target") == 1, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1 - share)))
    )


def fit(train_rows: DataFrame, balance: bool = True) -> PipelineModel:
    """Fit the classifier; warns when the solver stopped before it converged.

    Rows come with their ``words``, or with the ``features`` hashed from them;
    the model expects the same.
    Without ``balance`` every row weighs the same, so that probabilities follow
    how frequent the classes are.
    """
    stages = [regression()] if "features" in train_rows.columns else [hashing(), regression()]
    model = Pipeline(stages=stages).fit(balanced(train_rows) if balance else train_rows.withColumn("weight", F.lit(1.0)))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(f"the classifier did not converge within {MAX_ITERATIONS} iterations", stacklevel=2)
    return model


def fold_of(msg_id: Column | str, folds: int = FOLDS) -> Column:
    """Fold number of a message; copies share their original's id and fold."""
    c = F.col(msg_id) if isinstance(msg_id, str) else msg_id
    return F.pmod(c, F.lit(folds))


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted pipeline: adds ``prediction`` (int) and ``probability`` of class 1."""
    out = model.transform(rows)
    return out.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def train(mail: DataFrame, holdout_fold: int = 0) -> tuple[PipelineModel, DataFrame]:
    """Fit on every fold but ``holdout_fold``; return the model and held-out predictions."""
    rows = labelled_rows(mail).withColumn("fold", fold_of("msg_id"))
    model = fit(rows.where(F.col("fold") != holdout_fold))
    held = predictions(model, rows.where(F.col("fold") == holdout_fold))
    return model, held.select("msg_id", "label", "prediction", "probability")


def quality(pred: DataFrame) -> DataFrame:
    """n, accuracy, and precision and recall of class 1 (null when undefined)."""
    lab, p = F.col("label"), F.col("prediction")
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab == p).alias("right"),
        F.count_if((lab == 1) & (p == 1)).alias("tp"),
        F.count_if(p == 1).alias("pp"),
        F.count_if(lab == 1).alias("ap"),
    )
    return agg.select(
        "n",
        F.when(F.col("n") > 0, F.col("right") / F.col("n")).alias("accuracy"),
        F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).alias("precision"),
        F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).alias("recall"),
    )


def cross_validate(mail: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Quality of each fold's model on that fold (fitted on the other folds).

    Texts are cleaned and hashed once rather than several times per fold.
    """
    rows = folded_features(labelled_rows(mail), folds)
    per_fold = []
    for f in range(folds):
        model = fit(rows.where(F.col("fold") != f))
        q = quality(predictions(model, rows.where(F.col("fold") == f)))
        per_fold.append(q.select(F.lit(f).cast("int").alias("fold"), "*"))
    out = per_fold[0]
    for q in per_fold[1:]:
        out = out.unionByName(q)
    return out


def suspect_labels(mail: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Messages whose class the other messages contradict: ``msg_id``, ``label``, ``suggested_label``, ``probability``.

    Every message is judged by a model fitted without its fold, from the words
    of its body alone.  Blank bodies and classes other than 0 and 1 take no
    part; copies of a message count once.
    """
    valid, _ = split_blank(mail.dropDuplicates(["msg_id"]), "body")
    rows = folded_features(labelled_rows(valid), folds)
    judged = []
    for fold in range(folds):
        others = rows.where(F.col("fold") != fold)
        if others.isEmpty():
            continue
        judged.append(predictions(fit(others, balance=False), rows.where(F.col("fold") == fold)).select("msg_id", "label", "probability"))
    every = reduce(DataFrame.union, judged, rows.limit(0).select("msg_id", "label", F.lit(0.0).alias("probability")))
    contrary = F.when(F.col("label") == 1, 1 - F.col("probability")).otherwise(F.col("probability"))
    return every.select("msg_id", "label", (1 - F.col("label")).alias("suggested_label"), contrary.alias("probability")).where("probability > 0.5")


def score_with_model(requests: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """(verdicts, rejects) of a request table under a fitted classifier."""
    valid, rejected = split_blank(requests)
    rows = valid.withColumn("words", scoring_words("email_text"))
    out = predictions(model, rows)
    conf = F.round(F.greatest(F.col("probability"), 1 - F.col("probability")), 4)
    verdicts = out.select(
        "request_id",
        F.when(F.col("prediction") == 1, F.lit("phishing")).otherwise(F.lit("safe")).alias("label"),
        conf.alias("confidence"),
        (F.col("prediction") == 1).alias("is_phishing"),
    )
    return verdicts, rejected
