import os

from pyspark.ml import PipelineModel

from lurekit.operators import classifier
from lurekit.plans import models, scoring


def test_held_out_quality_and_saved_model(spark, sf001, scratch):
    mail = spark.read.parquet(os.path.join(sf001, "mail_messages.parquet"))
    model, held = classifier.train(mail)
    q = classifier.quality(held).first()
    assert q.n >= 1000
    assert q.accuracy >= 0.85 and q.precision >= 0.7 and q.recall >= 0.75
    assert {r.prediction for r in held.select("prediction").distinct().collect()} == {0, 1}
    assert held.where("(probability > 0.5) != (prediction = 1)").count() == 0
    path = os.path.join(scratch, "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    again = classifier.predictions(loaded, classifier.labelled_rows(mail).where("pmod(msg_id, 5) = 0"))
    assert sorted(map(tuple, again.select("msg_id", "prediction").collect())) == sorted(
        map(tuple, held.select("msg_id", "prediction").collect())
    )


def test_saved_model_scores_without_fitting(spark, sf001, scratch, monkeypatch):
    path, _ = models.fit_and_save(spark, sf001)
    monkeypatch.setattr(classifier, "fit", None)
    rows = models.score_with_fitted(spark, sf001, path).collect()
    assert all(0.5 <= r.confidence <= 1 and (r.label == "phishing") == r.is_phishing for r in rows)
    requests = scoring.requests(spark, sf001)
    models.score_saved(spark, requests, path, scratch)
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert rejects.count() + len(rows) == requests.count()
    assert rejects.count() > 0 and rejects.where("reason is null").count() == 0


def test_every_fold_reaches_the_quality_limits(spark, sf001):
    folds = models.cross_validated_classifier(spark, sf001).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert all(r.accuracy >= 0.85 and r.precision >= 0.7 and r.recall >= 0.75 for r in folds)


def test_folds_share_hashed_words(spark, sf001, monkeypatch):
    made, kind = [], classifier.HashingTF
    monkeypatch.setattr(classifier, "HashingTF", lambda **settings: made.append(1) or kind(**settings))
    models.cross_validated_classifier(spark, sf001)
    assert len(made) == 1
