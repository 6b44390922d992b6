import pytest

from lurekit.operators import scoring
from lurekit.plans import scoring as plans


def test_unknown_model_fails(spark, sf001):
    with pytest.raises(scoring.ModelNotFound):
        plans.load_scoring_model(spark, sf001, model_id=1)
    with pytest.raises(scoring.ModelNotFound):
        plans.score_batch(spark, sf001, model_id=1)


def test_large_model_scores_like_a_small_one(spark):
    large = [f"w{i}" for i in range(200_000)]
    models = spark.createDataFrame([(1, 0.125, ["prize"], [2.0]), (2, 0.125, ["prize", *large], [2.0] + [-1.0] * len(large))], "model_id long, intercept double, terms array<string>, weights array<double>")
    requests = spark.createDataFrame([(1, None, "a PRIZE, a prize"), (2, "app", "hello"), (3, "app", " ")], "request_id long, client_app string, email_text string")
    for model_id in (1, 2):
        verdicts, rejected = scoring.score(requests, models, model_id)
        assert {(r.request_id, r.z) for r in verdicts.collect()} == {(1, 2.125), (2, 0.125)}
        assert rejected.count() == 1
    assert scoring.score_all_models(requests, models).count() == 4


def test_rows_plus_rejects_equal_input(spark, sf001):
    n = plans.requests(spark, sf001).count()
    assert plans.score_batch(spark, sf001).count() + plans.split_blank_requests(spark, sf001).count() == n
    counts = {r.verdict: r.n for r in plans.verdict_counts(spark, sf001).collect()}
    assert set(counts) == {"phishing", "safe", "rejected"} and sum(counts.values()) == n


def test_scoring_plan_is_one_narrow_stage(spark, sf001):
    scan = spark.read.parquet(f"{sf001}/score_requests.parquet")
    verdicts, _ = scoring.score(scan, plans.models(spark, sf001))
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan and "Exchange" not in plan


def test_confidence_range(spark, sf001):
    rows = plans.score_all_models(spark, sf001).collect()
    assert all(0.5 <= r.confidence <= 1 for r in rows)


def test_blank_requests_are_rejected_but_digits_are_scored(spark, sf001):
    models = plans.models(spark, sf001)
    # Made-up requests: null, empty, white space only, and text with no letters.
    req = spark.createDataFrame(
        [(1, None), (2, ""), (3, " \n"), (4, "12345")], "request_id long, email_text string"
    )
    verdicts, rejects = scoring.score(req, models)
    assert sorted((r.request_id, r.reason) for r in rejects.collect()) == [(1, "null"), (2, "blank"), (3, "blank")]
    (row,) = verdicts.collect()
    assert row.request_id == 4 and row.z == -1.125 and row.label == "safe"
