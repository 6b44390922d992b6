"""Streams restarted from their checkpoint give the batch result exactly once."""

import os

import duckdb
import numpy as np
import pyarrow.parquet as pq

from lurekit.operators import labels, scoring
from lurekit.plans import mail as mail_plans
from lurekit.plans import scoring as scoring_plans
from lurekit.plans.sql import SENDER_BURST_ALERTS_SQL
from lurekit.streaming import bursts, jobs
from lurekit.streaming.jobs import StreamSource


def _split(src, folder, parts):
    table = pq.read_table(src)
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_score_stream_restart_is_exactly_once(spark, sf001, scratch):
    staging, inbox = os.path.join(scratch, "staging"), os.path.join(scratch, "inbox")
    parts = _split(os.path.join(sf001, "score_requests.parquet"), staging, 3)
    os.makedirs(inbox)
    model = scoring.load_models(scoring_plans.models(spark, sf001), 9001)[0]
    out_v, out_r, ckpt = (os.path.join(scratch, x) for x in ("verdicts", "rejects", "ckpt"))

    def run():
        src = StreamSource(inbox, max_files_per_trigger=1).read(spark)
        for q in jobs.score_stream(src, model, out_v, out_r, ckpt):
            q.awaitTermination()

    for p in parts[:2]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    run()
    run()
    os.link(parts[2], os.path.join(inbox, os.path.basename(parts[2])))
    run()
    batch_v, batch_r = scoring.score(scoring_plans.requests(spark, sf001), scoring_plans.models(spark, sf001))
    assert _rows(spark.read.parquet(out_v)) == _rows(batch_v.select("request_id", "label", "confidence", "is_phishing"))
    assert _rows(spark.read.parquet(out_r)) == _rows(batch_r.select("request_id", "received_at", "email_text", "reason"))


def test_label_count_stream_restart_keeps_totals(spark, sf001, scratch):
    staging, inbox = os.path.join(scratch, "staging"), os.path.join(scratch, "inbox")
    parts = _split(os.path.join(sf001, "mail_messages.parquet"), staging, 2)
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")

    def run():
        jobs.label_count_stream(StreamSource(inbox).read(spark), out, ckpt).awaitTermination()

    os.link(parts[0], os.path.join(inbox, "a.parquet"))
    run()
    os.link(parts[1], os.path.join(inbox, "b.parquet"))
    run()
    expected = labels.label_counts(spark.read.parquet(os.path.join(sf001, "mail_messages.parquet")))
    assert _rows(jobs.read_latest(spark, out)) == _rows(expected)


def test_top_word_stream_restart_matches_batch(spark, sf001, scratch):
    from lurekit.operators import prepare, terms

    staging, inbox = os.path.join(scratch, "staging"), os.path.join(scratch, "inbox")
    parts = _split(os.path.join(sf001, "mail_messages.parquet"), staging, 2)
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "top"), os.path.join(scratch, "ckpt")

    def run():
        jobs.top_word_stream(StreamSource(inbox).read(spark), out, ckpt).awaitTermination()

    # Later rows arrive first: the tie rule must not depend on arrival order.
    os.link(parts[1], os.path.join(inbox, "a.parquet"))
    run()
    os.link(parts[0], os.path.join(inbox, "b.parquet"))
    run()
    mail = spark.read.parquet(os.path.join(sf001, "mail_messages.parquet"))
    expected = terms.top_words(prepare.prepare_messages(mail))
    assert [tuple(r) for r in jobs.read_latest(spark, out).orderBy("rank").collect()] == [
        tuple(r) for r in expected.collect()
    ]


def _arrive_in_two_runs(source, scratch, run):
    """Run a stream after each half of a table has arrived."""
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for part in _split(source, os.path.join(scratch, "staging"), 2):
        os.link(part, os.path.join(inbox, os.path.basename(part)))
        run(inbox).awaitTermination()


def test_reject_stream_restart_is_exactly_once(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "rejects"), os.path.join(scratch, "ckpt")
    source = os.path.join(sf001, "score_requests.parquet")
    _arrive_in_two_runs(source, scratch, lambda inbox: jobs.reject_stream(StreamSource(inbox).read(spark), out, ckpt))
    assert _rows(spark.read.parquet(out)) == _rows(scoring_plans.split_blank_requests(spark, sf001))


def test_verdict_count_stream_restart_keeps_totals(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    model = scoring.load_models(scoring_plans.models(spark, sf001), 9001)[0]
    source = os.path.join(sf001, "score_requests.parquet")
    _arrive_in_two_runs(source, scratch, lambda inbox: jobs.verdict_count_stream(StreamSource(inbox).read(spark), model, out, ckpt))
    assert _rows(jobs.read_latest(spark, out)) == _rows(scoring_plans.verdict_counts(spark, sf001))


def test_prepare_stream_restart_is_exactly_once(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "prepared"), os.path.join(scratch, "ckpt")
    source = os.path.join(sf001, "mail_messages.parquet")
    _arrive_in_two_runs(source, scratch, lambda inbox: jobs.prepare_stream(StreamSource(inbox).read(spark), out, ckpt))
    columns = ["msg_id", "label", "cleaned_text"]
    assert _rows(spark.read.parquet(out).select(columns)) == _rows(mail_plans.prepared(spark, sf001).select(columns))


def test_running_counts_keep_a_bounded_number_of_results(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "KEPT_RESULTS", 2)
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "counts")
    source = os.path.join(sf001, "mail_messages.parquet")
    _split(source, inbox, 5)
    jobs.label_count_stream(StreamSource(inbox, max_files_per_trigger=1).read(spark), out, os.path.join(scratch, "ckpt")).awaitTermination()
    assert len([f for f in os.listdir(out) if f.startswith("result=")]) == 2
    assert _rows(jobs.read_latest(spark, out)) == _rows(labels.label_counts(spark.read.parquet(source)))


def test_bursts_match_a_recount_after_restarts(spark, sf001, scratch):
    """Mail arrives in random order over four runs of the stream."""
    table = pq.read_table(os.path.join(sf001, "mail_messages.parquet"))
    source, inbox = os.path.join(scratch, "mail.parquet"), os.path.join(scratch, "inbox")
    pq.write_table(table.take(np.random.default_rng(1).permutation(table.num_rows)), source)
    os.makedirs(inbox)
    out, ckpt, sizes = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt"), []
    for part in _split(source, os.path.join(scratch, "staging"), 4):
        os.link(part, os.path.join(inbox, os.path.basename(part)))
        bursts.burst_stream(StreamSource(inbox).read(spark), out, ckpt, gap_minutes=600).awaitTermination()
        sizes.append(bursts.current_bursts(spark, out).count())
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW mail_messages AS SELECT * FROM '{source}'")
    expected = sorted((d, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for d, a, b, n in con.sql(SENDER_BURST_ALERTS_SQL.replace('30 MINUTE', '600 MINUTE')).fetchall())
    assert _rows(bursts.current_bursts(spark, out)) == expected and len(set(sizes)) > 2


def test_late_messages_join_bursts():
    empty = np.empty(0, "i8")
    bursts_before = bursts.merge_bursts(empty, empty, empty, np.array([0, 30, 100]), 30)
    assert [x.tolist() for x in bursts_before] == [[0, 100], [30, 100], [2, 1], [True, True]]
    after = bursts.merge_bursts(*bursts_before[:3], np.array([60, 75, 200]), 30)
    assert [x.tolist() for x in after] == [[0, 200], [100, 200], [5, 1], [True, True]]


def test_redelivered_requests_are_scored_once(spark, sf001, scratch):
    """The second half of the table comes twice, after a restart."""
    out, ckpt, inbox = os.path.join(scratch, "outcomes"), os.path.join(scratch, "ckpt"), os.path.join(scratch, "inbox")
    model = scoring.load_models(scoring_plans.models(spark, sf001), 9001)[0]
    first, second = _split(os.path.join(sf001, "score_requests.parquet"), os.path.join(scratch, "staging"), 2)
    os.makedirs(inbox)
    for i, part in enumerate([first, second, second]):
        os.link(part, os.path.join(inbox, f"{i}.parquet"))
        jobs.score_once_stream(StreamSource(inbox).read(spark), model, out, ckpt).awaitTermination()
    verdicts, rejects = jobs.read_outcomes(spark, out)
    assert _rows(verdicts) == _rows(scoring_plans.score_batch(spark, sf001).distinct())
    assert _rows(rejects) == _rows(scoring_plans.split_blank_requests(spark, sf001).distinct())
