from pyspark.sql import functions as F

from lurekit.plans import mail


def test_late_arrivals_counts_and_quantile_order(spark, sf001):
    got = {r.mailbox: r for r in mail.late_arrivals_by_mailbox(spark, sf001).collect()}
    raw = mail.mail(spark, sf001).where(F.col("received_at").isNotNull())
    lag = (F.unix_timestamp("ingested_at") - F.unix_timestamp("received_at"))
    exact = {
        r.mailbox: (r.n, r.late)
        for r in raw.groupBy("mailbox").agg(F.count("*").alias("n"), F.count_if(lag > 86400).alias("late")).collect()
    }
    assert set(got) == set(exact)
    for box, (n, late) in exact.items():
        r = got[box]
        assert (r.n_timed, r.n_late) == (n, late)
        assert r.p50_lag_hours <= r.p99_lag_hours <= r.max_lag_hours


def test_sender_domains_and_attachment_types(spark):
    from lurekit.operators import monitoring

    # Made-up senders, labels and attachment names for the test.
    rows = [
        (1, '"Pay Desk" <alerts@Billing.Example>', "spam", ["Invoice.PDF", "a.tar.GZ"]),
        (2, "someone@billing.example", "ham", ["noext"]),
        (3, None, "1", None),
        (4, "no address here", "0", []),
    ]
    mail = spark.createDataFrame(rows, "msg_id long, sender string, category string, attachments array<string>")
    got = {r.domain: (r.n, r.n_phishing) for r in monitoring.phishing_by_sender_domain(mail).collect()}
    assert got == {"billing.example": (2, 1), None: (2, 1)}
    types = {(r.label, r.extension): (r.n_files, r.n_messages) for r in monitoring.attachment_types_by_class(mail).collect()}
    assert types == {(1, "pdf"): (1, 1), (1, "gz"): (1, 1), (0, ""): (1, 1)}
