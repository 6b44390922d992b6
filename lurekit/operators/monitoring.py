"""Monitoring of the labelled-mail export and the scoring traffic.

These jobs watch the data feeding the preparation and scoring jobs: how many
rows the labelling tool re-exports, how late mail reaches the export, how the
share of phishing verdicts moves from day to day per client, and which sender
domains, attachment types and subject markers go with phishing.  All are
hash aggregations keyed by mailbox or (day, client), with map-side combining,
so a mailbox or client holding a large share of the rows does not end up in
one task before the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurekit.functions import normalize_label
from lurekit.operators import scoring

LATE_AFTER_SECONDS = 24 * 3600

# Subject markers, matched case-insensitively anywhere in the subject.
REPLY = "(?i)(^|[^a-z])re:"
FORWARD = "(?i)(^|[^a-z])fwd?:"
EXTERNAL = "(?i)\\[external\\]"


def duplicate_exports(mail: DataFrame) -> DataFrame:
    """Per mailbox: rows, distinct messages and re-exported copies (rows beyond the first per msg_id)."""
    return (
        mail.groupBy("mailbox")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("msg_id").alias("n_messages"))
        .withColumn("n_copies", F.col("n_rows") - F.col("n_messages"))
        .withColumn("pct_copies", F.lit(100.0) * F.col("n_copies") / F.col("n_rows"))
    )


def late_arrivals_by_mailbox(mail: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS, accuracy: int = 10000) -> DataFrame:
    """Per mailbox: rows with a receive time, rows exported more than a day after receipt, and lag quantiles.

    Lag is ingested_at minus received_at in hours; quantiles are approximate
    (rank error at most 1/accuracy of the mailbox's rows).
    """
    lag = (F.unix_micros("ingested_at") - F.unix_micros("received_at")) / F.lit(3.6e9)
    timed = mail.where(F.col("received_at").isNotNull()).select("mailbox", lag.alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.99], accuracy)
    return (
        timed.groupBy("mailbox")
        .agg(
            F.count(F.lit(1)).alias("n_timed"),
            F.count_if(F.col("lag_hours") * 3600 > late_after_seconds).alias("n_late"),
            q.alias("q"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
        .select(
            "mailbox", "n_timed", "n_late",
            F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p99_lag_hours"), "max_lag_hours",
        )
    )


def verdict_drift_by_day(requests: DataFrame, models: DataFrame, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    """Per day (UTC, by received_at) and client: requests, rejects, phishing verdicts and their share."""
    verdicts, rejects = scoring.score(requests, models, model_id)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))  # UTC in any session
    scored = verdicts.select(day.alias("day"), "client_app", F.col("is_phishing").cast("int").alias("p"), F.lit(0).alias("r"))
    rejected = rejects.select(day.alias("day"), "client_app", F.lit(0).alias("p"), F.lit(1).alias("r"))
    per = scored.unionByName(rejected).groupBy("day", "client_app").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("r").cast("long").alias("n_rejected"), F.sum("p").cast("long").alias("n_phishing")
    )
    valid = F.col("n_requests") - F.col("n_rejected")
    return per.withColumn("pct_phishing", F.when(valid > 0, F.lit(100.0) * F.col("n_phishing") / valid))


def sender_domain(sender: str = "sender") -> Column:
    """Lower-cased domain of a sender given as a bare address or ``"Name" <address>``; null without '@'.

    A name can hold an address too, to deceive; the one in angle brackets
    counts, else the last.
    """
    bracketed = F.regexp_extract(F.col(sender), "<[^<>]*@([^@<>\\s]+)[^<>]*>\\s*$", 1)
    last = F.regexp_extract(F.col(sender), "@([^@<>\\s]+)[^@]*$", 1)
    return F.lower(F.coalesce(F.nullif(bracketed, F.lit("")), F.nullif(last, F.lit(""))))


def phishing_by_sender_domain(mail: DataFrame) -> DataFrame:
    """Per sender domain (null when unknown): rows, phishing rows and their share; copies counted."""
    rows = mail.select(sender_domain().alias("domain"), normalize_label("category").alias("label"))
    return (
        rows.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_phishing"))
        .withColumn("pct_phishing", F.lit(100.0) * F.col("n_phishing") / F.col("n"))
    )


def attachment_types_by_class(mail: DataFrame) -> DataFrame:
    """Per class and lower-cased file extension ('' when none): attached files and messages carrying them."""
    files = mail.select(
        "msg_id", normalize_label("category").alias("label"), F.explode("attachments").alias("file")
    ).where(F.col("file").isNotNull())
    ext = F.lower(F.regexp_extract("file", "\\.([^.]+)$", 1))
    return (
        files.select("label", ext.alias("extension"), "msg_id")
        .groupBy("label", "extension")
        .agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct("msg_id").alias("n_messages"))
    )


def subject_markers_by_class(mail: DataFrame) -> DataFrame:
    """Per class: rows, rows with a subject, and rows whose subject marks a reply, forward or external sender."""
    subj = F.col("subject")
    return (
        mail.select(normalize_label("category").alias("label"), "subject")
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("subject").alias("n_with_subject"),
            F.count_if(subj.rlike(REPLY)).alias("n_reply"),
            F.count_if(subj.rlike(FORWARD)).alias("n_forward"),
            F.count_if(subj.rlike(EXTERNAL)).alias("n_external"),
        )
    )
