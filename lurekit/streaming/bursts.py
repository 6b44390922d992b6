"""Bursts of mail from one sender domain, found while the mail arrives.

A burst is a longest series of one domain's messages in which each comes at
most a given gap after the one before.  Messages may arrive in any order and
any time late, so a domain's bursts stay in keyed state for good: a late
message can lengthen a burst, or join two.  The state holds start, end and
count of each burst, so its size follows the time covered, not the messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from lurekit.functions import WS
from lurekit.plans.tables import ship_package
from lurekit.streaming.state import start_with_state

GAP_MINUTES, LEAST_MESSAGES = 30, 3
CHANGES = "sender_domain string, started long, ended long, n_messages long, version long"


def address_domain(sender: Column | str) -> Column:
    """What follows the last '@', up to the next '>' or white space, in lower case; empty without one."""
    return F.lower(F.regexp_extract(sender, f"@([^@>{WS}]*)[^@]*\\z", 1))


def merge_bursts(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, new: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and counts of the bursts after the messages at ``new``, and which of them changed."""
    changed = np.repeat([False, True], [len(starts), len(new)])
    starts, ends, counts = np.append(starts, new), np.append(ends, new), np.append(counts, np.ones(len(new), "i8"))
    order = np.argsort(starts, kind="stable")
    starts, ends, counts, changed = starts[order], ends[order], counts[order], changed[order]
    first = np.flatnonzero(np.append(True, starts[1:] > np.maximum.accumulate(ends)[:-1] + gap))
    return starts[first], np.maximum.reduceat(ends, first), np.add.reduceat(counts, first), np.logical_or.reduceat(changed, first)


class BurstTracker(StatefulProcessor):
    """Keeps the bursts of each domain and tells every change of one that is large enough to alert."""

    def __init__(self, gap: int, least: int):
        self.gap, self.least = gap, least

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bursts = handle.getValueState("bursts", "starts array<long>, ends array<long>, counts array<long>, version long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        known = self.bursts.get() if self.bursts.exists() else ([], [], [], 0)
        *before, version = (np.array(x, "i8") for x in known)
        starts, ends, counts = before
        touched: np.ndarray = np.empty(0, "i8")
        for batch in rows:
            starts, ends, counts, changed = merge_bursts(starts, ends, counts, batch["received"].to_numpy("i8"), self.gap)
            touched = np.append(touched, starts[changed])
        version = int(version) + 1
        self.bursts.update((starts.tolist(), ends.tolist(), counts.tolist(), version))
        told = np.isin(starts, touched) & (counts >= self.least)
        # A burst that another one took in, or that now starts earlier, ends its alert: no messages are left under its start.
        gone = before[0][(before[2] >= self.least) & ~np.isin(before[0], starts)]
        none = np.zeros(len(gone), "i8")
        out = {"started": np.append(starts[told], gone), "ended": np.append(ends[told], gone), "n_messages": np.append(counts[told], none)}
        yield pd.DataFrame({"sender_domain": key[0], **out, "version": version})

    def close(self) -> None:
        pass


def burst_stream(mail: DataFrame, alert_path: str, checkpoint_dir: str, gap_minutes: int = GAP_MINUTES, least: int = LEAST_MESSAGES, available_now: bool = True) -> StreamingQuery:
    """Append an alert as soon as a burst is large enough, and again whenever it changes.

    Copies of a message, told by ``msg_id``, count once.  Messages without a
    time of receipt or a sender's domain are left out.  ``current_bursts``
    reads the result.
    """
    ship_package(mail.sparkSession)
    timed = mail.where("received_at is not null and sender is not null").select("msg_id", F.unix_micros("received_at").alias("received"), address_domain("sender").alias("sender_domain"))
    once = timed.where("sender_domain != ''").dropDuplicates(["msg_id"])
    changes = once.select("sender_domain", "received").groupBy("sender_domain").transformWithStateInPandas(BurstTracker(gap_minutes * 60_000_000, least), CHANGES, "append", "none")
    alerts = changes.select("sender_domain", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "n_messages", "version")
    return start_with_state(alerts, alert_path, checkpoint_dir, available_now)


def current_bursts(spark: SparkSession, alert_path: str) -> DataFrame:
    """Every burst as the latest alert tells it."""
    latest = F.row_number().over(Window.partitionBy("sender_domain", "started_at").orderBy(F.desc("version")))
    alerts = spark.read.parquet(alert_path).withColumn("latest", latest)
    return alerts.where("latest = 1 and n_messages > 0").select("sender_domain", "started_at", "ended_at", "n_messages")
