"""Message lengths as daily summaries that add up.

Each day's lengths become one small quantile sketch per class.  Sketches of
days merge into those of months and of all time, so old mail is never read
again: a scheduled job appends the new day's rows to the stored summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurekit.functions import clean_corpus_text, normalize_label, text_length

#: Size of a sketch: ranks are off by about a third of a percent, whatever is merged.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_days(mail: DataFrame) -> DataFrame:
    """Per UTC day of ``ingested_at`` and class: ``n`` and the sketch of the cleaned texts' lengths."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    measured = mail.select(day.alias("day"), normalize_label("category").alias("label"), text_length(clean_corpus_text("body")).alias("length"))
    return measured.groupBy("day", "label").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("length", SKETCH_SIZE).alias("lengths"))


def length_profile(days: DataFrame) -> DataFrame:
    """``grain``, ``period_start``, ``label``, ``n`` and quantiles of length, from daily summaries alone."""
    first = days.agg(F.min("day").alias("first"))
    starts = {"day": F.col("day"), "month": F.trunc("day", "month"), "all": F.col("first")}
    periods = F.explode(F.array(*(F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items())))
    placed = days.crossJoin(first).select(periods.alias("period"), "label", "n", "lengths").select("period.*", "label", "n", "lengths")
    merged = placed.groupBy("grain", "period_start", "label").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("lengths", SKETCH_SIZE).alias("lengths"))
    return merged.select("grain", "period_start", "label", "n", *(F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)).alias(name) for name, q in QUANTILES.items()))
