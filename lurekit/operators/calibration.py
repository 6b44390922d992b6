"""Calibrated confidence: how often a model's score really means phishing.

The calibration is the rising step function nearest to the labels.  Scores are
counted first, so only distinct scores are fitted, and a block of scores whose
shares fall is pooled into its mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool_violators(n: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Shares ``hits / n`` in order, made to never fall with the least squared change over all rows."""
    blocks: list[list[int]] = []
    for count, found in zip(n.tolist(), hits.tolist()):
        blocks.append([count, found, 1])
        # Whole numbers are compared, so equal shares are never split by rounding.
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([found / count for count, found, _ in blocks], [size for *_, size in blocks])


def _calibrate_model(scores: pd.DataFrame) -> pd.DataFrame:
    ordered = scores.sort_values("score")
    return ordered.assign(calibrated_probability=pool_violators(ordered["n"].to_numpy(), ordered["n_phishing"].to_numpy()))


def calibrate(scores: DataFrame) -> DataFrame:
    """Adds ``raw_probability`` and ``calibrated_probability`` to the counted scores of each model.

    One task fits one model from a row per distinct score; a linear model has
    few, since its weights are multiples of a quarter.
    """
    fitted = scores.select("model_id", "score", "n", "n_phishing").groupBy("model_id").applyInPandas(_calibrate_model, "model_id long, score double, n long, n_phishing long, calibrated_probability double")
    return fitted.select("model_id", "score", "n", "n_phishing", (1 / (1 + F.exp(-F.col("score")))).alias("raw_probability"), "calibrated_probability")
