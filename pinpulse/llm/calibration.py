"""Turning scores into probabilities with a logistic curve fitted to binned counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 4000


def fit_logistic(score: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve through ``ones`` and ``zeros`` at each score.

    Without either class the curve is flat at one half.
    """
    if ones.sum() == 0 or zeros.sum() == 0:
        return 0.0, 0.0
    # Each class gets one count more, spread like its own, so that the slope stays finite.
    n, y = ones + zeros, ones.astype(float)
    y = (y * (1 - 1 / (ones.sum() + 2))) + zeros / (zeros.sum() + 2)
    middle, spread = np.average(score, weights=n), max(1e-12, np.sqrt(np.cov(score, fweights=n.astype(int))) if n.sum() > 1 else 1.0)
    x = np.stack([(score - middle) / spread, np.ones(len(score))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        slope = x @ (y - n * p) - 1e-3 * w
        curve = (x * (n * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w = w + step * min(1.0, 4 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / spread), float(w[1] - w[0] * middle / spread)


def calibrated(df: DataFrame, score: str, label: str, width: float) -> tuple[float, float]:
    """Fit the curve for ``score`` against a 0/1 ``label``, from counts per bin of ``width``.

    Scores are clipped to ``BINS`` bins around 0; rows with a null label are left out.
    """
    spot = F.greatest(F.least(F.round(F.col(score) / width), F.lit(BINS // 2)), F.lit(-BINS // 2)).cast("int")
    rows = df.where(F.col(label).isin(0, 1)).groupBy(spot.alias("bin")).agg(
        F.sum(label).alias("ones"), F.sum(1 - F.col(label)).alias("zeros")
    ).collect()
    bins, ones, zeros = np.array(sorted(tuple(r) for r in rows), float).reshape(-1, 3).T
    return fit_logistic(bins * width, ones, zeros)


def logistic(score: Column, fitted: tuple[float, float]) -> Column:
    slope, offset = fitted
    return 1 / (1 + F.exp(-(score * slope + offset)))
