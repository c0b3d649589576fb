"""Isotonic calibration: fit a non-decreasing mapping from raw scores to observed label rates."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw scores estimate a 0/1 label. They are clipped to these bounds and binned at width 1/NUM_BINS.
NUM_BINS = 1024
LOWEST, HIGHEST = -1.0, 2.0


@dataclass(frozen=True)
class Calibration:
    """Piecewise-linear curve through the (`raw`, `rate`) points, constant outside their range."""

    raw: np.ndarray
    rate: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.raw, self.rate)


def fit_calibration(scored_df: DataFrame) -> Calibration:
    """Fit an isotonic regression of `label` on `raw` over all rows.

    Requires at least one row. Only per-bin aggregates are collected to the driver.
    """
    clipped_score = F.least(F.greatest("raw", F.lit(LOWEST)), F.lit(HIGHEST))
    bins = scored_df.groupBy(
        (F.round(clipped_score * NUM_BINS) / NUM_BINS).alias("raw")
    )
    raw, label_sums, counts = np.array(
        sorted(bins.agg(F.sum("label"), F.count("*")).collect())
    ).T
    return Calibration(raw, pool_adjacent_violators(label_sums, counts))


def pool_adjacent_violators(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `sums` / `weights`."""
    pools = []
    for pool in np.column_stack([sums, weights, np.ones(len(sums))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sums, pool_weights, pool_sizes = np.array(pools).T
    return np.repeat(pool_sums / pool_weights, pool_sizes.astype(int))
