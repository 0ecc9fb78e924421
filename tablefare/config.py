"""Tunable parameters of the warehouse jobs, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Business parameters shared by the gold jobs and reports.

    trailing_days: length n of the trailing window; the window covers the n + 1
        days [d - n, d] and the prior window the n days [d - 2n, d - n - 1].
    churn_days: a customer idle for strictly more days than this is at risk.
    high_cut, low_cut: percentile cut-offs; <= high_cut is High, <= low_cut is
        Medium, anything above is Low. Stored as exact fractions (numerator,
        denominator) so tiering never depends on floating point.
    histogram_bins: the maximum number of bins of the recency histogram.
    completed_status: the booking status counted as completed.
    """

    trailing_days: int = 180
    churn_days: int = 45
    high_cut: tuple[int, int] = (1, 5)
    low_cut: tuple[int, int] = (4, 5)
    histogram_bins: int = 40
    completed_status: str = "completed"


DEFAULT_PARAMS = Params()
