"""Forecast a symbol's mean absolute daily log return from its trailing month, quarter and year.

This is the heterogeneous autoregressive (HAR) model of Corsi (2009), with one set of weights for all symbols.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import month_number, month_start
from lotbook.functions.numbers import EPSILON, coalesce_zero
from lotbook.operators.bars import compute_bar_returns
from lotbook.operators.keyed import all_not_null

# Minimum number of daily returns required to compute a month's actual_move.
MIN_RETURNS = 10
# Log returns this large are nearly always price errors and have no predictive value.
SPIKE_THRESHOLD = 0.5

# Maps each feature to the length of its trailing mean, in months.
LOOKBACKS = {"move_1m": 1, "move_3m": 3, "move_12m": 12}
# The lookback windows overlap, so light regularization stabilizes their weights.
_RIDGE_PENALTY = 0.002


def build_monthly_features(prices: DataFrame) -> DataFrame:
    """Return monthly ``actual_move`` and lagged features, where the previous month also has an ``actual_move``."""
    abs_log_return = F.abs(F.log1p("daily_return"))
    non_spike_return = F.when(abs_log_return < SPIKE_THRESHOLD, abs_log_return)
    monthly_moves = (
        compute_bar_returns(prices)
        .groupBy("symbol", month_number("bar_date").alias("month"))
        .agg(
            F.when(F.count(abs_log_return) >= MIN_RETURNS, F.avg(abs_log_return)).alias(
                "actual_move"
            ),
            F.sum(non_spike_return).alias("ordinary_sum"),
            F.count(non_spike_return).alias("ordinary_count"),
        )
    )
    month_window = Window.partitionBy("symbol").orderBy("month")
    previous_move = F.max("actual_move").over(month_window.rangeBetween(-1, -1))

    def trailing_mean(lookback: int) -> Column:
        window = month_window.rangeBetween(-lookback, -1)
        mean = F.try_divide(
            F.sum("ordinary_sum").over(window), F.sum("ordinary_count").over(window)
        )
        return F.coalesce(mean, previous_move)

    return monthly_moves.select(
        "symbol",
        month_start(F.col("month")).alias("month_start"),
        previous_move.alias("previous_move"),
        "actual_move",
        F.coalesce(F.try_divide("ordinary_sum", "ordinary_count"), "actual_move").alias(
            "ordinary_move"
        ),
        *[trailing_mean(lookback).alias(name) for name, lookback in LOOKBACKS.items()],
    ).filter(all_not_null("previous_move", "actual_move"))


@dataclass(frozen=True)
class VolatilityModel:
    """Linear volatility model with one weight per lookback window."""

    weights: Sequence[float]

    @classmethod
    def fit(cls, features: DataFrame) -> "VolatilityModel":
        """Fit a ridge regression that shrinks towards equal weights. Empty input yields equal weights."""
        # Errors scale with volatility, so the most volatile symbols would dominate an unweighted fit.
        sample_weight = 1 / (F.col("move_12m") + 1e-3)
        num_features = len(LOOKBACKS)
        products = [
            sample_weight * F.col(x) * F.col(y)
            for x in LOOKBACKS
            for y in (*LOOKBACKS, "ordinary_move")
        ]
        sums = np.reshape(
            features.agg(
                *[coalesce_zero(F.sum(product)) for product in products]
            ).first(),
            (num_features, num_features + 1),
        )
        gram = sums[:, :num_features]
        moments = sums[:, num_features]
        penalty = _RIDGE_PENALTY * gram.diagonal() + EPSILON
        return cls(
            np.linalg.solve(
                gram + np.diag(penalty), moments + penalty / num_features
            ).tolist()
        )

    def predicted_move(self) -> Column:
        """Return the forecast as a weighted sum of the feature columns, floored at zero."""
        terms = (
            weight * F.col(name)
            for name, weight in zip(LOOKBACKS, self.weights, strict=True)
        )
        return F.greatest(sum(terms, F.lit(0.0)), F.lit(0.0))
