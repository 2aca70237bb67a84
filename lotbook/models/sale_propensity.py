"""Logistic regression on an account's trading history to predict whether a new lot is sold within the horizon."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.numbers import coalesce_zero
from lotbook.operators.keyed import lookup_join
from lotbook.operators.trades import BUY, is_type, when_purchase, trade_amount
from lotbook.schemas import ACCOUNT_LOT_KEY

SALE_HORIZON_DAYS = 180
FEATURES = ["log_quick_sale_rate", "is_bought", "log_amount"]

# Pseudocounts that smooth the quick-sale rate and provide a prior for accounts with no history.
_PRIOR_QUICK_SALES, _PRIOR_BUYS = 0.5, 3


def build_labelled_lots(trades: DataFrame) -> DataFrame:
    """Return each lot with its ``sold_soon`` label and point-in-time features from the lot and earlier-dated trades."""
    is_quick_sale = F.col("is_sale") & F.datediff("sell_date", "purchase_date").between(
        0, SALE_HORIZON_DAYS
    )
    history_window = (
        Window.partitionBy("account")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quick_sales = (
        coalesce_zero(F.sum("quick_sales").over(history_window)) + _PRIOR_QUICK_SALES
    )
    buys = coalesce_zero(F.sum("buys").over(history_window)) + _PRIOR_BUYS
    account_features = (
        trades.groupBy("account", "trade_date")
        .agg(
            F.count_if(is_quick_sale).alias("quick_sales"),
            F.count_if(is_type(BUY)).alias("buys"),
        )
        .select(
            "account",
            F.col("trade_date").alias("purchase_date"),
            F.log(quick_sales / buys).alias("log_quick_sale_rate"),
        )
    )
    lots = (
        trades.groupBy(*ACCOUNT_LOT_KEY)
        .agg(
            F.bool_or(is_quick_sale).alias("sold_soon"),
            F.bool_or(is_type(BUY)).cast("double").alias("is_bought"),
            F.log1p(F.abs(F.sum(when_purchase(trade_amount())))).alias("log_amount"),
        )
        .filter(F.col("log_amount").isNotNull())
    )
    return lookup_join(lots, account_features, ["account", "purchase_date"])


@dataclass(frozen=True)
class PropensityModel:
    """Linear model for the log odds of a quick sale, with an intercept and one weight per feature."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(cls, lots: DataFrame) -> "PropensityModel":
        """Fit on labelled lots, falling back to the smoothed base rate if either class is missing."""
        n_positive, n_negative = lots.agg(
            F.count_if(F.col("sold_soon")), F.count_if(~F.col("sold_soon"))
        ).first()
        if not (n_positive and n_negative):
            return cls(log((n_positive + 1) / (n_negative + 1)), [0.0] * len(FEATURES))
        training_data = lots.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("sold_soon").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(
            training_data
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            weight * F.col(name)
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
