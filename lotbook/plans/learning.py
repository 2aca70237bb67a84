"""Model training and scoring jobs. Forecast models are trained on earlier years and scored on the latest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.models.risk_clusters import assign_risk_clusters
from lotbook.models.sale_propensity import PropensityModel, build_labelled_lots
from lotbook.models.trade_anomalies import compute_anomaly_scores
from lotbook.models.volatility import VolatilityModel, build_monthly_features
from lotbook.operators.market import fit_benchmark_regressions
from lotbook.plans.inputs import InputTables
from lotbook.schemas import ACCOUNT_LOT_KEY
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.scratch import materialize

ASSET_CLASSES = 4


def _filter_date_range(
    df: DataFrame, day: str, start_exclusive: date, end_inclusive: date
) -> DataFrame:
    return df.filter((F.col(day) > start_exclusive) & (F.col(day) <= end_inclusive))


def symbol_risk_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster symbols into four asset classes by volatility and co-movement with the benchmark."""
    return assign_risk_clusters(
        fit_benchmark_regressions(
            InputTables(spark, data_dir, settings).prices, settings.benchmark
        ),
        ASSET_CLASSES,
    )


def sale_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the predicted probability that each lot is sold within 180 days, with the actual outcome.

    Scores lots from the latest six-month period whose outcomes are all known. The model is trained
    only on lots whose outcomes were known before that period began.
    """
    train_through, score_after, score_through, _ = settings.quarter_ends(7)[::2]
    lots = build_labelled_lots(InputTables(spark, data_dir, settings).trades)
    lots = materialize(lots.filter(F.col("purchase_date") <= score_through))
    model = PropensityModel.fit(lots.filter(F.col("purchase_date") <= train_through))
    holdout = _filter_date_range(lots, "purchase_date", score_after, score_through)
    return holdout.select(
        *ACCOUNT_LOT_KEY, "sold_soon", model.probability().alias("probability")
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the predicted and actual mean daily move per symbol and month for the last four full quarters."""
    train_through, *_, score_through = settings.quarter_ends(5)
    features = materialize(
        build_monthly_features(InputTables(spark, data_dir, settings).prices)
    )
    model = VolatilityModel.fit(features.filter(F.col("month_start") <= train_through))
    return _filter_date_range(
        features, "month_start", train_through, score_through
    ).select(
        "symbol",
        "month_start",
        "previous_move",
        "actual_move",
        model.predicted_move().alias("predicted_move"),
    )


def trade_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all ledger entries for review by how anomalous their price, amount, date and fields are."""
    inputs = InputTables(spark, data_dir, settings)
    return compute_anomaly_scores(inputs.ledger, inputs.prices)
