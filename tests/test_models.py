"""Tests for the ML models: holdout accuracy, look-ahead leakage and insufficient training data."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lotbook.models.volatility import LOOKBACKS, VolatilityModel
from lotbook.plans import learning
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import INDEX, bar, buy, write_tables


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_risk_clusters_are_compact_ordered_and_deterministic(
    spark, sample_dir, set_conf
):
    result_df = learning.symbol_risk_clusters(spark, sample_dir)
    assert_matches_sql(result_df.drop("cluster"), sample_dir, "risk_features")

    symbols_pdf = result_df.toPandas()
    features = symbols_pdf[["mean_move", "correlation"]].pipe(
        lambda pdf: (pdf - pdf.mean()) / pdf.std(ddof=0)
    )
    centroids = features.groupby(symbols_pdf.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_move.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == symbols_pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), symbols_pdf.cluster].sum()
        <= 0.4 * features.size
    )

    set_conf("spark.sql.shuffle.partitions", 3)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows(learning.symbol_risk_clusters(spark, sample_dir), result_df)


def test_identical_symbols_share_one_cluster(spark, tmp_path):
    days = pd.date_range("2021-01-01", periods=30).date
    prices = [
        bar(symbol, day, 10 + day.day % 3)
        for symbol in (INDEX, "A", "B", "C")
        for day in days
    ]
    clusters_df = learning.symbol_risk_clusters(
        spark, write_tables(tmp_path, prices=prices)
    )
    assert_rows(clusters_df.select("symbol", "cluster"), [("A", 0), ("B", 0), ("C", 0)])


def test_sale_propensity_meets_holdout_auc_without_leakage(spark, sample_dir, tmp_path):
    result_df = learning.sale_propensity(spark, sample_dir)
    assert_matches_sql(result_df.drop("probability"), sample_dir, "scored_lots")
    lots_pdf = result_df.toPandas()
    assert lots_pdf.probability.between(0, 1).all()
    assert area_under_roc(lots_pdf.sold_soon, lots_pdf.probability) >= 0.75

    cutoff = date(2021, 3, 15)
    trades_as_of_cutoff = [
        row
        for row in read_table_rows(sample_dir, "portfolio")
        if (
            row[
                (
                    "sell_date"
                    if "sell" in str(row["transaction_type"]).lower()
                    else "purchase_date"
                )
            ]
            or cutoff
        )
        <= cutoff
    ]
    point_in_time_df = learning.sale_propensity(
        spark, write_tables(tmp_path, portfolio=trades_as_of_cutoff)
    )
    assert_rows(
        point_in_time_df.drop("sold_soon"),
        result_df.where(result_df.purchase_date <= cutoff).drop("sold_soon"),
    )


def test_volatility_forecast_beats_previous_month_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    result_df = learning.volatility_forecast(spark, sample_dir)
    assert_matches_sql(result_df.drop("predicted_move"), sample_dir, "scored_months")
    forecasts_pdf = result_df.toPandas()
    mae = (
        forecasts_pdf[["predicted_move", "previous_move"]]
        .sub(forecasts_pdf.actual_move, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_move <= 0.95 * mae.previous_move

    prices = read_table_rows(sample_dir, "prices")
    for row in prices:
        if row["adj_close"] and row["bar_date"] and row["bar_date"].year == 2021:
            row["adj_close"] *= 1 + row["bar_date"].day % 2
    perturbed_df = learning.volatility_forecast(
        spark, write_tables(tmp_path, prices=prices)
    )
    assert_rows(
        *(
            df.where("month_start = '2021-01-01'").drop("actual_move")
            for df in (perturbed_df, result_df)
        )
    )


@pytest.mark.parametrize("true_weights", [(1.0, 0.0, 0.0), (0.1, 0.2, 0.7)])
def test_volatility_model_recovers_weights_from_fifty_months(spark, true_weights):
    features = pd.DataFrame(
        np.random.default_rng(0).uniform(0.005, 0.03, (50, 3)), columns=list(LOOKBACKS)
    )
    model = VolatilityModel.fit(
        spark.createDataFrame(features.assign(ordinary_move=features @ true_weights))
    )
    assert model.weights == pytest.approx(true_weights, abs=0.02)


def test_forecasts_handle_sparse_and_irregular_history(spark, awkward_dir, tmp_path):
    lots_df = learning.sale_propensity(spark, awkward_dir)
    assert_matches_sql(
        lots_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        awkward_dir,
        "scored_lots",
    )

    prices = [
        bar("X", day, 10) for day in pd.date_range("2021-01-01", "2021-02-28").date
    ]
    input_dir = write_tables(
        tmp_path, portfolio=[buy("X", "2021-02-01", 1, 1)], prices=prices
    )
    assert_rows(
        learning.sale_propensity(spark, input_dir).select("probability"), [(0.5,)]
    )
    assert_rows(
        learning.volatility_forecast(spark, input_dir).select("predicted_move"),
        [(0.0,)],
    )


def test_anomaly_scores_detect_injected_data_entry_errors(spark, sample_dir, tmp_path):
    ledger = read_table_rows(sample_dir, "portfolio")
    buys = [
        row
        for row in ledger
        if row["transaction_type"] == "buy" and row["purchase_price"]
    ]
    buys = [row for row in buys if 0 < (row["shares"] or 0) < 10_000]
    expected_reasons = {}
    for i, row in enumerate(Random(0).sample(buys, 200)):
        column, factor, reason = [
            ("purchase_price", 10, "odd_price"),
            ("shares", 1000, "odd_amount"),
        ][i % 2]
        row[column] *= factor
        expected_reasons[row["trade_id"]] = reason

    input_dir = write_tables(
        tmp_path, portfolio=ledger, prices=read_table_rows(sample_dir, "prices")
    )
    scores_pdf = learning.trade_anomaly_scores(spark, input_dir).toPandas()
    is_injected = scores_pdf.trade_id.isin(expected_reasons)
    assert area_under_roc(is_injected, scores_pdf.score) >= 0.97
    assert (scores_pdf.reason == scores_pdf.trade_id.map(expected_reasons))[
        is_injected
    ].mean() >= 0.85


def test_anomaly_scores_rank_all_entries_including_incomplete_ones(spark, awkward_dir):
    scores_pdf = (
        learning.trade_anomaly_scores(spark, awkward_dir).toPandas().sort_values("rank")
    )
    assert sorted(scores_pdf.trade_id) == [
        row["trade_id"] for row in read_table_rows(awkward_dir, "portfolio")
    ]
    assert list(scores_pdf["rank"]) == list(range(1, len(scores_pdf) + 1))
    assert np.isfinite(scores_pdf.score).all()
    assert scores_pdf.score.is_monotonic_decreasing
    assert scores_pdf.score.min() == pytest.approx(0, abs=1)
