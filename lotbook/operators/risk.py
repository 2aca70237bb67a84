"""Risk metrics and minimum-variance portfolio weights for each account's current holdings."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.numbers import money_sum, coalesce_zero
from lotbook.operators.bars import compute_bar_returns
from lotbook.operators.benchmark import get_positive_benchmark_series
from lotbook.operators.keyed import lookup_join, all_not_null, top_n_per_key
from lotbook.operators.market import (
    fit_benchmark_regressions,
    compute_benchmark_returns,
)
from lotbook.operators.running import before, apply_running_windows, total
from lotbook.schemas import HOLDING_KEY
from lotbook.sources.scratch import materialize

# Lookback of the historical simulation in trading days. The worst 1 in 20 form the tail (95% confidence).
SCENARIO_DAYS = 250
TAIL_ONE_IN = 20

# Variance floor, so that no symbol is treated as having zero idiosyncratic risk.
MIN_RESIDUAL_VARIANCE = 1e-6


def _build_scenario_returns(prices: DataFrame, scenario_dates: DataFrame) -> DataFrame:
    """Build each symbol's ``returns`` array in scenario order, zero-filling gaps up to its last scenario."""
    gap_size = (
        F.col("scenario")
        - 1
        - F.lag("scenario", 1, 0).over(Window.partitionBy("symbol").orderBy("scenario"))
    )
    segment = F.array_append(
        F.array_repeat(F.lit(0.0), gap_size), coalesce_zero("daily_return")
    )
    return (
        compute_bar_returns(prices)
        .join(F.broadcast(scenario_dates), "bar_date")
        .select("symbol", F.struct("scenario", segment.alias("stretch")).alias("entry"))
        .groupBy("symbol")
        .agg(
            F.flatten(F.sort_array(F.collect_list("entry"))["stretch"]).alias("returns")
        )
    )


def compute_value_at_risk(
    long_holdings: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Compute each account's one-day value at risk and expected shortfall by historical simulation.

    Each holding's scenario returns are one vector rather than one row per day. The vectors are
    weighted by market value and summed with partial aggregation.
    """
    series = get_positive_benchmark_series(prices, benchmark)
    scenario_dates = top_n_per_key(
        series, ["symbol"], [F.desc("bar_date")], SCENARIO_DAYS, "scenario"
    )
    scenario_returns = _build_scenario_returns(
        prices, scenario_dates.select("bar_date", "scenario")
    )

    zeros = F.array_repeat(F.lit(0.0), SCENARIO_DAYS)
    padded_returns = F.slice(
        F.coalesce(F.concat("returns", zeros), zeros), 1, SCENARIO_DAYS
    )
    scenario_pnl = Summarizer.sum(
        array_to_vector(padded_returns), F.col("market_value").cast("double")
    )
    accounts = (
        lookup_join(long_holdings, scenario_returns, ["symbol"], "left")
        .groupBy("account")
        .agg(
            money_sum("market_value").alias("market_value"),
            vector_to_array(scenario_pnl).alias("results"),
        )
        .withColumn("days", scenario_dates.agg(F.count("*").cast("int")).scalar())
    )
    tail_days = F.ceil(F.col("days") / TAIL_ONE_IN).cast("int")
    tail = F.slice(F.sort_array(F.slice("results", 1, F.col("days"))), 1, tail_days)
    tail_sum = F.aggregate("tail", F.lit(0.0), lambda acc, pnl: acc + pnl)
    return accounts.withColumn("tail", tail).select(
        "account",
        "market_value",
        (0 - F.array_max("tail")).alias("value_at_risk"),
        (0 - F.try_divide(tail_sum, tail_days)).alias("expected_shortfall"),
    )


def _select_min_variance_holdings(holdings: DataFrame) -> DataFrame:
    """Keep holdings whose beta is below the threshold computed from the account's lower-beta holdings."""
    beta = F.col("oriented_beta")
    precision = F.col("precision")
    market_var = F.col("market_variance")
    # Negating all betas leaves the variance unchanged. Choose the sign for which the threshold excludes high betas.
    exposures = holdings.groupBy("account").agg(
        F.sum(F.col("beta") * precision).alias("exposure")
    )
    sign_adjusted = lookup_join(holdings, exposures, ["account"]).withColumn(
        "oriented_beta",
        F.when(F.col("exposure") < 0, -F.col("beta")).otherwise(F.col("beta")),
    )
    lower_beta_sums = before(
        ["oriented_beta", "symbol"],
        linear=total(beta * precision),
        square=total(beta * beta * precision),
    )
    is_below_threshold = (beta <= 0) | (
        beta * market_var * coalesce_zero("linear")
        < 1 + market_var * coalesce_zero("square")
    )
    return apply_running_windows(
        sign_adjusted, ["account"], lower_beta_sums, sized_like=holdings
    ).filter(is_below_threshold)


def compute_minimum_variance_weights(
    long_holdings: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Compute long-only minimum-variance weights for each account's holdings under a single-factor model.

    Uses the closed-form solution of Clarke, de Silva and Thorley (2011). With ``m`` the benchmark variance and
    ``p`` a symbol's inverse residual variance, weights are proportional to ``p * max(0, 1 - beta / threshold)``,
    where ``threshold = (1 + m * sum(p * beta^2)) / (m * sum(p * beta))`` over the holdings with nonzero weight.
    Running sums in ascending beta order identify those holdings, so no account has to fit in a single task.
    """
    benchmark_variance = (
        compute_benchmark_returns(prices, benchmark)
        .agg(F.var_samp("benchmark_return"))
        .scalar()
    )
    model_params = fit_benchmark_regressions(prices, benchmark).select(
        "symbol",
        "beta",
        (1 / F.greatest("own_variance", F.lit(MIN_RESIDUAL_VARIANCE))).alias(
            "precision"
        ),
        benchmark_variance.alias("market_variance"),
    )
    holdings = materialize(
        lookup_join(
            long_holdings.select(*HOLDING_KEY),
            model_params.filter(all_not_null("beta")),
            ["symbol"],
        )
    )

    beta = F.col("beta")
    precision = F.col("precision")
    market_var = F.max("market_variance")
    inverse_threshold = (
        market_var
        * F.sum(precision * beta)
        / (1 + market_var * F.sum(precision * beta * beta))
    )
    variance = 1 / (F.sum(precision) - inverse_threshold * F.sum(precision * beta))
    by_account = _select_min_variance_holdings(holdings).groupBy("account")
    solutions = by_account.agg(
        inverse_threshold.alias("inverse_limit"), variance.alias("daily_variance")
    )

    weight = (
        precision
        * F.greatest(1 - beta * F.col("inverse_limit"), F.lit(0.0))
        * F.col("daily_variance")
    )
    return lookup_join(holdings, solutions, ["account"]).select(
        *HOLDING_KEY, weight.alias("weight"), "daily_variance"
    )
