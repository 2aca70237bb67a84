"""Reports on current account holdings and their performance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.flags import first_true_flag
from lotbook.functions.numbers import (
    round_to_cents,
    money_sum,
    coalesce_zero,
    cast_shares,
)
from lotbook.operators.cash import latest_balances
from lotbook.operators.keyed import lookup_join, top_n_per_key
from lotbook.operators.running import before, apply_running_windows, total
from lotbook.schemas import HOLDING_KEY
from lotbook.sources.scratch import materialize

# Inclusive upper bounds of the lot age bands, in days.
AGE_BANDS = (90, 365, 730)


def with_total_profit(metrics: DataFrame) -> DataFrame:
    """Add total (realized plus unrealized) P&L, benchmark P&L, excess P&L and market value."""
    with_totals = metrics.withColumns(
        {
            "total_pl": round_to_cents(
                coalesce_zero("tot_unr_pl") + coalesce_zero("tot_real_pl")
            ),
            "benchmark_pl": round_to_cents(
                coalesce_zero("tot_unr_sp_pl") + coalesce_zero("tot_real_sp_pl")
            ),
        }
    )
    return with_totals.withColumns(
        {
            "excess_pl": round_to_cents(F.col("total_pl") - F.col("benchmark_pl")),
            "market_value": round_to_cents(
                F.col("current_shares") * F.col("recent_price")
            ),
        }
    )


def account_summary(metrics: DataFrame, cash: DataFrame) -> DataFrame:
    """Summarize value, cash and P&L for every account with a reported holding or a cash balance."""
    combined = with_total_profit(metrics).unionByName(
        latest_balances(cash), allowMissingColumns=True
    )
    return combined.groupBy("account").agg(
        F.count_if(F.col("is_open")).alias("open_symbols"),
        F.count_if(~F.col("is_open")).alias("closed_symbols"),
        money_sum("market_value").alias("market_value"),
        money_sum("cash_amount").alias("cash_amount"),
        round_to_cents(money_sum("market_value") + money_sum("cash_amount")).alias(
            "total_value"
        ),
        *[
            money_sum(name).alias(name)
            for name in ("total_pl", "benchmark_pl", "excess_pl")
        ],
    )


def rank_best_and_worst(metrics: DataFrame, top_n: int) -> DataFrame:
    """Return each account's ``top_n`` outperformers and ``top_n`` underperformers against the benchmark."""
    excess_pl = F.col("excess_pl")
    holdings = with_total_profit(metrics).filter(excess_pl != 0)
    holdings = holdings.withColumn(
        "side", F.when(excess_pl > 0, "best").otherwise("worst")
    )
    ranked = top_n_per_key(
        holdings,
        ["account", "side"],
        [F.abs(excess_pl).desc(), "symbol"],
        top_n,
        "place",
    )
    return ranked.select(
        "account", "side", "place", "symbol", "total_pl", "benchmark_pl", "excess_pl"
    )


def allocation_weights(long_holdings: DataFrame) -> DataFrame:
    """Compute each holding's rank, weight and cumulative weight in its account, by descending market value."""
    holdings = materialize(long_holdings)
    market_value = F.col("market_value")
    ranked = apply_running_windows(
        holdings.withColumn("descending_value", -market_value),
        ["account"],
        before(
            ["descending_value", "symbol"],
            larger=total(F.lit(1)),
            larger_value=total(market_value),
        ),
    )
    account_totals = holdings.groupBy("account").agg(
        F.sum(market_value).cast("double").alias("account_value")
    )
    return lookup_join(ranked, account_totals, ["account"]).select(
        *HOLDING_KEY,
        market_value,
        (coalesce_zero("larger") + 1).cast("int").alias("value_rank"),
        (market_value / F.col("account_value")).alias("weight"),
        ((coalesce_zero("larger_value") + market_value) / F.col("account_value")).alias(
            "cumulative_weight"
        ),
    )


def compute_symbol_exposure(valued_holdings: DataFrame) -> DataFrame:
    """Aggregate holders, shares and value per symbol, with the largest holder's fraction of all long shares."""
    shares = F.col("shares")
    long_shares = F.when(shares > 0, shares)
    largest_holder = F.min(F.when(shares > 0, F.struct(-shares, "account")))
    return valued_holdings.groupBy("symbol").agg(
        F.count(long_shares).alias("holders"),
        F.count_if(shares < 0).alias("oversold_accounts"),
        cast_shares(F.sum(shares)).alias("net_shares"),
        round_to_cents(F.sum("market_value")).alias("market_value"),
        largest_holder["account"].alias("top_account"),
        (F.max(long_shares).cast("double") / F.sum(long_shares)).alias("top_share"),
    )


def aggregate_by_age_band(unrealized_lots: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the cost basis, unrealized P&L and unrealized losses of open lots by account and age band."""
    age_days = F.datediff(F.lit(as_of), "purchase_date")
    band_conditions = {f"to_{days}": age_days <= days for days in AGE_BANDS}
    band = first_true_flag(
        {
            **band_conditions,
            f"over_{AGE_BANDS[-1]}": age_days.isNotNull(),
            "unknown": F.lit(True),
        }
    )
    loss = F.when(F.col("tot_unr_pl") < 0, F.col("tot_unr_pl"))
    return (
        unrealized_lots.filter(F.col("current_shares") > 0)
        .groupBy("account", band.alias("band"))
        .agg(
            F.count("*").alias("lots"),
            money_sum("unr_cost_basis").alias("cost_basis"),
            money_sum("tot_unr_pl").alias("unrealized_pl"),
            F.count(loss).alias("losing_lots"),
            money_sum(loss).alias("open_losses"),
        )
    )
