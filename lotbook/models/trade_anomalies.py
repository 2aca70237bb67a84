"""Anomaly scoring of ledger entries against each account's typical trading behaviour.

Each type of data entry error has a *surprisal*: roughly the negative log-likelihood of the entry under
the fitted model. The model uses medians and quartiles, so it is robust to errors in the ledger, and
estimates for accounts with few entries are shrunk toward the global statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.dates import month_number
from lotbook.functions.flags import first_true_flag
from lotbook.functions.numbers import coalesce_zero
from lotbook.operators.bars import get_positive_bars
from lotbook.operators.keyed import lookup_join, all_not_null, spread
from lotbook.operators.ledger_checks import get_violation_conditions
from lotbook.operators.running import numbered
from lotbook.operators.trades import (
    SELL,
    TRADE_TYPES,
    is_type,
    with_trade_date_and_price,
)
from lotbook.schemas import HOLDING_KEY
from lotbook.sources.scratch import materialize

# Weight of the global prior, as an equivalent number of the account's own entries.
PRIOR_ENTRIES = 8
# Minimum trades per symbol and month to use their median as a reference price, the only one if there is no bar.
MIN_PEER_TRADES = 5
# Minimum scales in log space: price around the close, price around the peer median, and trade amount.
CLOSE_SPREAD = 0.03
PEER_SPREAD = 0.1
AMOUNT_SPREAD = 0.25
# No reason is reported if an entry's largest surprisal is below this threshold (a probability of about 1%).
SURPRISAL_THRESHOLD = 4.6

# Deviations are scored with a Student's t-distribution, chosen for its heavy tails.
_DEGREES_OF_FREEDOM = 8
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_QUANTILE_ACCURACY = 1000
_ANOMALY_FLAGS = ["odd_fields", "odd_date"]


def _monthly_closes(prices: DataFrame) -> DataFrame:
    """Build ``log_closes``, a map from bar date to log close price, for each symbol and month."""
    bars = get_positive_bars(spread(prices, ["symbol"]), "close_price")
    closes = F.map_from_entries(
        F.collect_list(F.struct("bar_date", F.log("close_price")))
    )
    return bars.groupBy("symbol", month_number("bar_date").alias("month")).agg(
        closes.alias("log_closes")
    )


def _build_entry_features(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the features used to detect data entry errors for each ledger row."""
    entries = with_trade_date_and_price(
        ledger.withColumn("is_sale", is_type(SELL))
    ).select(
        "trade_id",
        *HOLDING_KEY,
        F.when(is_type(*TRADE_TYPES), F.col("transaction_type"))
        .otherwise("other")
        .alias("kind"),
        F.col("trade_date").alias("bar_date"),
        month_number("trade_date").alias("month"),
        F.log("shares").alias("log_shares"),
        F.log("trade_price").alias("log_price"),
        first_true_flag(get_violation_conditions()).isNotNull().alias("odd_fields"),
        (coalesce_zero(F.weekday("trade_date")) >= 5).alias("odd_date"),
    )
    peer_medians = (
        entries.filter(all_not_null("symbol", "month", "log_price"))
        .groupBy("symbol", "month")
        .agg(
            F.count("*").alias("peers"),
            F.percentile_approx("log_price", 0.5, _QUANTILE_ACCURACY).alias("usual"),
        )
        .filter(F.col("peers") >= MIN_PEER_TRADES)
    )
    # Combine each month's closes and peer median into one row so the ledger is shuffled once for both lookups.
    reference_prices = _monthly_closes(prices).join(
        peer_medians, ["symbol", "month"], "full"
    )
    entries = lookup_join(
        entries, reference_prices.hint("shuffle_hash"), ["symbol", "month"], "left"
    )
    # Bars can also be wrong, so use the smaller of the deviations from the close and the peer median.
    price_deviation = F.least(
        F.abs(F.col("log_price") - F.try_element_at("log_closes", "bar_date"))
        / CLOSE_SPREAD,
        F.abs(F.col("log_price") - F.col("usual")) / PEER_SPREAD,
    )
    return entries.select(
        "trade_id",
        *HOLDING_KEY,
        "kind",
        price_deviation.alias("price_deviation"),
        (F.col("log_shares") + F.col("log_price")).alias("log_amount"),
        *_ANOMALY_FLAGS,
    )


def _compute_group_stats(
    entries: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Aggregate each group into a struct of row counts, log amount median and scale, and anomaly flag counts."""
    quartiles = F.percentile_approx("log_amount", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    stats = F.struct(
        F.count("*").alias("entries"),
        F.count("log_amount").alias("amounts"),
        quartiles[1].alias("centre"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
        *[F.count_if(F.col(flag)).alias(flag) for flag in _ANOMALY_FLAGS],
    )
    return entries.groupBy(*keys).agg(stats.alias(output_col))


def _deviation_surprisal(deviation: Column) -> Column:
    return coalesce_zero(
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(deviation * deviation / _DEGREES_OF_FREEDOM)
    )


def _shrink_to_prior(statistic: str) -> Column:
    account_value = coalesce_zero(F.col("own")[statistic])
    n_amounts = F.col("own.amounts")
    return (account_value * n_amounts + F.col("common")[statistic] * PRIOR_ENTRIES) / (
        n_amounts + PRIOR_ENTRIES
    )


def _flag_surprisal(flag: str, global_rate: Column) -> Column:
    """Compute a flag's surprisal from its smoothed rate in the account's other entries of the same valid trade type."""
    is_trade = (F.col("kind") != "other").cast("int")
    n_others = (F.col("own.entries") - 1) * is_trade
    n_flagged_others = (F.col("own")[flag] - 1) * is_trade
    rate = (n_flagged_others + global_rate * PRIOR_ENTRIES) / (n_others + PRIOR_ENTRIES)
    return F.when(F.col(flag), -F.log(rate)).otherwise(0.0)


def compute_anomaly_scores(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each ledger row's anomaly ``score``, ``rank`` (most anomalous first) and primary ``reason``."""
    entries = materialize(_build_entry_features(ledger, prices))
    global_stats = _compute_group_stats(entries, ["kind"], "common")
    account_stats = _compute_group_stats(entries, ["account", "kind"], "own")
    enriched = lookup_join(
        entries,
        account_stats.hint("shuffle_hash"),
        ["account", "kind"],
        nulls_match=True,
    )
    enriched = enriched.join(F.broadcast(global_stats), "kind")

    global_rates = entries.agg(
        F.struct(
            *[F.avg(F.col(name).cast("int")).alias(name) for name in _ANOMALY_FLAGS]
        )
    ).scalar()
    amount_spread = F.greatest(_shrink_to_prior("spread"), F.lit(AMOUNT_SPREAD))
    surprisals = {
        "odd_price": _deviation_surprisal(F.col("price_deviation")),
        "odd_amount": _deviation_surprisal(
            (F.col("log_amount") - _shrink_to_prior("centre")) / amount_spread
        ),
        **{name: _flag_surprisal(name, global_rates[name]) for name in _ANOMALY_FLAGS},
    }
    max_surprisal = F.greatest(*surprisals, F.lit(SURPRISAL_THRESHOLD))
    scored = enriched.withColumns(surprisals).select(
        "trade_id",
        *HOLDING_KEY,
        sum(map(F.col, surprisals)).alias("score"),
        first_true_flag(
            {name: F.col(name) == max_surprisal for name in surprisals}
        ).alias("reason"),
    )
    # Materialize first because range partitioning scans its input twice.
    return numbered(materialize(scored), [F.desc("score"), "trade_id"], "rank").select(
        *scored.columns, "rank"
    )
