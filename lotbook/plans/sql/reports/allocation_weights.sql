-- uses: valued_holdings
SELECT
    account,
    symbol,
    market_value,
    row_number() OVER largest_first AS value_rank,
    market_value / sum(market_value) OVER (PARTITION BY account) AS weight,
    sum(market_value) OVER largest_first / sum(market_value) OVER (PARTITION BY account) AS cumulative_weight
FROM valued_holdings
WHERE shares > 0 AND market_value > 0
WINDOW largest_first AS (PARTITION BY account ORDER BY market_value DESC, symbol)
