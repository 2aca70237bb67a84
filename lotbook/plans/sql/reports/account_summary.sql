-- uses: overall_profits, latest_price, daily_balances
SELECT
    account,
    count(current_shares) AS open_symbols,
    count(symbol) - count(current_shares) AS closed_symbols,
    ifnull(sum(round(current_shares * adj_close, 2)), 0) AS market_value,
    ifnull(round(max(balance), 2), 0) AS cash_amount,
    market_value + cash_amount AS total_value,
    ifnull(sum(total_pl), 0) AS total_pl,
    ifnull(sum(benchmark_pl), 0) AS benchmark_pl,
    ifnull(sum(excess_pl), 0) AS excess_pl
FROM overall_profits
LEFT JOIN latest_price USING (symbol)
FULL JOIN (SELECT account, arg_max(cash_amount, cash_date) AS balance FROM daily_balances GROUP BY account)
    USING (account)
GROUP BY account
