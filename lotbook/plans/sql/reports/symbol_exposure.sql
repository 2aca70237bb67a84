-- uses: valued_holdings
SELECT
    symbol,
    count(*) FILTER (shares > 0) AS holders,
    count(*) FILTER (shares < 0) AS oversold_accounts,
    sum(shares) AS net_shares,
    sum(market_value) AS market_value,
    first(account ORDER BY shares DESC, account) FILTER (shares > 0) AS top_account,
    max(shares) / sum(shares) FILTER (shares > 0) AS top_share
FROM valued_holdings
GROUP BY symbol
