-- uses: allocation_weights, bar_returns, index_returns
WITH scenarios AS (SELECT bar_date FROM index_returns ORDER BY bar_date DESC LIMIT 250),
losses AS (
    SELECT account, -sum(market_value * ifnull(daily_return, 0)) AS loss
    FROM (SELECT *, unnest((SELECT list(bar_date) FROM scenarios)) AS bar_date FROM allocation_weights)
    LEFT JOIN bar_returns USING (symbol, bar_date)
    GROUP BY account, bar_date
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY loss DESC) <= ceil((SELECT count(*) FROM scenarios) / 20)
)
SELECT account, market_value, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT account, sum(market_value) AS market_value FROM allocation_weights GROUP BY account)
LEFT JOIN losses USING (account)
GROUP BY account, market_value
