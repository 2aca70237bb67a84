-- uses: open_holdings, loaded_bars, delivered_bars
WITH quotes AS (
    SELECT DISTINCT ON (symbol) symbol, bar_date, price
    FROM (
        SELECT symbol, bar_date, adj_close::DOUBLE AS price, NULL AS fetched_at, prices_id AS id FROM loaded_bars
        UNION ALL
        SELECT symbol, bar_date, adj_close, fetched_at, delivery_id FROM delivered_bars
    )
    WHERE bar_date IS NOT NULL AND price > 0 AND price < 1e8
    ORDER BY bar_date DESC, fetched_at DESC NULLS LAST, id DESC
)
SELECT
    account,
    count(*) AS holdings,
    count(*) - count(price) AS unpriced,
    ifnull(sum(shares * price), 0) AS market_value,
    min(bar_date) AS oldest_price_date
FROM open_holdings LEFT JOIN quotes USING (symbol)
WHERE shares > 0 AND symbol IS NOT NULL
GROUP BY account
