-- uses: open_holdings, latest_price
SELECT
    account,
    held.symbol,
    shares,
    CASE
        WHEN latest.symbol IS NULL THEN 'no_bars'
        WHEN adj_close IS NULL OR adj_close <= 0 THEN 'no_price'
        WHEN days_behind IS DISTINCT FROM 0 THEN 'stale'
    END AS problem,
    bar_date AS last_bar_date,
    days_behind
FROM open_holdings held
LEFT JOIN (SELECT *, (SELECT max(bar_date) FROM prices) - bar_date AS days_behind FROM latest_price) latest
    ON held.symbol = latest.symbol
WHERE held.symbol IS NOT NULL AND problem IS NOT NULL
