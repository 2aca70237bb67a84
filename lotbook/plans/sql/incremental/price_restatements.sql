-- uses: daily_bars, latest_deliveries
WITH shared AS (
    SELECT
        symbol,
        bar_date,
        fetched.adj_close / kept.adj_close AS ratio,
        abs(fetched.adj_close - kept.adj_close) > 0.0001 + 0.0001 * kept.adj_close AS restated
    FROM daily_bars kept JOIN latest_deliveries fetched USING (symbol, bar_date)
    WHERE kept.adj_close > 0 AND fetched.adj_close > 0 AND isfinite(fetched.adj_close)
)
SELECT
    symbol,
    count(*) AS shared_days,
    count(*) FILTER (restated) AS restated_days,
    min(bar_date) FILTER (restated) AS first_restated,
    max(bar_date) FILTER (restated) AS last_restated,
    arg_min(ratio, bar_date) FILTER (restated) AS first_ratio
FROM shared
GROUP BY symbol
HAVING bool_or(restated)
