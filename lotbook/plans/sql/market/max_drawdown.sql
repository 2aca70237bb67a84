-- uses: bar_returns
WITH peaks AS (
    SELECT *, max(adj_close) OVER (PARTITION BY symbol ORDER BY bar_date) AS peak FROM bar_returns
),
troughs AS (
    SELECT DISTINCT ON (symbol)
        symbol, peak, 1 - adj_close / peak AS drawdown, if(adj_close < peak, bar_date, NULL) AS trough_date
    FROM peaks
    ORDER BY (adj_close * 10000)::HUGEINT * 1000000000000000000000000 // (peak * 10000)::HUGEINT, bar_date
)
SELECT
    symbol,
    drawdown,
    max(bar_date) FILTER (bar_date < trough_date AND adj_close = peak) AS peak_date,
    trough_date,
    min(bar_date) FILTER (bar_date > trough_date AND adj_close >= peak) AS recovery_date
FROM troughs JOIN bar_returns USING (symbol)
GROUP BY ALL
