-- uses: daily_bars, benchmark_series
SELECT symbol, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*) AS missing_days
FROM (
    SELECT symbol, bar_date AS since, lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS until
    FROM daily_bars
)
JOIN benchmark_series ON bar_date > since AND bar_date < until
GROUP BY symbol, since
