-- uses: bar_returns, index_returns
SELECT
    bar.symbol,
    bar.bar_date,
    bar.previous_date,
    bar.daily_return,
    bar.adj_close / opening.adj_close AS growth,
    index_now.adj_close / index_before.adj_close - 1 AS benchmark_return,
    index_now.adj_close / index_opening.adj_close AS benchmark_growth
FROM bar_returns bar
JOIN bar_returns opening ON opening.symbol = bar.symbol AND opening.previous_date IS NULL
LEFT JOIN index_returns index_now ON index_now.bar_date = bar.bar_date
LEFT JOIN index_returns index_before ON index_before.bar_date = bar.previous_date
LEFT JOIN index_returns index_opening ON index_opening.bar_date = opening.bar_date
