-- uses: bar_returns
SELECT
    symbol,
    bar_date,
    if(count(*) OVER last_50 = 50, avg(adj_close) OVER last_50, NULL) AS average_50,
    if(count(*) OVER last_200 = 200, avg(adj_close) OVER last_200, NULL) AS average_200,
    max(adj_close) OVER last_year AS high_52w,
    min(adj_close) OVER last_year AS low_52w,
    if(count(daily_return) OVER last_21 = 21, stddev_samp(daily_return) OVER last_21 * sqrt(252), NULL)
        AS volatility_21
FROM bar_returns
WINDOW
    last_21 AS (PARTITION BY symbol ORDER BY bar_date ROWS 20 PRECEDING),
    last_50 AS (PARTITION BY symbol ORDER BY bar_date ROWS 49 PRECEDING),
    last_200 AS (PARTITION BY symbol ORDER BY bar_date ROWS 199 PRECEDING),
    last_year AS (PARTITION BY symbol ORDER BY bar_date RANGE INTERVAL 364 DAY PRECEDING)
