-- uses: complete_trades, daily_bars
WITH steps AS (
    SELECT
        *,
        lag(close_price::DECIMAL(20, 4)) OVER history AS close_before,
        lag(adj_close::DECIMAL(20, 4)) OVER history AS adjusted_before
    FROM daily_bars
    WHERE close_price >= 1 AND adj_close >= 1
    WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
),
dividends AS (
    SELECT
        symbol,
        bar_date AS dividend_date,
        close_before * (1 - (adjusted_before / close_before) / (adj_close / close_price)) AS per_share
    FROM steps
    WHERE adj_close * close_before > 1.001 * adjusted_before * close_price
)
SELECT
    account,
    symbol,
    dividend_date,
    sum(net_shares) FILTER (trade_date < dividend_date) AS shares_held,
    per_share,
    shares_held * per_share AS due,
    sum(if(transaction_type = 'reinvestment' AND trade_date = dividend_date, shares * trade_price, 0))::DOUBLE
        AS reinvested
FROM dividends JOIN complete_trades USING (symbol)
GROUP BY account, symbol, dividend_date, per_share
HAVING shares_held > 0
