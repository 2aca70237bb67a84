-- uses: complete_trades
WITH daily AS (
    SELECT account, symbol, trade_date, count(*) AS trades, sum(sum(net_shares)) OVER by_day AS held
    FROM complete_trades
    GROUP BY account, symbol, trade_date
    WINDOW by_day AS (PARTITION BY account, symbol ORDER BY trade_date)
),
spells AS (
    SELECT
        account,
        symbol,
        trade_date AS opened_on,
        min(trade_date) FILTER (held <= 0) OVER (holding ORDER BY trade_date DESC) AS closed_on
    FROM daily
    WINDOW holding AS (PARTITION BY account, symbol)
    QUALIFY held > 0 AND lag(held, 1, 0) OVER (holding ORDER BY trade_date) <= 0
)
SELECT
    account,
    symbol,
    row_number() OVER (PARTITION BY account, symbol ORDER BY opened_on) AS spell_number,
    opened_on,
    closed_on,
    max(held) AS peak_shares,
    sum(trades)::BIGINT AS trades
FROM spells JOIN daily USING (account, symbol)
WHERE trade_date >= opened_on AND ifnull(trade_date <= closed_on, true)
GROUP BY account, symbol, opened_on, closed_on
