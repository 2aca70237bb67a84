-- uses: complete_trades, daily_bars
SELECT trade_id, account, trade.symbol, trade_date, trade_price, bar_date, low_price, high_price
FROM complete_trades trade
ASOF JOIN (SELECT * FROM daily_bars WHERE 0 < low_price AND low_price <= high_price) bar
    ON trade.symbol = bar.symbol AND trade_date >= bar_date
WHERE trade_date - bar_date <= 5 AND (trade_price < 0.95 * low_price OR trade_price > 1.05 * high_price)
