-- uses: daily_bars
SELECT symbol, bar_date, close_price FROM daily_bars WHERE close_price > 0
