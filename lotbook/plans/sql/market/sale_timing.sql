-- uses: complete_trades, positive_closes
SELECT
    trade_id,
    count(bar_date) AS bars,
    max(close_price) AS best_close,
    min(close_price) AS worst_close,
    arg_min(bar_date, (-close_price, bar_date)) AS best_date,
    round(shares * (max(close_price) - sell_price), 2) AS missed_gain
FROM complete_trades sale
LEFT JOIN positive_closes bar ON bar.symbol = sale.symbol AND bar_date BETWEEN purchase_date AND sell_date
WHERE is_sale
GROUP BY trade_id, shares, sell_price
