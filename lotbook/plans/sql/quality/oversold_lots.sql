-- uses: complete_trades
WITH counted AS (
    SELECT
        *,
        sum(shares) FILTER (NOT is_sale) OVER lot AS shares_purchased,
        sum(shares) FILTER (is_sale) OVER lot AS shares_sold,
        sum(shares) FILTER (is_sale) OVER (lot ORDER BY sell_date, trade_id) AS sold_so_far
    FROM complete_trades
    WINDOW lot AS (PARTITION BY account, symbol, purchase_date, purchase_price)
)
SELECT DISTINCT ON (account, symbol, purchase_date, purchase_price)
    account, symbol, purchase_date, purchase_price, shares_purchased, shares_sold,
    trade_id AS first_trade_id, sell_date AS first_date
FROM counted
WHERE is_sale AND sold_so_far > shares_purchased
ORDER BY sold_so_far
