-- uses: complete_trades
WITH yearly AS (
    SELECT
        account,
        symbol,
        year(purchase_date) AS paid_year,
        count(*) AS payments,
        sum(shares) AS shares_added,
        sum(round(shares * purchase_price, 2)) AS amount
    FROM complete_trades
    WHERE transaction_type = 'reinvestment'
    GROUP BY ALL
)
SELECT
    *,
    sum(amount) OVER by_year AS amount_to_date,
    if(lag(paid_year) OVER by_year = paid_year - 1, amount / nullif(lag(amount) OVER by_year, 0), NULL) AS growth
FROM yearly
WINDOW by_year AS (PARTITION BY account, symbol ORDER BY paid_year)
