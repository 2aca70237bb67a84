-- uses: lot_positions, sale_rows, index_returns
WITH stakes AS (
    SELECT account, symbol, false AS is_sale, unr_cost_basis AS basis, purchase_date, DATE '9999-12-31' AS until
    FROM lot_positions
    UNION ALL
    SELECT account, symbol, true, round(shares * purchase_price, 2), purchase_date, sell_date
    FROM sale_rows
    WHERE account IS NOT NULL
),
gains AS (
    SELECT stakes.*, (basis * (closing.adj_close - opening.adj_close) / opening.adj_close)::DECIMAL(24, 6) AS gain
    FROM stakes
    ASOF LEFT JOIN index_returns opening ON purchase_date >= opening.bar_date
    ASOF LEFT JOIN index_returns closing ON until >= closing.bar_date
)
SELECT
    account,
    symbol,
    sum(round(gain, 2)) FILTER (NOT is_sale) AS tot_unr_sp_pl,
    round(sum(gain) FILTER (is_sale), 2) AS tot_real_sp_pl
FROM gains
GROUP BY account, symbol
