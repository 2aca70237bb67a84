-- uses: lot_match, benchmark_series, latest_benchmark_price
SELECT
    account,
    symbol,
    purchase_date,
    lot_price,
    round(lot_price, 2) AS purchase_price,
    shares_purchased,
    shares_sold,
    shares_purchased - gone AS current_shares,
    round(current_shares * lot_price, 2) AS unr_cost_basis,
    round(gone * lot_price, 2) AS real_cost_basis,
    unr_cost_basis + real_cost_basis AS total_cost_basis,
    (SELECT adj_close FROM benchmark_series WHERE bar_date = purchase_date) AS sp500_cost_basis,
    (SELECT sp500_price FROM latest_benchmark_price) AS sp500_price,
    if(current_shares > 0, round((age / 365.2425)::DECIMAL(18, 6), 2), NULL) AS unr_years_held
FROM (
    SELECT
        * RENAME (purchase_price AS lot_price),
        ifnull(shares_sold, 0) AS gone,
        DATE '2022-02-01' - purchase_date AS age
    FROM lot_match
)
