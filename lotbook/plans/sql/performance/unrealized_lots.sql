-- uses: lot_positions, latest_price
SELECT
    account,
    symbol,
    purchase_date,
    lot_price,
    current_shares,
    unr_cost_basis,
    unr_years_held,
    adj_close AS recent_price,
    round(current_shares * (adj_close - purchase_price), 2) AS tot_unr_pl,
    round((unr_cost_basis * (sp500_price - sp500_cost_basis) / nullif(sp500_cost_basis, 0))::DECIMAL(24, 6), 2)
        AS unr_sp500_pl
FROM lot_positions JOIN latest_price USING (symbol)
QUALIFY sum(current_shares) OVER (PARTITION BY account, symbol) <> 0
