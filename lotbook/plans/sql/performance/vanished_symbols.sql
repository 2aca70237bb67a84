-- uses: lot_positions, latest_price, realized_totals
SELECT
    account,
    symbol,
    sum(lots.current_shares) AS current_shares,
    sum(unr_cost_basis) AS tot_unr_cost_basis,
    max(tot_real_pl) AS tot_real_pl
FROM lot_positions lots
ANTI JOIN latest_price USING (symbol)
LEFT JOIN realized_totals USING (account, symbol)
WHERE symbol IS NOT NULL
GROUP BY account, symbol
HAVING sum(lots.current_shares) <> 0
