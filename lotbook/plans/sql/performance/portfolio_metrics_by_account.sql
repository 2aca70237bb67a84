-- uses: unrealized_totals, realized_totals, open_holdings
SELECT
    account,
    symbol,
    current_shares,
    tot_unr_cost_basis,
    tot_real_cost_basis,
    if(current_shares IS NULL, tot_real_cost_basis, tot_unr_cost_basis + ifnull(tot_real_cost_basis, 0))
        AS tot_cost_basis,
    COLUMNS('^tot_unr.*pl$|^avg_unr'),
    COLUMNS('^tot_real.*pl$|^avg_real')
FROM (SELECT * FROM unrealized_totals FULL JOIN realized_totals USING (account, symbol)) totals
WHERE symbol IS NOT NULL AND (
    current_shares IS NOT NULL OR NOT EXISTS (
        SELECT 1 FROM open_holdings held
        WHERE held.account = totals.account AND ifnull(held.symbol = totals.symbol, true)
    )
)
