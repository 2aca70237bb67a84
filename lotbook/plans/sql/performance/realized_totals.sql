-- uses: realized_sales
SELECT
    account,
    symbol,
    sum(sold) AS sold_shares,
    sum(basis) AS tot_real_cost_basis,
    sum(proceeds) - sum(basis) AS tot_real_pl,
    round(sum((basis * (level_out - level_in) / nullif(level_in, 0))::DECIMAL(24, 6)), 2) AS tot_real_sp_pl,
    round((sum(sold * age) / nullif(sum(sold), 0))::DECIMAL(24, 6), 2) AS avg_real_yrs_held
FROM realized_sales sales (trade_id, account, symbol, sold, basis, proceeds, age, level_in, level_out)
GROUP BY account, symbol
