-- uses: unrealized_lots
SELECT
    account,
    symbol,
    sum(held) AS current_shares,
    sum(basis) AS tot_unr_cost_basis,
    sum(profit) AS tot_unr_pl,
    sum(index_profit) AS tot_unr_sp_pl,
    round((sum(held * age) / sum(held))::DECIMAL(24, 6), 2) AS avg_unr_yrs_held
FROM unrealized_lots lots (account, symbol, bought_on, price, held, basis, age, mark, profit, index_profit)
GROUP BY account, symbol
