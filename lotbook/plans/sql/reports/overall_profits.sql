-- uses: portfolio_metrics_by_account
SELECT
    account,
    symbol,
    current_shares,
    ifnull(tot_unr_pl, 0) + ifnull(tot_real_pl, 0) AS total_pl,
    ifnull(tot_unr_sp_pl, 0) + ifnull(tot_real_sp_pl, 0) AS benchmark_pl,
    total_pl - benchmark_pl AS excess_pl
FROM portfolio_metrics_by_account
