-- uses: pooled_portfolio AS portfolio, portfolio_metrics_by_account
SELECT * EXCLUDE (account) FROM portfolio_metrics_by_account
