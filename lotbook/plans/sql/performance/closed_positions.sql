-- uses: portfolio_metrics_by_account
SELECT * FROM portfolio_metrics_by_account WHERE current_shares IS NULL
