-- uses: portfolio_metrics_by_account
SELECT * EXCLUDE (account) FROM portfolio_metrics_by_account WHERE account = 'ROTH IRA'
