-- uses: touched_accounts, merge_ledger_edits AS portfolio, portfolio_metrics_by_account
SELECT *, EXISTS (SELECT 1 FROM touched_accounts WHERE account = metrics.account) AS touched
FROM portfolio_metrics_by_account metrics
