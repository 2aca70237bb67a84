SELECT upper(trim(account, ' ')) AS account FROM ledger_edits
UNION
SELECT upper(trim(account, ' ')) FROM portfolio SEMI JOIN ledger_edits USING (trade_id)
