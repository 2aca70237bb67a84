-- uses: merge_ledger_edits AS portfolio, open_holdings
SELECT * FROM open_holdings
