-- uses: ledger
SELECT * FROM ledger WHERE transaction_type IN ('buy', 'reinvestment')
