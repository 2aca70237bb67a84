-- uses: ledger, daily_bars
WITH needs AS (
    SELECT symbol, min(purchase_date) AS since, DATE '2022-01-31' AS until
    FROM (SELECT symbol, purchase_date FROM ledger UNION ALL SELECT '^GSPC', DATE '2019-01-30')
    WHERE symbol IS NOT NULL
    GROUP BY symbol
),
spans AS (
    SELECT needs.*, min(bar_date) AS first_bar, max(bar_date) AS last_bar
    FROM needs LEFT JOIN daily_bars bar ON bar.symbol = needs.symbol AND bar_date BETWEEN since AND until
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT symbol, 'full' AS kind, since AS from_date, until AS to_date FROM spans WHERE first_bar IS NULL
    UNION ALL SELECT symbol, 'backfill', since, first_bar - 1 FROM spans
    UNION ALL SELECT symbol, 'append', last_bar + 1, until FROM spans
)
WHERE from_date <= to_date
