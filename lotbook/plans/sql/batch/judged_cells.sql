WITH cells AS (
    SELECT 'raw_portfolio' AS tab, *
    FROM raw_portfolio UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        transaction_type, account, symbol, purchase_date, shares, purchase_price, sell_date, sell_price
    ))
    UNION ALL
    SELECT 'raw_cash', *
    FROM raw_cash UNPIVOT INCLUDE NULLS (cell FOR column_name IN (cash_date, account, cash_amount))
),
parsed AS (
    SELECT
        *,
        nullif(trim(cell, ' '), '') AS as_text,
        CASE
            WHEN regexp_full_match(as_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(as_text, '%Y-%m-%d')
            WHEN tab = 'raw_cash' THEN NULL
            WHEN regexp_full_match(as_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(as_text, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(as_text, '\d{1,2}/\d{1,2}/(\d{2}|\d{4})')
                THEN try_strptime(regexp_replace(as_text, '/(\d{2})$', '/20\1'), '%m/%d/%Y')
            WHEN regexp_full_match(as_text, '\w{3} \d{1,2}, \d{4}') THEN try_strptime(as_text, '%b %d, %Y')
        END::DATE AS as_date,
        nullif(regexp_extract(translate(as_text, '$,', ''), '^-?\d+(\.\d+)?$'), '') AS digits,
        try_cast(try_cast(digits AS DECIMAL(38, 4)) AS DECIMAL(12, 4)) AS as_number
    FROM cells
)
SELECT
    *,
    CASE
        WHEN as_text IS NULL THEN NULL
        WHEN column_name IN ('transaction_type', 'account', 'symbol')
            THEN if(length(as_text) > 25, 'too_long', NULL)
        WHEN column_name LIKE '%date' THEN if(year(as_date) >= 1, NULL, 'bad_date')
        WHEN digits IS NULL THEN 'bad_number'
        WHEN as_number IS NULL THEN 'out_of_range'
    END AS reason
FROM parsed
