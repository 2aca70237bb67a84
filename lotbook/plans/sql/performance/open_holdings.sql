-- uses: lot_match
SELECT account, symbol, sum(remainder)::DECIMAL(22, 4) AS shares, count(*) FILTER (remainder > 0) AS open_lots
FROM (SELECT *, shares_purchased - ifnull(shares_sold, 0) AS remainder FROM lot_match)
GROUP BY account, symbol
HAVING sum(remainder) <> 0
