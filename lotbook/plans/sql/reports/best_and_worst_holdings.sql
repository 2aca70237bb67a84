-- uses: overall_profits
SELECT
    account,
    if(excess_pl > 0, 'best', 'worst') AS side,
    if(
        excess_pl > 0,
        row_number() OVER (PARTITION BY account ORDER BY excess_pl DESC, symbol),
        row_number() OVER (PARTITION BY account ORDER BY excess_pl, symbol)
    ) AS place,
    symbol,
    total_pl,
    benchmark_pl,
    excess_pl
FROM overall_profits
WHERE excess_pl <> 0
QUALIFY place <= 5
