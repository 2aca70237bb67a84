-- uses: loaded_bars, daily_bars
SELECT prices_id, 'missing_key' AS fault FROM loaded_bars WHERE symbol IS NULL OR bar_date IS NULL
UNION ALL
SELECT prices_id, 'missing_price'
FROM loaded_bars WHERE open_price + high_price + low_price + close_price + adj_close IS NULL
UNION ALL
SELECT prices_id, 'nonpositive_price'
FROM loaded_bars WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 OR adj_close <= 0
UNION ALL
SELECT prices_id, 'bad_range'
FROM loaded_bars
WHERE low_price > open_price OR low_price > close_price OR low_price > high_price
    OR high_price < open_price OR high_price < close_price
UNION ALL
SELECT prices_id, 'negative_volume' FROM loaded_bars WHERE volume < 0
UNION ALL
SELECT
    early.prices_id,
    if(
        [early.open_price, early.high_price, early.low_price, early.close_price, early.adj_close, early.volume]
        IS NOT DISTINCT FROM
        [kept.open_price, kept.high_price, kept.low_price, kept.close_price, kept.adj_close, kept.volume],
        'repeated',
        'contradicted'
    )
FROM loaded_bars early JOIN daily_bars kept USING (symbol, bar_date)
WHERE early.prices_id <> kept.prices_id
