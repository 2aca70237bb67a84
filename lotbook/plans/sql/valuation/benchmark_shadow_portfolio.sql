-- uses: account_months, complete_trades, index_returns
WITH levels AS (SELECT if(previous_date IS NULL, DATE '0001-01-01', bar_date) AS since, adj_close FROM index_returns),
bought AS (
    SELECT account, trade_date, flow / adj_close AS bought_units
    FROM complete_trades ASOF LEFT JOIN levels ON trade_date >= since
),
held AS (
    SELECT account, month_end, if(abs(fsum(bought_units)) < 1e-9, 0, fsum(bought_units)) AS units
    FROM account_months JOIN bought USING (account)
    WHERE trade_date <= month_end
    GROUP BY account, month_end
)
SELECT held.*, units * adj_close AS shadow_value FROM held ASOF LEFT JOIN levels ON month_end >= since
