-- uses: unrealized_lots
SELECT
    account,
    CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age <= 90 THEN 'to_90'
        WHEN age <= 365 THEN 'to_365'
        WHEN age <= 730 THEN 'to_730'
        ELSE 'over_730'
    END AS band,
    count(*) AS lots,
    ifnull(sum(unr_cost_basis), 0) AS cost_basis,
    ifnull(sum(tot_unr_pl), 0) AS unrealized_pl,
    count(*) FILTER (tot_unr_pl < 0) AS losing_lots,
    sum(least(tot_unr_pl, 0)) AS open_losses
FROM (SELECT *, DATE '2022-02-01' - purchase_date AS age FROM unrealized_lots WHERE current_shares > 0)
GROUP BY ALL
