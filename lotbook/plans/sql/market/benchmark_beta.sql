-- uses: paired_returns
SELECT
    symbol,
    count(*) AS pairs,
    if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
    if(min(market) < max(market), regr_intercept(own, market) * 252, NULL) AS alpha,
    if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation,
    stddev_samp(own - market) * sqrt(252) AS tracking_error
FROM paired_returns
GROUP BY symbol
HAVING count(*) >= 20
