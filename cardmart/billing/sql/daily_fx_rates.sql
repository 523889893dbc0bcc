WITH observed AS (
    SELECT purchase_date AS observed_on, count(*) AS n, sum(amount_usd) AS usd,
           sum((amount_usd * 100)::HUGEINT * (fx_rate * 10000)::HUGEINT) AS weighted,
           (usd * 100)::HUGEINT AS weight
    FROM dw_transactions
    JOIN dw_dates USING (date_id)
    WHERE amount_usd > 0 AND fx_rate > 0
    GROUP BY purchase_date
), days AS (
    SELECT unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE AS day
    FROM observed
)
SELECT day AS rate_date, if(day = observed_on, n, 0) AS n, if(day = observed_on, usd, 0) AS usd,
       ((2 * weighted + weight) // (2 * weight)) / 10000 AS rate, observed_on
FROM days
ASOF JOIN observed ON day >= observed_on
