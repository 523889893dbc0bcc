WITH purchases AS (
    SELECT *, min(month_start) OVER (PARTITION BY card_id) AS cohort_month
    FROM {{dated_debits}}
    WHERE card_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT card_id) AS cohort_cards FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since, cohort_cards,
       count(DISTINCT card_id) AS active_cards, active_cards / cohort_cards AS retention,
       sum(amount_brl) AS total
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_cards
