WITH spent AS (
    SELECT category, month_start, sum(amount_brl) AS total
    FROM {{dated_debits}}
    JOIN dw_categories USING (category_id)
    GROUP BY ALL
), calendar AS (
    SELECT category, unnest(
               (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                FROM spent)
           )::DATE AS month_start
    FROM (SELECT DISTINCT category FROM spent)
), filled AS (
    SELECT category, month_start, coalesce(total, 0) AS total
    FROM calendar
    LEFT JOIN spent USING (category, month_start)
)
SELECT *,
       sum(total) OVER (PARTITION BY category, year(month_start) ORDER BY month_start)
           AS year_to_date,
       (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) AS month_growth,
       (total - lag(total, 12) OVER w) / nullif(lag(total, 12) OVER w, 0) AS year_growth
FROM filled
WINDOW w AS (PARTITION BY category ORDER BY month_start)
