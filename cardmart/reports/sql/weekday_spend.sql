SELECT weekday, day_name, count(*) AS n, sum(amount_brl) AS total,
       round(total * 100 / n) / 100 AS mean
FROM {{dated_debits}}
GROUP BY weekday, day_name
