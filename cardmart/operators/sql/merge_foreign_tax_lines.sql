SELECT source_file, purchase_date, holder, card_last4, merchant,
       count(*) FILTER (amount_usd > 0) AS usd_lines,
       count(*) FILTER (amount_usd <= 0) AS tax_lines,
       sum(if(amount_brl < 0, -amount_usd, amount_usd)) FILTER (amount_usd > 0) AS usd,
       sum(amount_brl) FILTER (amount_usd > 0) AS principal,
       sum(if(amount_usd > 0, 0, amount_brl)) AS tax,
       sum(amount_brl) AS total
FROM {{clean_transactions}}
GROUP BY ALL
HAVING usd_lines > 0
