WITH reported (report, n, total) AS (
    SELECT 'spend_by_card', sum(n), sum(total) FROM {{spend_by_card}}
    UNION ALL SELECT 'holder_monthly_spend', sum(n), sum(total) FROM {{holder_monthly_spend}}
    UNION ALL SELECT 'monthly_trend', sum(n), sum(total) FROM {{monthly_trend}}
    UNION ALL SELECT 'warehouse_summary', n, total FROM {{warehouse_summary}}
), compared AS (
    SELECT report, coalesce(n, 0) AS report_n, coalesce(total, 0) AS report_total,
           (SELECT count(*) FROM dw_transactions) AS fact_n,
           (SELECT coalesce(sum(amount_brl), 0) FROM dw_transactions) AS fact_total
    FROM reported
)
SELECT *, fact_n - report_n AS lost_n, fact_total - report_total AS lost_total,
       lost_n = 0 AND lost_total = 0 AS consistent
FROM compared
