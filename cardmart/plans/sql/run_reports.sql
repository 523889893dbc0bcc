WITH stored (report_no, report, n_rows, total) AS (
    SELECT 1, 'spend_by_card', count(*), sum(total) FROM {{spend_by_card}}
    UNION ALL SELECT 2, 'holder_monthly_spend', count(*), sum(total) FROM {{holder_monthly_spend}}
    UNION ALL SELECT 3, 'top_categories', count(*), sum(total) FROM {{top_categories}}
    UNION ALL SELECT 4, 'monthly_trend', count(*), sum(total) FROM {{monthly_trend}}
    UNION ALL SELECT 5, 'holder_comparison', count(*), sum(total) FROM {{holder_comparison}}
    UNION ALL SELECT 6, 'top_merchants', count(*), sum(total) FROM {{top_merchants}}
    UNION ALL SELECT 7, 'payment_type_mix', count(*), sum(total) FROM {{payment_type_mix}}
    UNION ALL
    SELECT 8, 'installment_distribution', count(*), sum(total) FROM {{installment_distribution}}
    UNION ALL SELECT 9, 'weekday_spend', count(*), sum(total) FROM {{weekday_spend}}
    UNION ALL SELECT 10, 'credits_by_holder', count(*), sum(total) FROM {{credits_by_holder}}
    UNION ALL SELECT 11, 'credits_by_category', count(*), sum(total) FROM {{credits_by_category}}
    UNION ALL
    SELECT 12, 'foreign_transactions', count(*), sum(amount_brl) FROM {{foreign_transactions}}
    UNION ALL SELECT 13, 'holder_category_rank', count(*), sum(total) FROM {{holder_category_rank}}
    UNION ALL
    SELECT 14, 'quarterly_category_spend', count(*), sum(total) FROM {{quarterly_category_spend}}
    UNION ALL SELECT 15, 'warehouse_summary', count(*), sum(total) FROM {{warehouse_summary}}
)
SELECT report_no, report, n_rows, coalesce(total, 0) AS total FROM stored
