WITH renamed (item, stored_as) AS (
    VALUES ('dw_dates', 'dim_date'), ('dw_cards', 'dim_card'), ('dw_categories', 'dim_category'),
           ('dw_merchants', 'dim_merchant'), ('dw_transactions', 'fact_transaction')
)
SELECT section, if(section = 'table', stored_as, item) AS item, n, amount
FROM {{validate_load}}
LEFT JOIN renamed USING (item)
