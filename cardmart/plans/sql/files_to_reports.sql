WITH statement_lines AS MATERIALIZED {{scan_statements}},
dw_dates AS MATERIALIZED {{build_dim_date}},
dw_cards AS MATERIALIZED {{build_dim_card}},
dw_categories AS MATERIALIZED {{build_dim_category}},
dw_merchants AS MATERIALIZED {{build_dim_merchant}},
dw_transactions AS MATERIALIZED {{build_fact_transaction}}
SELECT * FROM {{run_reports}}
