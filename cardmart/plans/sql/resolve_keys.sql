SELECT source_file, line_no,
       (SELECT min(date_id) FROM dw_dates WHERE purchase_date = line.purchase_date) AS date_id,
       (SELECT min(card_id) FROM dw_cards
        WHERE holder = line.holder AND card_last4 = line.card_last4) AS card_id,
       (SELECT min(category_id) FROM dw_categories WHERE category = line.category) AS category_id,
       (SELECT min(merchant_id) FROM dw_merchants WHERE merchant = line.merchant) AS merchant_id,
       purchase_date IN (SELECT purchase_date FROM dw_dates)
           AND [holder, card_last4] IN (SELECT [holder, card_last4] FROM dw_cards)
           AND category IN (SELECT category FROM dw_categories)
           AND merchant IN (SELECT merchant FROM dw_merchants) AS resolved
FROM {{clean_transactions}} AS line
