SELECT * FROM dw_transactions WHERE amount_brl > 0
