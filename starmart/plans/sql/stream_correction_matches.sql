SELECT change_id, row_no, c.transaction_id, is_void, s.sale_amount AS old_amount,
    if(is_void, 0, c.sale_amount) AS new_amount
FROM corrections c LEFT JOIN all_sales s ON c.transaction_id = s.transaction_id
    AND changed_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 14 DAY
