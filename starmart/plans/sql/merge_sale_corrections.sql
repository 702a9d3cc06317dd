WITH latest AS (
    SELECT * FROM corrections
    WHERE transaction_id IS NOT NULL AND (is_void
        OR (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products)))
    QUALIFY row_number()
        OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT transaction_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount,
    if(transaction_id IN (SELECT transaction_id FROM loaded_sales), 'corrected', 'inserted') outcome
FROM latest WHERE NOT is_void
UNION ALL
SELECT transaction_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount,
    'untouched'
FROM loaded_sales ANTI JOIN latest USING (transaction_id)
