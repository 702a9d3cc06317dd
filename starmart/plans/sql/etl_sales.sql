SELECT transaction_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount,
    customer_name, region, join_date, product_name, category, unit_price
FROM loaded_sales LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
