SELECT transaction_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount,
    year(sale_date)::INT AS sale_year, 'Q' || quarter(sale_date) AS sale_quarter,
    (DATE '2026-01-01' - join_date) / 365.25::DOUBLE AS customer_tenure_years, price_tier
FROM loaded_sales LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
