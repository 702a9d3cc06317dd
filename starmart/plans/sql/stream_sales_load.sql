SELECT transaction_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount,
    year(sale_date)::INT AS sale_year, 'Q' || quarter(sale_date) AS sale_quarter
FROM loaded_sales
