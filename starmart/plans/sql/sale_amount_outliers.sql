SELECT transaction_id, product_id, sale_amount, median(sale_amount) OVER product AS median_amount,
    count(*) OVER product AS product_sales
FROM sales WHERE product_id IS NOT NULL AND sale_amount > 0
WINDOW product AS (PARTITION BY product_id)
QUALIFY sale_amount > round(10 * median_amount, 4)
