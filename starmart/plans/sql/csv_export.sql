SELECT customer_name, round(sum(amount), 2)::DOUBLE AS revenue
FROM all_sales JOIN customers USING (customer_id)
WHERE customer_name IS NOT NULL GROUP BY customer_name
