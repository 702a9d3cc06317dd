SELECT customer_id, customer_name, region, join_date,
    (DATE '2026-01-01' - join_date) / 365.25::DOUBLE AS customer_tenure_years
FROM customers
