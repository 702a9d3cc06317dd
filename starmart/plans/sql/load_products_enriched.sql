SELECT product_id, product_name, category, unit_price, price_tier FROM products
