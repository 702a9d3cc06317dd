WITH buyers AS (
    SELECT customer_id, round(sum(amount), 2) AS spent
    FROM sales JOIN customers USING (customer_id) GROUP BY customer_id HAVING spent > 0
)
SELECT customer_id, spent::DOUBLE AS revenue, row_number() OVER ranking AS rank_no,
    (sum(spent) OVER ranking)::DOUBLE AS cumulative_revenue,
    100 * cumulative_revenue / sum(spent) OVER () AS cumulative_share_pct,
    sum(spent) OVER ranking - spent < 0.8 * sum(spent) OVER () AS in_top_80
FROM buyers
WINDOW ranking AS (ORDER BY spent DESC, customer_id)
