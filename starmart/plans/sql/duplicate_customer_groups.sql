WITH RECURSIVE named AS (
    SELECT customer_id, region, join_date, lower($STRIPPED) AS name
    FROM (SELECT *, customer_name AS cell FROM customers) WHERE name <> ''
),
matches AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM named a JOIN named b USING (region, join_date)
    WHERE a.customer_id <> b.customer_id AND abs(length(a.name) - length(b.name)) <= 1
      AND list_bool_or([
        left(a.name, i) = left(b.name, i) AND (substr(a.name, i + 2) = substr(b.name, i + 2)
            OR substr(a.name, i + 2) = substr(b.name, i + 1)
            OR substr(a.name, i + 1) = substr(b.name, i + 2))
        FOR i IN range(length(a.name) + 1)
      ])
),
reached(customer_id, member) AS (
    SELECT one, other FROM matches
    UNION SELECT customer_id, other FROM reached JOIN matches ON member = one
)
SELECT customer_id, min(member) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY customer_id
