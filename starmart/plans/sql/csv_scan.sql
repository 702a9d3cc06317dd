WITH judged AS (
    SELECT *, CASE WHEN len(fields) = len(header) THEN 'ok'
        WHEN len(fields) < len(header) THEN 'short' ELSE 'malformed' END AS status
    FROM till_lines WHERE is_data
),
cells AS (
    SELECT file_name, line_no, status, name,
        if(status = 'malformed', NULL, fields[list_position(header, name)]) AS cell,
        TRY_CAST(regexp_extract($STRIPPED, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS id
    FROM judged,
        (SELECT unnest(column_names) AS name FROM raw_tables WHERE table_name = 'raw_sales')
)
SELECT file_name, line_no::INT AS line_no, status,
    max(id) FILTER (name = 'transaction_id') AS transaction_id,
    max($DATE) FILTER (name = 'sale_date') AS sale_date,
    max(id) FILTER (name = 'customer_id') AS customer_id,
    max(id) FILTER (name = 'product_id') AS product_id,
    max(id) FILTER (name = 'store_id') AS store_id,
    max(id) FILTER (name = 'campaign_id') AS campaign_id,
    max($NUMBER) FILTER (name = 'sale_amount') AS sale_amount
FROM cells GROUP BY ALL
