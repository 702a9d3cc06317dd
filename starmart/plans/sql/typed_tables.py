"""Shared DuckDB expressions and CTEs that parse landing zone tables into typed columns."""

from starmart.functions.cells import MISSING_MARKERS


def _strip_sql(expr: str) -> str:
    whitespace = r"[\p{Z}\x09-\x0D\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def _text_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS} THEN {expr} END"


def _number_sql(expr: str) -> str:
    value = f"TRY_CAST({_strip_sql(expr)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    is_number = (
        f"regexp_full_match({_strip_sql(expr)}, '{pattern}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_number} THEN {value} END"


def _integer_sql(expr: str) -> str:
    return f"TRY_CAST(round_even({_number_sql(expr)}, 0) AS INTEGER)"


def _date_sql(expr: str) -> str:
    stripped = _strip_sql(expr)
    is_date = rf"regexp_full_match({stripped}, '\d\d\d\d-\d\d?-\d\d?') AND {stripped} NOT LIKE '0000%'"
    return f"CASE WHEN {is_date} THEN TRY_CAST({stripped} AS DATE) END"


def _label_sql(expr: str) -> str:
    tokens = rf"regexp_extract_all({_strip_sql(_text_sql(expr))}, '\pL+|\PL+')"
    title_cased = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return _text_sql(f"array_to_string({title_cased}, '')")


_CUSTOMER_COLUMNS = f"""{_text_sql("customer_name")} AS customer_name, {_label_sql("region")} AS region,
    {_date_sql("join_date")} AS join_date"""
_SALE_COLUMNS = f"{_date_sql('sale_date')} AS sale_date, {_number_sql('sale_amount')} AS sale_amount"
_AMOUNT_COLUMN = (
    f"coalesce({_number_sql('raw.sale_amount')}, 0)::DECIMAL(28, 8) AS amount"
)


def _first_per_key_sql(table: str, key: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY row_no)"
    return f"SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY {row_number} = 1"


# The "all_" CTEs hold every raw row with typed columns; their unprefixed counterparts keep the
# first row per key. `amount` and `lost` are the sale amount and the downtime as exact decimals,
# with nulls coalesced to 0.
COMMON_CTES = f"""
all_customers AS (SELECT * REPLACE ({_CUSTOMER_COLUMNS}) FROM raw_customers),
all_products AS (
    SELECT * REPLACE ({_text_sql("product_name")} AS product_name, {_label_sql("category")} AS category,
        {_number_sql("unit_price")} AS unit_price), {_text_sql("raw.category")} AS spelled_category
    FROM raw_products raw
),
all_sales AS (SELECT * REPLACE ({_SALE_COLUMNS}), {_AMOUNT_COLUMN} FROM raw_sales raw),
all_lines AS (
    SELECT * REPLACE ({_label_sql("line_name")} AS line_name, {_label_sql("plant")} AS plant) FROM raw_lines
),
all_foods AS (
    SELECT * REPLACE ({_label_sql("product_name")} AS product_name, {_label_sql("category")} AS category,
        {_number_sql("batch_size_kg")} AS batch_size_kg)
    FROM raw_food_products
),
all_runs AS (
    SELECT *, coalesce(downtime_minutes, 0)::DECIMAL(28, 8) AS lost,
        100 * defect_units::DOUBLE / nullif(units_produced, 0) AS rate
    FROM (
        SELECT * REPLACE ({_date_sql("run_date")} AS run_date, {_label_sql("shift_name")} AS shift_name,
            {_integer_sql("units_produced")} AS units_produced, {_integer_sql("defect_units")} AS defect_units,
            {_number_sql("downtime_minutes")} AS downtime_minutes)
        FROM raw_runs
    )
),
updates AS (SELECT DISTINCT * REPLACE ({_CUSTOMER_COLUMNS}) FROM customer_updates),
corrections AS (SELECT DISTINCT * REPLACE ({_SALE_COLUMNS}), {_AMOUNT_COLUMN} FROM sale_corrections raw),
customers AS ({_first_per_key_sql("all_customers", "customer_id")}),
products AS (
    SELECT *, CASE WHEN unit_price IS NULL THEN 'Unknown' WHEN unit_price < 335 THEN 'Low'
        WHEN unit_price < 667 THEN 'Medium' ELSE 'High' END AS price_tier
    FROM ({_first_per_key_sql("all_products", "product_id")})
),
sales AS ({_first_per_key_sql("all_sales", "transaction_id")}),
lines AS ({_first_per_key_sql("all_lines", "line_id")}),
foods AS ({_first_per_key_sql("all_foods", "product_id")}),
runs AS ({_first_per_key_sql("all_runs", "run_id")}),
loaded_sales AS (
    SELECT * FROM sales
    WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
),
loaded_runs AS (
    SELECT * FROM runs
    WHERE (line_id IS NULL OR line_id IN (SELECT line_id FROM lines))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM foods))
),
raw_tables AS (
    SELECT * FROM (VALUES
        ('raw_customers', ['customer_id', 'customer_name', 'region', 'join_date']),
        ('raw_products', ['product_id', 'product_name', 'category', 'unit_price']),
        ('raw_sales', ['transaction_id', 'sale_date', 'customer_id', 'product_id', 'store_id',
            'campaign_id', 'sale_amount']),
        ('raw_lines', ['line_id', 'line_name', 'plant', 'capacity_units_per_hour']),
        ('raw_food_products', ['product_id', 'product_name', 'category', 'batch_size_kg',
            'shelf_life_days']),
        ('raw_runs', ['run_id', 'run_date', 'line_id', 'product_id', 'shift_name',
            'units_produced', 'defect_units', 'downtime_minutes'])
    ) listed(table_name, column_names)
),
raw_rows AS (
    SELECT 'raw_customers' AS table_name, row_no, customer_id AS id,
        [customer_id::TEXT, customer_name, region, join_date] AS cells
    FROM raw_customers
    UNION ALL SELECT 'raw_products', row_no, product_id,
        [product_id::TEXT, product_name, category, unit_price]
    FROM raw_products
    UNION ALL SELECT 'raw_sales', row_no, transaction_id, [transaction_id::TEXT, sale_date,
        customer_id::TEXT, product_id::TEXT, store_id::TEXT, campaign_id::TEXT, sale_amount]
    FROM raw_sales
    UNION ALL SELECT 'raw_lines', row_no, line_id,
        [line_id::TEXT, line_name, plant, capacity_units_per_hour::TEXT]
    FROM raw_lines
    UNION ALL SELECT 'raw_food_products', row_no, product_id,
        [product_id::TEXT, product_name, category, batch_size_kg, shelf_life_days::TEXT]
    FROM raw_food_products
    UNION ALL SELECT 'raw_runs', row_no, run_id, [run_id::TEXT, run_date, line_id::TEXT,
        product_id::TEXT, shift_name, units_produced, defect_units, downtime_minutes]
    FROM raw_runs
),
raw_cells AS (
    SELECT table_name, row_no, generate_subscripts(cells, 1) AS column_no,
        unnest(column_names) AS column_name, unnest(cells) AS cell
    FROM raw_rows JOIN raw_tables USING (table_name)
),
till_lines AS (
    SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file > 1 AS is_data
    FROM (
        SELECT file_name, line_no,
            CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
                FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
            ] END AS fields
        FROM (
            SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
            FROM (
                SELECT file_name,
                    regexp_split_to_array(regexp_replace(csv_text, '^\\x{{FEFF}}', ''), '\\r?\\n')
                FROM sales_files
            ) split(file_name, texts)
        )
        WHERE line <> ''
    )
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
)
"""

CELL_PARSERS = {
    "TEXT": _text_sql("cell"),
    "NUMBER": _number_sql("cell"),
    "COUNT": _integer_sql("cell"),
    "DATE": _date_sql("cell"),
    "LABEL": _label_sql("cell"),
    "STRIPPED": _strip_sql("cell"),
}
