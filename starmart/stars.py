"""Built-in star schemas: retail sales, enriched retail sales, and food production."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from starmart.functions.business import defect_rate_pct, price_tier
from starmart.functions.dates import quarter_label, tenure_years
from starmart.schema import StarSchema, Table

CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "region": "string",
        "join_date": "date",
    },
    key="customer_id",
    source="raw_customers",
    labels=("region",),
    header_aliases={"customer_name": "name"},
)
PRODUCTS = Table(
    "dim_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": "double",
    },
    key="product_id",
    source="raw_products",
    labels=("category",),
)
SALES = Table(
    "fact_sales",
    {
        "transaction_id": "bigint",
        "sale_date": "date",
        "customer_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "campaign_id": "bigint",
        "sale_amount": "double",
    },
    key="transaction_id",
    foreign_keys={"customer_id": "dim_customers", "product_id": "dim_products"},
    source="raw_sales",
    month_of="sale_date",
)

ENRICHED_CUSTOMERS = CUSTOMERS.enriched_with(customer_tenure_years="double")
ENRICHED_PRODUCTS_DIM = PRODUCTS.enriched_with(price_tier="string")
ENRICHED_SALES_FACT = SALES.enriched_with(sale_year="int", sale_quarter="string")

LINES_DIM = Table(
    "dim_lines",
    {
        "line_id": "bigint",
        "line_name": "string",
        "plant": "string",
        "capacity_units_per_hour": "int",
    },
    key="line_id",
    source="raw_lines",
    labels=("line_name", "plant"),
)
FOOD_PRODUCTS_DIM = Table(
    "dim_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "batch_size_kg": "double",
        "shelf_life_days": "int",
    },
    key="product_id",
    source="raw_food_products",
    labels=("product_name", "category"),
)
PRODUCTION_RUNS_FACT = Table(
    "fact_production_runs",
    {
        "run_id": "bigint",
        "run_date": "date",
        "line_id": "bigint",
        "product_id": "bigint",
        "shift_name": "string",
        "units_produced": "int",
        "defect_units": "int",
        "downtime_minutes": "double",
        "defect_rate_pct": "double",
    },
    key="run_id",
    foreign_keys={"line_id": "dim_lines", "product_id": "dim_products"},
    source="raw_runs",
    labels=("shift_name",),
    defaults={"downtime_minutes": 0.0},
    computed=("defect_rate_pct",),
    month_of="run_date",
)

RETAIL_SCHEMA = StarSchema("retail", (CUSTOMERS, PRODUCTS, SALES))
ENRICHED_RETAIL_SCHEMA = StarSchema(
    "retail_enriched", (ENRICHED_CUSTOMERS, ENRICHED_PRODUCTS_DIM, ENRICHED_SALES_FACT)
)
PRODUCTION_SCHEMA = StarSchema(
    "production", (LINES_DIM, FOOD_PRODUCTS_DIM, PRODUCTION_RUNS_FACT)
)

STAR_SCHEMAS = {
    star.name: star
    for star in (RETAIL_SCHEMA, ENRICHED_RETAIL_SCHEMA, PRODUCTION_SCHEMA)
}


def add_derived_columns(
    df: DataFrame, columns: Iterable[str], as_of: datetime.date | None = None
) -> DataFrame:
    """Add the given derived columns to a typed DataFrame. Tenure is measured up to ``as_of``."""
    expr_builders = {
        "customer_tenure_years": lambda: tenure_years("join_date", as_of),
        "price_tier": lambda: price_tier("unit_price"),
        "sale_year": lambda: year("sale_date"),
        "sale_quarter": lambda: quarter_label("sale_date"),
        "defect_rate_pct": defect_rate_pct,
    }
    return df.withColumns({name: expr_builders[name]() for name in columns})
