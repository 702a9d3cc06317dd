"""Retail reports and analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.analytics import customers, sales
from starmart.operators.profiling import shapes
from starmart.sources.landed import LandingZone
from starmart.stars import CUSTOMERS, PRODUCTS, RETAIL_SCHEMA, SALES


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue from the raw tables. Duplicate customers are double-counted."""
    landing = LandingZone(spark, data_dir)
    return sales.revenue_by_region(landing.typed(SALES), landing.raw(CUSTOMERS))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue from the raw tables, without normalization or deduplication."""
    landing = LandingZone(spark, data_dir)
    return sales.revenue_by_category(landing.typed(SALES), landing.raw(PRODUCTS))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer names by raw revenue, with their combined share."""
    landing = LandingZone(spark, data_dir)
    top_customers_df = sales.top_customer_names(
        landing.typed(SALES), landing.typed(CUSTOMERS)
    )
    return top_customers_df.select(
        "rank_no", "customer_name", "revenue", col("share_pct").alias("top_share_pct")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the top five customer names' raw revenue, the total and their share."""
    landing = LandingZone(spark, data_dir)
    return sales.revenue_concentration(landing.typed(SALES), landing.typed(CUSTOMERS))


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw retail table's shape, with the top five customer names' revenue share."""
    landing = LandingZone(spark, data_dir)
    raw_dfs = {
        t.source: landing.raw(t).select(*t.source_columns) for t in RETAIL_SCHEMA.tables
    }
    share_df = revenue_concentration(spark, data_dir).select("share_pct")
    return shapes(raw_dfs).withColumn("top_share_pct", share_df.scalar())


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sale amount per category as a bar chart series."""
    landing = LandingZone(spark, data_dir)
    return sales.mean_amount_by_category(
        landing.prepared(SALES), landing.prepared(PRODUCTS)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and warehouse totals by reporting regional revenue after each cleaning step."""
    landing = LandingZone(spark, data_dir)
    return sales.reconcile_revenue(*map(landing.typed, (SALES, CUSTOMERS, PRODUCTS)))


def sale_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: sales above ten times their product's median amount."""
    columns = ("transaction_id", "product_id", "sale_amount")
    return sales.find_amount_outliers(
        LandingZone(spark, data_dir).prepared_once(SALES, *columns)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales, distinct customers and revenue by region, category and period."""
    landing = LandingZone(spark, data_dir)
    return sales.build_sales_cube(*map(landing.prepared, (SALES, CUSTOMERS, PRODUCTS)))


def price_tier_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year, category and price tier, pivoted by quarter."""
    landing = LandingZone(spark, data_dir)
    return sales.tier_revenue_by_quarter(
        landing.prepared(SALES), landing.prepared(PRODUCTS)
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly category revenue with quarter-over-quarter and year-over-year growth."""
    landing = LandingZone(spark, data_dir)
    return sales.quarterly_growth(landing.prepared(SALES), landing.prepared(PRODUCTS))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per store, with rolling and year-to-date totals."""
    return sales.rolling_store_revenue(LandingZone(spark, data_dir).prepared(SALES))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign with baseline sales on the same days and report customers acquired."""
    return sales.compute_campaign_performance(
        LandingZone(spark, data_dir).prepared(SALES)
    )


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and flag those in the first 80% of cumulative revenue."""
    landing = LandingZone(spark, data_dir)
    return customers.compute_pareto_ranking(
        landing.prepared(SALES), landing.prepared(CUSTOMERS)
    )


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer concentration by region and year."""
    landing = LandingZone(spark, data_dir)
    return customers.concentration_by_region(
        landing.prepared(SALES), landing.prepared(CUSTOMERS)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers on recency, frequency and monetary value (RFM) and flag win-back candidates."""
    return customers.compute_rfm_scores(LandingZone(spark, data_dir).prepared(SALES))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend in later quarters for each quarterly cohort of new customers."""
    landing = LandingZone(spark, data_dir)
    return customers.retention_by_cohort(
        landing.prepared(SALES), landing.prepared(CUSTOMERS)
    )


def sales_by_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by the customer's region as of the sale date and by current region."""
    landing = LandingZone(spark, data_dir)
    return customers.revenue_by_historical_and_current_region(
        landing.prepared(SALES),
        landing.prepared(CUSTOMERS),
        landing.changes("customer_updates", CUSTOMERS),
    )
