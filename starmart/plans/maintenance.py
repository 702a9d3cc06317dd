"""Warehouse maintenance: recovery, incremental loads, upserts, history and summary tables."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    to_date,
    year,
)

from starmart.functions.dates import month_label, quarter_start
from starmart.functions.measures import total
from starmart.jobs import dimensions, load, readmission, summaries
from starmart.jobs.corrections import merge_corrections
from starmart.jobs.incremental import LOAD_LOG, load_delivery
from starmart.jobs.migrate import migrate_to_enriched
from starmart.jobs.staged_load import StagedLoad, begin_load
from starmart.operators.cleaning import first_per_key, latest_changes, drop_null_rows
from starmart.operators.keys import parent_keys, drop_orphans
from starmart.operators.profiling import shapes
from starmart.plans import staging
from starmart.plans.replay import replay
from starmart.runtime import pin, scratch_folder, spool, union_all
from starmart.sources.landed import LandingZone
from starmart.sources.warehouse import Warehouse
from starmart.stars import (
    CUSTOMERS,
    FOOD_PRODUCTS_DIM,
    LINES_DIM,
    PRODUCTION_SCHEMA,
    PRODUCTS,
    RETAIL_SCHEMA,
    PRODUCTION_RUNS_FACT,
    SALES,
)
from starmart.streaming.sales import start_typed_sales_load


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume the production load; return the rows and units stored per stage.

    The first attempt simulates a worst-case failure: the fourth stage is written but not recorded.
    The second attempt recovers using only the state in the warehouse.
    """
    warehouse = staging.new_warehouse(spark, PRODUCTION_SCHEMA)
    begin_load(
        warehouse,
        PRODUCTION_SCHEMA,
        staging.clean_tables(LandingZone(spark, data_dir), PRODUCTION_SCHEMA),
    )
    interrupted_load = StagedLoad(warehouse, PRODUCTION_SCHEMA)
    interrupted_load.run(max_stages=3)
    if interrupted_load.pending:
        interrupted_load.write(interrupted_load.pending[0])
    resumed_load = StagedLoad(warehouse, PRODUCTION_SCHEMA)
    resumed_load.run()

    dim_counts = shapes(
        {t.name: warehouse.read(t.name) for t in (LINES_DIM, FOOD_PRODUCTS_DIM)}
    ).select(
        col("table_name").alias("stage_name"), col("row_count").alias("stored_rows")
    )
    monthly_totals = (
        warehouse.read(PRODUCTION_RUNS_FACT.name)
        .groupBy(month_label("run_date").alias("stage_name"))
        .agg(
            count("*").alias("stored_rows"),
            F.sum("units_produced").alias("units_produced"),
        )
    )
    return (
        resumed_load.finished_stages()
        .join(union_all([dim_counts, monthly_totals]), "stage_name")
        .select("stage_no", "stage_name", "attempt", "stored_rows", "units_produced")
    )


def incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales incrementally by arrival quarter and return the load log."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.loaded_warehouse(landing, RETAIL_SCHEMA, CUSTOMERS, PRODUCTS)
    warehouse.create(SALES)
    warehouse.create(LOAD_LOG)

    raw_sales = _partition_by_quarter(landing.raw(SALES), "received_at")
    for quarter in _list_quarters(raw_sales):
        load_delivery(warehouse, quarter, _filter_quarter(raw_sales, quarter))
    return warehouse.read(LOAD_LOG.name)


def _partition_by_quarter(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Write the rows partitioned by ``quarter`` and read them back to enable partition pruning."""
    spark = rows.sparkSession
    folder = scratch_folder(rows.sparkSession, "deliveries")
    rows = rows.withColumn("quarter", quarter_start(to_date(timestamp_col)))
    rows.hint("rebalance", "quarter").write.partitionBy("quarter").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _list_quarters(rows: DataFrame) -> list[datetime.date]:
    return sorted(quarter for (quarter,) in rows.select("quarter").distinct().collect())


def _filter_quarter(rows: DataFrame, quarter: datetime.date) -> DataFrame:
    return rows.filter(col("quarter") == quarter).drop("quarter")


def readmit_quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales and new customers quarter by quarter; return the sales that were quarantined."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.loaded_warehouse(landing, RETAIL_SCHEMA, CUSTOMERS, PRODUCTS)
    readmission.init_quarantine(warehouse)
    sales = _partition_by_quarter(
        first_per_key(landing.typed(SALES), [SALES.key]), "received_at"
    )
    updates = _partition_by_quarter(
        landing.changes("customer_updates", CUSTOMERS), "changed_at"
    )
    for quarter in _list_quarters(union_all([sales, updates])):
        customers = latest_changes(_filter_quarter(updates, quarter), CUSTOMERS.key)
        readmission.run_cycle(
            warehouse, quarter, customers, _filter_quarter(sales, quarter)
        )
    return readmission.read_quarantine_history(warehouse).drop(
        "sale_date", "store_id", "campaign_id"
    )


def load_across_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, migrate, load again and stream into one warehouse; return row counts after each stage.

    The first load has the sales received before 2025 with their customers and products. The second
    has the remaining customers and products and six months of sales. The rest is streamed.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    dim_tables = {
        table.name: spool(landing.prepared(table)) for table in (CUSTOMERS, PRODUCTS)
    }
    deduped_sales = first_per_key(landing.typed(SALES), [SALES.key])
    sales = spool(
        drop_orphans(deduped_sales, parent_keys(RETAIL_SCHEMA, SALES, dim_tables))
    )
    is_initial = year("received_at") < 2025
    is_streamed = to_date("received_at") >= "2025-07-01"
    first_batch = {SALES.name: sales.filter(is_initial)}
    second_batch = {SALES.name: sales.filter(~is_initial & ~is_streamed)}
    for key, name in SALES.foreign_keys.items():
        referenced_keys = first_batch[SALES.name].select(key).distinct()
        first_batch[name], second_batch[name] = (
            dim_tables[name].join(referenced_keys, key, how) for how in ("semi", "anti")
        )
    feed = LandingZone(spark, scratch_folder(spark, "feed"))
    sales.filter(is_streamed).select(*SALES.columns).write.parquet(
        f"{feed.folder}/sales.parquet"
    )
    run_stream = partial(
        replay, feed, {"sales": SALES.key}, partial(start_typed_sales_load, warehouse)
    )
    stages = [
        (
            partial(load.append_checked, warehouse, RETAIL_SCHEMA, first_batch),
            first_batch,
        ),
        (partial(migrate_to_enriched, warehouse, staging.AS_OF), {}),
        (
            partial(
                load.append_checked,
                warehouse,
                RETAIL_SCHEMA,
                second_batch,
                staging.AS_OF,
            ),
            second_batch,
        ),
        (run_stream, {SALES.name: feed.read("sales")}),
    ]
    source_counts = dict.fromkeys(RETAIL_SCHEMA.table_names, 0)
    stage_counts = []
    for stage_no, (run_stage, batch) in enumerate(stages, start=1):
        run_stage()
        for name, rows in batch.items():
            source_counts[name] += rows.count()
        load.record_row_counts(
            warehouse, [load.LoadCounts(*entry) for entry in source_counts.items()]
        )
        stage_counts.append(
            pin(
                _count_rows_by_band(warehouse).select(
                    lit(stage_no).alias("stage_no"), "*"
                )
            )
        )
    return union_all(stage_counts)


def _count_rows_by_band(warehouse: Warehouse) -> DataFrame:
    """Count the rows of each retail table, banded by its derived columns if it is enriched."""
    bands = {
        CUSTOMERS.name: floor("customer_tenure_years"),
        PRODUCTS.name: col("price_tier"),
        SALES.name: concat("sale_year", lit("-"), "sale_quarter"),
    }
    counts = []
    for name, band in bands.items():
        table = warehouse.declaration(name)
        band = (band if table.enriched else lit(None)).cast("string").alias("band")
        grouped = warehouse.read(name).groupBy(lit(name).alias("table_name"), band)
        column_count = lit(len(table.columns)).alias("column_count")
        counts.append(grouped.agg(count("*").alias("row_count"), column_count))
    return union_all(counts)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer updates into the dimension table; return it with each row's outcome."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.loaded_warehouse(landing, RETAIL_SCHEMA, CUSTOMERS)
    return dimensions.merge_customer_updates(
        warehouse, landing.read("customer_updates")
    )


def merge_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sale corrections into the fact table; return it with each row's outcome."""
    landing = LandingZone(spark, data_dir)
    return merge_corrections(
        staging.loaded_warehouse(landing, RETAIL_SCHEMA),
        landing.read("sale_corrections"),
    )


def migrate_to_enriched_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a loaded retail warehouse in place, and summarise its sales by the new columns."""
    warehouse = staging.loaded_warehouse(LandingZone(spark, data_dir), RETAIL_SCHEMA)
    migrate_to_enriched(warehouse, staging.AS_OF)
    return (
        load.read_denormalized(warehouse, SALES.name)
        .groupBy("sale_year", "sale_quarter", "price_tier")
        .agg(
            count("*").alias("sale_count"),
            total("sale_amount").alias("revenue"),
            count_if(col("customer_tenure_years") >= 1).alias("tenured_sales"),
        )
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each customer with its validity period (SCD Type 2)."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    updates = landing.changes("customer_updates", CUSTOMERS)
    dimensions.store_customer_history(warehouse, landing.prepared(CUSTOMERS), updates)
    return warehouse.read(dimensions.CUSTOMER_HISTORY.name)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customer surrogate keys over two loads, map sales to them and total sales per key."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    dimensions.assign_customer_keys(warehouse, landing.raw(CUSTOMERS), load_no=1)
    dimensions.assign_customer_keys(
        warehouse, landing.read("customer_updates"), load_no=2
    )
    dimensions.store_keyed_sales(warehouse, landing.prepared(SALES))
    sales_by_key = (
        warehouse.read(dimensions.KEYED_SALES.name)
        .groupBy("customer_key")
        .agg(count("*").alias("sale_count"), total("sale_amount").alias("revenue"))
    )
    key_map = warehouse.read(dimensions.CUSTOMER_KEYS.name)
    return key_map.join(sales_by_key, "customer_key", "left").fillna(
        0, ["sale_count", "revenue"]
    )


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a gap-free date dimension for both schemas; return it with sale and run counts."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    dates = [
        landing.prepared(SALES).select("sale_date"),
        landing.prepared(PRODUCTION_RUNS_FACT).select("run_date"),
    ]
    daily_counts = pin(
        drop_null_rows(
            union_all(dates)
            .groupBy(coalesce("sale_date", "run_date").alias("calendar_date"))
            .agg(
                count("sale_date").alias("sale_count"),
                count("run_date").alias("run_count"),
            ),
            "calendar_date",
        )
    )
    dimensions.store_date_dimension(warehouse, daily_counts, "calendar_date")
    date_dim = warehouse.read(dimensions.DATES.name)
    return date_dim.join(daily_counts, "calendar_date", "left").fillna(
        0, ["sale_count", "run_count"]
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly revenue per store after corrections; return the restated figures."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    warehouse.replace(SALES, landing.prepared(SALES))
    summaries.store_monthly_revenue(warehouse)
    return summaries.refresh_monthly_revenue(
        warehouse, landing.read("sale_corrections")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month, year and all time from monthly sketches."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    summaries.store_buyer_sketches(
        warehouse, landing.typed(SALES), landing.prepared(PRODUCTS)
    )
    return summaries.estimate_buyers(warehouse)


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic 10% sample of sales, and estimate category revenue from it."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    sales = landing.typed(SALES)
    summaries.store_sample(warehouse, sales)
    return summaries.estimate_revenue(warehouse, sales, landing.prepared(PRODUCTS))
