"""Streaming jobs over raw sales: fact table ingestion, daily revenue and top customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, when, xxhash64, year
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import is_late
from starmart.functions.measures import from_hundredths, share_pct, sum_hundredths
from starmart.jobs.incremental import append_new_sales
from starmart.jobs.quarantine import read_previously_quarantined
from starmart.operators.cleaning import ROW_NO, typed, drop_null_rows
from starmart.operators.reports import top_n, totals_by_attribute
from starmart.runtime import pin_and_observe
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse, partition_expr
from starmart.stars import CUSTOMERS, ENRICHED_RETAIL_SCHEMA, ENRICHED_SALES_FACT, SALES
from starmart.streaming import feeds
from starmart.streaming.feeds import DEFAULT_STREAM_OPTIONS, StreamOptions

DAILY_REGION_REVENUE = Table(
    "daily_region_revenue",
    {
        "sale_date": "date",
        "region": "string",
        "sale_count": "bigint",
        "revenue": "double",
        "late_count": "bigint",
        "late_revenue": "double",
        "cents": "double",
        "late_cents": "double",
    },
)
TOP_CUSTOMERS = Table(
    "top_customers_by_year",
    {
        "sale_year": "int",
        "rank_no": "bigint",
        "customer_id": "bigint",
        "revenue": "double",
        "share_pct": "double",
    },
)
CUSTOMER_YEAR_TOTALS = Table(
    "customer_year_totals",
    {"sale_year": "int", "customer_id": "bigint", "cents": "double"},
    bucket_of="customer_id",
)
# Top customers per bucket and year, along with the bucket's total for that year.
TOP_CUSTOMERS_BY_BUCKET = Table(
    "customer_year_leaders",
    {
        "bucket": "string",
        "sale_year": "int",
        "rank_no": "bigint",
        "customer_id": "bigint",
        "revenue": "double",
        "bucket_cents": "double",
    },
)


def start_sales_load(
    spark: SparkSession,
    input_folder: str,
    warehouse_path: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    database: str = ENRICHED_RETAIL_SCHEMA.name,
) -> StreamingQuery:
    """Stream new sales into a retail database's fact table, using the table's existing schema.

    The first row of a transaction determines whether it is loaded or quarantined. Ids are
    deduplicated against the fact and quarantine tables, so duplicates are dropped no matter how
    late they arrive, without unbounded streaming state.
    """
    warehouse = Warehouse(spark, warehouse_path, database)
    warehouse.create(ENRICHED_SALES_FACT)

    def load_batch(batch_df: DataFrame, batch_id: str) -> None:
        append_new_sales(
            warehouse,
            batch_id,
            batch_df,
            read_previously_quarantined(warehouse, SALES.name, batch_id),
        )

    sales_df = feeds.read_feed(spark, input_folder, SALES.source, pace)
    return feeds.start(sales_df, load_batch, progress_folder, pace)


def start_typed_sales_load(
    warehouse: Warehouse,
    input_folder: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Like `start_sales_load`, for sales files that contain only the typed business columns."""

    def load_batch(batch_df: DataFrame, batch_id: str) -> None:
        # These files have no row order, so use a row hash to break ties between duplicate ids.
        hashed_df = batch_df.withColumn(ROW_NO, xxhash64(*batch_df.columns))
        append_new_sales(warehouse, batch_id, hashed_df, quarantine_as="typed_sales")

    sales_df = feeds.read_feed(warehouse.spark, input_folder, SALES.ddl, pace)
    return feeds.start(sales_df, load_batch, progress_folder, pace)


def start_daily_region_revenue(
    warehouse: Warehouse,
    input_folder: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Incrementally aggregate revenue by day and customer region, tracking late sales separately."""
    warehouse.create(DAILY_REGION_REVENUE)
    late_flag = col("is_late")
    amount = col("sale_amount")
    group_keys = ["sale_date", "region"]

    def update_revenue(batch_df: DataFrame, batch_id: str) -> None:
        increments_df = totals_by_attribute(
            drop_null_rows(batch_df, "sale_date"),
            drop_null_rows(warehouse.read(CUSTOMERS.name), "region"),
            "customer_id",
            group_keys,
            sale_count=count_if(~late_flag),
            cents=sum_hundredths(when(~late_flag, amount)),
            late_count=count_if(late_flag),
            late_cents=sum_hundredths(when(late_flag, amount)),
        )
        feeds.add_to_totals(
            warehouse,
            DAILY_REGION_REVENUE,
            group_keys,
            batch_id,
            increments_df,
            revenue=from_hundredths("cents"),
            late_revenue=from_hundredths("late_cents"),
        )

    sales_df = typed(
        feeds.read_feed(warehouse.spark, input_folder, SALES.source, pace), SALES
    ).select(
        "customer_id",
        "sale_date",
        amount,
        is_late("received_at", "sale_date", feeds.LATE_AFTER_DAYS).alias("is_late"),
    )
    return feeds.start(sales_df, update_revenue, progress_folder, pace)


def start_top_customers(
    warehouse: Warehouse,
    input_folder: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    n: int = 5,
) -> StreamingQuery:
    """Publish each year's top ``n`` customers and their revenue shares after every batch.

    A refund can move any customer back into the top ``n``, so totals are kept for all customers,
    bucketed by id. Each batch rewrites and re-ranks only the affected buckets, and the global
    ranking is computed from the top ``n`` of every bucket.
    """
    warehouse.create(
        feeds.with_state_buckets(warehouse.spark, CUSTOMER_YEAR_TOTALS, pace)
    )
    warehouse.create(TOP_CUSTOMERS_BY_BUCKET, n=n)
    warehouse.create(TOP_CUSTOMERS)
    totals_table = warehouse.declaration(CUSTOMER_YEAR_TOTALS.name)
    if warehouse.properties(TOP_CUSTOMERS_BY_BUCKET.name)["n"] != n:
        _refresh_top_customers(
            warehouse, totals_table, warehouse.parts(totals_table.name), n
        )

    def update_rankings(batch_df: DataFrame, batch_id: str) -> None:
        group_keys = ["sale_year", "customer_id"]
        increments_df, metrics = pin_and_observe(
            drop_null_rows(batch_df, *group_keys)
            .groupBy(*group_keys)
            .agg(sum_hundredths("sale_amount").alias("cents")),
            buckets=collect_set(partition_expr(totals_table)),
        )
        if not feeds.is_batch_applied(warehouse, totals_table, batch_id):
            combined_df = increments_df.unionByName(
                warehouse.read(totals_table.name, metrics["buckets"])
            )
            totals_df = combined_df.groupBy(*group_keys).agg(
                F.sum("cents").alias("cents")
            )
            warehouse.replace_parts(
                totals_table.name, metrics["buckets"], totals_df, last_batch=batch_id
            )
        _refresh_top_customers(warehouse, totals_table, metrics["buckets"], n)

    sales_df = typed(
        feeds.read_feed(warehouse.spark, input_folder, SALES.source, pace), SALES
    )
    sales_with_year_df = sales_df.select(
        year("sale_date").alias("sale_year"), "customer_id", "sale_amount"
    )
    return feeds.start(sales_with_year_df, update_rankings, progress_folder, pace)


def _refresh_top_customers(
    warehouse: Warehouse, totals_table: Table, buckets: list[str], n: int
) -> None:
    """Recompute the top ``n`` customers of the given buckets, then rebuild the global ranking."""
    group_keys = ["bucket", "sale_year"]
    customer_totals_df = warehouse.read(totals_table.name, buckets).withColumns(
        {"bucket": partition_expr(totals_table), "revenue": from_hundredths("cents")}
    )
    bucket_totals_df = customer_totals_df.groupBy(*group_keys).agg(
        F.sum("cents").alias("bucket_cents")
    )
    reranked_df = top_n(
        customer_totals_df.drop("cents"), "revenue", "customer_id", n, group_keys
    ).join(bucket_totals_df, group_keys)
    unchanged_df = warehouse.read(TOP_CUSTOMERS_BY_BUCKET.name).filter(
        ~col("bucket").isin(buckets)
    )
    warehouse.replace(
        TOP_CUSTOMERS_BY_BUCKET, unchanged_df.unionByName(reranked_df), n=n
    )

    deduped_bucket_cents = when(col("rank_no") == 1, col("bucket_cents"))
    yearly_revenue = from_hundredths(
        F.sum(deduped_bucket_cents).over(Window.partitionBy("sale_year"))
    )
    candidates_df = warehouse.read(TOP_CUSTOMERS_BY_BUCKET.name).select(
        "sale_year",
        "customer_id",
        "revenue",
        share_pct("revenue", yearly_revenue).alias("share_pct"),
    )
    warehouse.replace(
        TOP_CUSTOMERS, top_n(candidates_df, "revenue", "customer_id", n, ["sale_year"])
    )
