"""Customer analytics: revenue concentration, RFM scores, cohort retention and region history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    col,
    date_add,
    expr,
    last,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
    year,
)

from starmart.analytics.sales import aggregate_revenue_cents, revenue
from starmart.functions.dates import quarter_start, quarters_between
from starmart.functions.measures import percent, sum_hundredths, round_hundredths
from starmart.operators.cleaning import latest_changes, drop_null_rows
from starmart.operators.ordered import group_sum, row_number, running_sum, sliced_window
from starmart.operators.quantiles import sorted_values, value_at
from starmart.operators.reports import ranking_order, totals_by_attribute
from starmart.runtime import pin_and_observe, union_all

_SCORE_LEVELS = 5


def _filter_positive_revenue(totals: DataFrame) -> DataFrame:
    return totals.withColumn("cents", round_hundredths("cents")).filter(
        col("cents") > 0
    )


def compute_pareto_ranking(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all customers with positive revenue and compute their cumulative revenue share.

    ``in_top_80`` flags the smallest set of customers that accounts for 80% of the total.
    """
    ranked = sliced_window(
        _filter_positive_revenue(
            aggregate_revenue_cents(sales, customers, "customer_id", "customer_id")
        ),
        [],
        ranking_order("cents", "customer_id"),
        rank_no=row_number(),
        so_far=running_sum("cents"),
        overall=group_sum("cents"),
    )
    cents = col("cents")
    cumulative_cents = col("so_far")
    total_cents = col("overall")
    return ranked.select(
        "customer_id",
        (cents / 100).alias("revenue"),
        "rank_no",
        (cumulative_cents / 100).alias("cumulative_revenue"),
        percent(cumulative_cents, total_cents).alias("cumulative_share_pct"),
        ((cumulative_cents - cents) * 5 < total_cents * 4).alias("in_top_80"),
    )


def concentration_by_region(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the top customer, top-five revenue share and Gini coefficient per region and year."""
    sales_with_year = drop_null_rows(sales, "sale_date").withColumn(
        "sale_year", year("sale_date")
    )
    group_cols = ["region", "sale_year"]
    totals = aggregate_revenue_cents(
        sales_with_year,
        drop_null_rows(customers, "region"),
        "customer_id",
        *group_cols,
        "customer_id"
    )
    ranked = sliced_window(
        _filter_positive_revenue(totals),
        group_cols,
        ranking_order("cents", "customer_id"),
        rank_no=row_number(),
    )
    rank = col("rank_no")
    cents = col("cents")
    count = F.count("*")
    return ranked.groupBy(*group_cols).agg(
        count.alias("customer_count"),
        revenue(),
        F.max(when(rank == 1, col("customer_id"))).alias("top_customer_id"),
        percent(F.sum(when(rank <= 5, cents)), F.sum(cents)).alias("top5_share_pct"),
        ((count + 1 - 2 * F.sum(rank * cents) / F.sum(cents)) / count).alias("gini"),
    )


def aggregate_customer_days(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer and date, so rows per customer are bounded by the date range."""
    return (
        drop_null_rows(sales, "customer_id", "sale_date")
        .groupBy("customer_id", "sale_date")
        .agg(
            F.count("*").alias("sale_count"),
            sum_hundredths("sale_amount").alias("cents"),
        )
    )


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``active_days`` and ``revenue`` for each customer with sales.

    Recency is relative to the latest sale date across all customers.
    """
    customer_totals, observed_metrics = pin_and_observe(
        aggregate_customer_days(sales)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("active_days"),
            revenue(),
        ),
        latest=F.max(unix_date("last_sale")),
    )
    recency = lit(observed_metrics["latest"]) - unix_date("last_sale")
    return customer_totals.select(
        "customer_id", recency.alias("recency_days"), "active_days", "revenue"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and revenue, by the share ranking lower.

    Scores come from four quintile cutoffs per measure, which avoids ranking the customer rows.
    ``at_risk`` flags high-revenue customers with no recent purchases.
    """
    rfm_metrics = compute_rfm_metrics(sales)
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("active_days"),
        "revenue_score": col("revenue"),
    }
    unpivoted = rfm_metrics.select(
        posexplode(array(*score_inputs.values())).alias("measure", "merit")
    )
    cutoff_exprs = [
        value_at(ceil(col("value_count") * level / _SCORE_LEVELS) - 1)
        for level in range(1, _SCORE_LEVELS)
    ]
    per_measure = sorted_values(unpivoted, ["measure"], "merit").groupBy("measure")
    cutoffs = dict(per_measure.agg(array(*cutoff_exprs)).collect())

    def compute_score(measure_index: int, value: Column) -> Column:
        exceeded_flags = (
            (value > cutoff).cast("int") for cutoff in cutoffs.get(measure_index, ())
        )
        return sum(exceeded_flags, lit(1))

    return rfm_metrics.withColumns(
        {
            name: compute_score(i, value)
            for i, (name, value) in enumerate(score_inputs.items())
        }
    ).withColumn("at_risk", (col("revenue_score") >= 4) & (col("recency_score") <= 2))


def retention_by_cohort(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute quarterly retention and revenue for customer cohorts defined by signup quarter."""
    cohorts = drop_null_rows(customers, "join_date").select(
        "customer_id", quarter_start("join_date").alias("cohort_start")
    )
    cohort_sizes = cohorts.groupBy("cohort_start").agg(
        F.count("*").alias("cohort_size")
    )
    activity = totals_by_attribute(
        sales.withColumn("quarter", quarter_start("sale_date")),
        cohorts,
        "customer_id",
        ["cohort_start", "quarter"],
        active_customers=lit(1),
        cents=sum_hundredths("sale_amount"),
    )
    return (
        activity.filter(col("quarter") >= col("cohort_start"))
        .join(cohort_sizes, "cohort_start")
        .select(
            "cohort_start",
            quarters_between("quarter", "cohort_start").alias("quarters_since"),
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            (round_hundredths("cents") / 100).alias("revenue"),
        )
    )


def revenue_by_historical_and_current_region(
    sales: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by customer region, both current and as of the start of the sale date.

    The as-of join is a union of both timelines. Sales and updates are first reduced to one row per
    customer and day, so even a skewed customer's window partition is bounded by the date range.
    """
    just_before_change = col("changed_at") - expr("interval 1 microsecond")
    effective_date = date_add(just_before_change.cast("date"), 1)
    region_changes = latest_changes(
        updates.withColumn("sale_date", effective_date), "customer_id", "sale_date"
    )
    # The struct distinguishes an update to a null region from a row with no update.
    state = struct("region").alias("state")
    timeline = union_all(
        [
            customers.select("customer_id", state),
            region_changes.select("customer_id", "sale_date", state),
            aggregate_customer_days(sales),
        ]
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("sale_date"), asc_nulls_first("sale_count")
    )

    def get_latest_region(frame_end: int) -> Column:
        frame = customer_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return last("state", ignorenulls=True).over(frame)["region"]

    return (
        timeline.withColumns(
            {
                "region_then": get_latest_region(Window.currentRow),
                "region_now": get_latest_region(Window.unboundedFollowing),
            }
        )
        .filter(col("sale_count").isNotNull())
        .groupBy(year("sale_date").alias("sale_year"), "region_then", "region_now")
        .agg(F.sum("sale_count").alias("sale_count"), revenue())
    )
