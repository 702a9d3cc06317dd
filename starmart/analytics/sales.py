"""Revenue by region, category, customer, store, campaign and period.

Revenue is the sum of non-null ``sale_amount`` values, including refunds, rounded to cents. It is 0
if there are no such values. Columns named ``cents`` hold partial revenue sums.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    quarter,
    struct,
    when,
    year,
    zeroifnull,
)

from starmart.functions.business import price_tier
from starmart.functions.cells import to_text
from starmart.functions.dates import quarter_label, quarter_start
from starmart.functions.measures import (
    format_money,
    from_hundredths,
    to_hundredths,
    ratio,
    share_pct,
    sum_hundredths,
    round_hundredths,
)
from starmart.operators.calendars import fill_gaps
from starmart.operators.cleaning import first_per_key, normalize_text, drop_null_rows
from starmart.operators.joins import lookup_join
from starmart.operators.keys import IS_ORPHAN, flag_orphans
from starmart.operators.ordered import running_sum, sliced_window
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.reports import with_rank, top_n, totals_by_attribute
from starmart.runtime import pin, pin_and_observe, union_all

_PERIOD_LEVELS = {"all": [], "year": ["sale_year"], "quarter": ["quarter"]}


def revenue() -> Column:
    """Return an expression that aggregates partial ``cents`` sums into ``revenue``."""
    return from_hundredths(F.sum("cents")).alias("revenue")


def aggregate_revenue_cents(
    sales: DataFrame, dimension: DataFrame, join_key: str, *group_cols: str
) -> DataFrame:
    """Sum revenue in cents for sales matching a dimension row, grouped by columns of either table."""
    return totals_by_attribute(
        sales, dimension, join_key, group_cols, cents=sum_hundredths("sale_amount")
    )


def revenue_by_label(
    sales: DataFrame, dimension: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    """Sum revenue by dimension label, excluding unmatched sales and null labels."""
    totals = aggregate_revenue_cents(
        sales, drop_null_rows(dimension, label_col), join_key, label_col
    )
    return totals.select(label_col, from_hundredths("cents").alias("revenue"))


def revenue_by_region(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank regions by revenue, ignoring case and surrounding whitespace in region names."""
    totals = revenue_by_label(
        sales, normalize_text(customers, ["region"]), "customer_id", "region"
    )
    return with_rank(
        totals.withColumn("revenue_text", format_money("revenue")), "revenue", "region"
    )


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by revenue, preserving their spelling in ``products``."""
    product_dim = products.withColumn("category", to_text("category"))
    return with_rank(
        revenue_by_label(sales, product_dim, "product_id", "category"),
        "revenue",
        "category",
    )


def top_customer_names(sales: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` customer names by revenue, to show customer concentration.

    Customers with the same name are aggregated together. Every row repeats ``top_revenue``,
    ``total_revenue`` and ``share_pct``; the total is the sum of the rounded revenues of all names.
    """
    named_customers = drop_null_rows(customers, "customer_name")
    per_name, observed_metrics = pin_and_observe(
        aggregate_revenue_cents(sales, named_customers, "customer_id", "customer_name"),
        total=from_hundredths(F.sum(round_hundredths("cents"))),
    )
    totals = per_name.select("customer_name", from_hundredths("cents").alias("revenue"))
    top_cents = F.sum(to_hundredths("revenue")).over(Window.partitionBy())
    return (
        top_n(totals, "revenue", "customer_name", n)
        .withColumn("top_revenue", from_hundredths(top_cents))
        .withColumn("total_revenue", lit(observed_metrics["total"]).cast("double"))
        .withColumn("share_pct", share_pct("top_revenue", "total_revenue"))
    )


def revenue_concentration(
    sales: DataFrame, customers: DataFrame, n: int = 5
) -> DataFrame:
    """Return one row with the top ``n`` names' revenue share, or zeros if there are no sales."""
    metric_cols = ("top_revenue", "total_revenue", "share_pct")
    return top_customer_names(sales, customers, n).agg(
        lit(n).alias("top_n"),
        *(zeroifnull(F.max(name)).alias(name) for name in metric_cols),
    )


def mean_amount_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count and mean of non-null amounts per category, including refunds and zeros."""
    totals = totals_by_attribute(
        drop_null_rows(sales, "sale_amount"),
        drop_null_rows(products, "category"),
        "product_id",
        ["category"],
        value_count=count("*"),
        cents=sum_hundredths("sale_amount"),
    )
    mean = from_hundredths("cents") / col("value_count")
    return totals.select("category", "value_count", mean.alias("mean_amount"))


def reconcile_revenue(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile raw and warehouse revenue per region, reporting the total after each cleaning step.

    The inputs are typed but still contain duplicates and ``row_no``. The steps are: deduplicate
    customers, deduplicate transactions, drop orphans. Sales of unknown customers are grouped under
    the null region.
    """
    known_products = {"product_id": products.select("product_id").distinct()}
    deduped_sales = flag_orphans(
        first_per_key(sales, ["transaction_id"]), known_products
    )
    amount = col("sale_amount")
    stage_cols = ("all_cents", "once_cents", "valid_cents")
    per_customer = (
        union_all(
            [
                sales.select("customer_id", amount.alias("all_cents")),
                deduped_sales.select(
                    "customer_id",
                    amount.alias("once_cents"),
                    when(~col(IS_ORPHAN), amount).alias("valid_cents"),
                ),
            ]
        )
        .groupBy("customer_id")
        .agg(*(sum_hundredths(name).alias(name) for name in stage_cols))
    )
    customer_row_counts = (
        union_all(
            [
                customers,
                first_per_key(customers, ["customer_id"]).withColumn("first", lit(1)),
            ]
        )
        .groupBy("customer_id", "region")
        .agg(count_if(isnull("first")).alias("listed"), count("first").alias("first"))
    )
    raw_count = coalesce("listed", lit(1))
    deduped_count = coalesce("first", lit(1))
    is_loaded = col("customer_id").isNull() | col("listed").isNotNull()
    steps = {
        "raw_revenue": col("all_cents") * raw_count,
        "customers_once_revenue": col("all_cents") * deduped_count,
        "sales_once_revenue": col("once_cents") * deduped_count,
        "loaded_revenue": when(is_loaded, col("valid_cents") * deduped_count).otherwise(
            0
        ),
    }
    overstatement = to_hundredths("raw_revenue") - to_hundredths("loaded_revenue")
    return (
        per_customer.join(customer_row_counts, "customer_id", "left")
        .groupBy("region")
        .agg(
            *(
                from_hundredths(F.sum(cents)).alias(name)
                for name, cents in steps.items()
            )
        )
        .withColumn("overstatement", from_hundredths(overstatement))
    )


def find_amount_outliers(sales: DataFrame, median_multiplier: float = 10) -> DataFrame:
    """Return sales above ``median_multiplier`` times their product's median positive amount."""
    positive_sales = drop_null_rows(sales, "product_id").filter(col("sale_amount") > 0)
    medians = exact_quantiles(
        positive_sales, ["product_id"], "sale_amount", median_amount=0.5
    )
    thresholds = medians.withColumn(
        "limit", F.round(col("median_amount") * median_multiplier, 4)
    )
    return (
        lookup_join(positive_sales, thresholds, "product_id", "inner")
        .filter(col("sale_amount") > col("limit"))
        .select(
            "transaction_id",
            "product_id",
            "sale_amount",
            "median_amount",
            col("value_count").alias("product_sales"),
        )
    )


def build_sales_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of sale counts, distinct customers and revenue by region, category and period.

    Distinct counts are not additive, so a plain cube would expand every sale into twelve grouping
    sets. Instead, one row per customer is flagged in each group and the flags are summed. Each
    customer has one region and, when the flags are set, at most one row per category and quarter.
    """
    customer_totals = (
        lookup_join(sales, products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category", quarter_start("sale_date").alias("quarter"))
        .agg(
            count("*").alias("sale_count"), sum_hundredths("sale_amount").alias("cents")
        )
        .withColumn("sale_year", year("quarter"))
    )
    first_row_flags = {}
    for by_category, category_cols in ((False, []), (True, ["category"])):
        customer_window = Window.partitionBy("customer_id").orderBy(
            *category_cols, "quarter"
        )
        for level, period_cols in _PERIOD_LEVELS.items():
            group_key = struct("customer_id", *category_cols, *period_cols)
            is_first = ~group_key.eqNullSafe(lag(group_key).over(customer_window))
            first_row_flags[by_category, level] = is_first & isnotnull("customer_id")
    flag_cols = [f"mark_{i}" for i in range(len(first_row_flags))]
    dimension_cols = ["region", "category", "sale_year", "quarter"]
    base_aggregates = (
        customer_totals.withColumns(dict(zip(flag_cols, first_row_flags.values())))
        .join(customers.select("customer_id", "region"), "customer_id", "left")
        .groupBy(*dimension_cols)
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("cents").alias("cents"),
            *(count_if(name).alias(name) for name in flag_cols),
        )
    )
    grouping_sets = [
        struct(
            lit(by_region).alias("by_region"),
            lit(by_category).alias("by_category"),
            lit(level).alias("period_level"),
            col(name).alias("buyers"),
        )
        for by_region in (False, True)
        for (by_category, level), name in zip(first_row_flags, flag_cols)
    ]
    level = col("period_level")
    return (
        base_aggregates.select("*", inline(array(*grouping_sets)))
        .groupBy(
            "by_region",
            "by_category",
            level,
            when(col("by_region"), col("region")).alias("region"),
            when(col("by_category"), col("category")).alias("category"),
            when(level != "all", col("sale_year")).alias("sale_year"),
            when(level == "quarter", quarter_label("quarter")).alias("sale_quarter"),
        )
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("buyers").alias("customer_count"),
            revenue(),
        )
    )


def _select_sales_with_quarter(sales: DataFrame) -> DataFrame:
    return drop_null_rows(sales, "sale_date").select(
        "product_id", "sale_amount", quarter_start("sale_date").alias("quarter_start")
    )


def tier_revenue_by_quarter(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pivot revenue by quarter for each year, category and price tier.

    ``tier_share_pct`` is the tier's share of the category's revenue for the year.
    """
    tiers = products.withColumn("price_tier", price_tier("unit_price"))
    quarter_exprs = [
        from_hundredths(F.sum(when(quarter("quarter_start") == n, col("cents")))).alias(
            f"q{n}_revenue"
        )
        for n in (1, 2, 3, 4)
    ]
    category_cents = F.sum("cents").over(Window.partitionBy("sale_year", "category"))
    return (
        aggregate_revenue_cents(
            _select_sales_with_quarter(sales),
            tiers,
            "product_id",
            "quarter_start",
            "category",
            "price_tier",
        )
        .groupBy(year("quarter_start").alias("sale_year"), "category", "price_tier")
        .agg(*quarter_exprs, F.sum("cents").alias("cents"))
        .withColumn("year_revenue", from_hundredths("cents"))
        .withColumn(
            "tier_share_pct", share_pct("year_revenue", from_hundredths(category_cents))
        )
        .drop("cents")
    )


def quarterly_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute quarterly revenue per category, with quarter-over-quarter and year-over-year growth."""
    totals = aggregate_revenue_cents(
        _select_sales_with_quarter(sales),
        drop_null_rows(products, "category"),
        "product_id",
        "category",
        "quarter_start",
    )

    def compute_growth(lag_quarters: int) -> Column:
        prior_revenue = lag("revenue", lag_quarters).over(
            Window.partitionBy("category").orderBy("quarter_start")
        )
        return ratio((col("revenue") - prior_revenue) * 100, prior_revenue)

    return (
        fill_gaps(totals, ["category"], "quarter_start", step="3 months")
        .select("category", "quarter_start", from_hundredths("cents").alias("revenue"))
        .withColumns(
            {
                "quarter_growth_pct": compute_growth(1),
                "year_growth_pct": compute_growth(4),
            }
        )
    )


def rolling_store_revenue(sales: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per store, with trailing 7-day, 28-day and YTD totals."""
    daily = (
        drop_null_rows(sales, "store_id", "sale_date")
        .groupBy("store_id", "sale_date")
        .agg(sum_hundredths("sale_amount").alias("cents"))
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    windows = {
        "revenue_7d": store_window.rowsBetween(-6, 0),
        "revenue_28d": store_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("store_id", year("sale_date")).orderBy(
            "sale_date"
        ),
    }
    return fill_gaps(daily, ["store_id"], "sale_date").select(
        "store_id",
        "sale_date",
        from_hundredths("cents").alias("revenue"),
        *(
            from_hundredths(F.sum("cents").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def compute_campaign_performance(sales: DataFrame) -> DataFrame:
    """Compare each campaign with non-campaign sales over the same dates and count new customers.

    A customer counts as new for every campaign they bought from on their first purchase date.
    """
    # Grouping sets compute both small intermediate tables in a single scan of the sales.
    partial_aggregates = pin(
        drop_null_rows(sales, "sale_date")
        .withColumns({"day": col("sale_date"), "is_ordinary": isnull("campaign_id")})
        .groupingSets(
            [["customer_id", "campaign_id"], ["day", "is_ordinary"]],
            "customer_id",
            "campaign_id",
            "day",
            "is_ordinary",
        )
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            count("*").alias("sale_count"),
            count("sale_amount").alias("amounts"),
            sum_hundredths("sale_amount").alias("cents"),
        )
    )
    customer_totals = partial_aggregates.filter(isnull("day"))
    first_purchases = customer_totals.groupBy("customer_id").agg(
        F.min("first_date").alias("debut")
    )
    campaigns = (
        lookup_join(
            drop_null_rows(customer_totals, "campaign_id"),
            first_purchases,
            "customer_id",
        )
        .groupBy("campaign_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("sale_count").alias("sale_count"),
            revenue(),
            count("customer_id").alias("customer_count"),
            count_if(col("first_date") == col("debut")).alias("new_customers"),
            ratio(F.sum("cents") / 100, F.sum("amounts")).alias("mean_amount"),
        )
    )
    return _with_baseline(campaigns, drop_null_rows(partial_aggregates, "day"))


def _with_baseline(campaigns: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Add the mean non-campaign sale amount over each campaign's date range.

    Subtracting running totals takes two equi-joins and avoids a range join of days to campaigns.
    """
    non_campaign_totals = daily_totals.groupBy("day").agg(
        *(
            F.sum(when(col("is_ordinary"), col(name)).otherwise(0)).alias(name)
            for name in ("cents", "amounts")
        )
    )
    running_totals = sliced_window(
        non_campaign_totals,
        [],
        ["day"],
        cents_to=running_sum("cents"),
        amounts_to=running_sum("amounts"),
    )
    opening_totals = running_totals.select(
        col("day").alias("first_date"),
        (col("cents_to") - col("cents")).alias("cents_before"),
        (col("amounts_to") - col("amounts")).alias("amounts_before"),
    )
    closing_totals = running_totals.select(
        col("day").alias("last_date"), "cents_to", "amounts_to"
    )
    baseline = ratio(
        (col("cents_to") - col("cents_before")) / 100,
        col("amounts_to") - col("amounts_before"),
    )
    return (
        campaigns.join(opening_totals, "first_date")
        .join(closing_totals, "last_date")
        .select(*campaigns.columns, baseline.alias("baseline_amount"))
    )
