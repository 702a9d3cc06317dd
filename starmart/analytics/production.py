"""Output, defect and downtime reports for the food plants.

Unlike the revenue reports, these keep null labels as a separate group and return null for totals
with no non-null values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    grouping,
    lit,
    sqrt,
    stack,
    try_divide,
    unix_date,
    when,
)

from starmart.functions.business import (
    SHIFT_MINUTES,
    defect_rate_pct,
    downtime,
    has_plausible_counts,
)
from starmart.functions.dates import month_start
from starmart.functions.measures import (
    format_percent,
    format_quantity,
    from_hundredths,
    to_hundredths,
    percent,
    ratio,
    round_half_up,
    share_pct,
    sum_hundredths,
    total,
)
from starmart.operators.calendars import fill_gaps
from starmart.operators.cleaning import drop_null_rows
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import row_number, lag, sliced_window
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.reports import (
    ranking_order,
    top_row,
    with_rank,
    totals_by_attribute,
)
from starmart.runtime import pin_and_observe, union_all

# Minimum downtime for a run or a day to count as a stop.
STOP_MINUTES = 60


def units_by_line_name(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank line names by units produced. Lines with the same name are aggregated together."""
    totals = totals_by_attribute(
        runs, lines, "line_id", ["line_name"], units_produced=F.sum("units_produced")
    )
    return with_rank(totals, "units_produced", "line_name")


def mean_defect_rate_by_category(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by the unweighted mean ``defect_rate_pct`` of their runs."""
    totals = totals_by_attribute(
        runs,
        products,
        "product_id",
        ["category"],
        rate_sum=F.sum("defect_rate_pct"),
        rates=count("defect_rate_pct"),
    )
    mean = round_half_up(ratio("rate_sum", "rates")).alias("avg_defect_rate_pct")
    return with_rank(totals.select("category", mean), "avg_defect_rate_pct", "category")


def total_downtime_by_shift(runs: DataFrame) -> DataFrame:
    """Rank shifts by total downtime in minutes."""
    totals = runs.groupBy("shift_name").agg(
        total("downtime_minutes").alias("total_downtime_minutes")
    )
    return with_rank(totals, "total_downtime_minutes", "shift_name")


@dataclass(frozen=True)
class Rankings:
    """The three rankings in the production report."""

    units_by_line: DataFrame
    defect_rate_by_category: DataFrame
    downtime_by_shift: DataFrame

    def insights(self) -> DataFrame:
        """Return each ranking's top row as ``metric``, ``value`` and ``detail``, in field order."""
        top_rows = [
            top_row(self.units_by_line, "units_produced", "line_name").select(
                lit("Highest-volume line"),
                "line_name",
                format_quantity("units_produced", "units"),
            ),
            top_row(
                self.defect_rate_by_category, "avg_defect_rate_pct", "category"
            ).select(
                lit("Highest avg defect rate category"),
                "category",
                format_percent("avg_defect_rate_pct"),
            ),
            top_row(
                self.downtime_by_shift, "total_downtime_minutes", "shift_name"
            ).select(
                lit("Highest downtime shift"),
                "shift_name",
                format_quantity("total_downtime_minutes", "minutes"),
            ),
        ]
        indexed_rows = union_all(
            df.toDF("metric", "value", "detail").withColumn("place", lit(index))
            for index, df in enumerate(top_rows)
        )
        return indexed_rows.orderBy("place").limit(len(top_rows)).drop("place")


def _defect_rate_aggregates() -> dict[str, Column]:
    """Return additive aggregate expressions over runs with a defined defect rate."""
    has_defect_rate = (col("units_produced") > 0) & col("defect_units").isNotNull()
    return {
        "rated_runs": count_if(has_defect_rate),
        "rated_units": F.sum(when(has_defect_rate, col("units_produced"))),
        "rated_defects": F.sum(when(has_defect_rate, col("defect_units"))),
        "rate_sum": F.sum(when(has_defect_rate, defect_rate_pct())),
    }


def rollup(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate output, defects and downtime by line and month, with subtotals and a grand total.

    The pooled defect rate weights units equally and the mean rate weights runs equally, so a
    difference between them indicates the effect of small batches.
    """
    rollup_cols = ["plant", "line_id", "run_month"]
    monthly = totals_by_attribute(
        runs.withColumn("run_month", month_start("run_date")),
        lines,
        "line_id",
        rollup_cols,
        run_count=count("*"),
        units_produced=F.sum("units_produced"),
        defect_units=F.sum("defect_units"),
        lost=sum_hundredths("downtime_minutes"),
        **_defect_rate_aggregates(),
    )
    level = (
        when(grouping("run_month") == 0, "month")
        .when(grouping("line_id") == 0, "line")
        .when(grouping("plant") == 0, "plant")
        .otherwise("all")
    )
    measures = {
        "run_count": F.sum("run_count"),
        "units_produced": F.sum("units_produced"),
        "defect_units": F.sum("defect_units"),
        "downtime_minutes": from_hundredths(F.sum("lost")),
        "pooled_defect_pct": percent(F.sum("rated_defects"), F.sum("rated_units")),
        "mean_defect_pct": ratio(F.sum("rate_sum"), F.sum("rated_runs")),
    }
    return (
        monthly.rollup(*rollup_cols)
        .agg(
            level.alias("rollup_level"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("rollup_level", *rollup_cols, *measures)
    )


def rank_lines_by_downtime(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank lines by downtime within each plant, with p90 downtime and stop frequency."""
    runs = drop_null_rows(runs, "line_id")
    stop_date = when(downtime() >= STOP_MINUTES, col("run_date"))
    per_line = (
        runs.groupBy("line_id", stop_date.alias("stop_date"))
        .agg(
            count("*").alias("run_count"),
            sum_hundredths("downtime_minutes").alias("lost"),
        )
        .groupBy("line_id")
        .agg(
            F.sum("run_count").alias("run_count"),
            from_hundredths(F.sum("lost")).alias("downtime_minutes"),
            count("stop_date").alias("stop_days"),
            datediff(F.max("stop_date"), F.min("stop_date")).alias("stop_span"),
        )
    )
    line_metrics = (
        per_line.join(
            exact_quantiles(runs, ["line_id"], downtime(), p90_downtime=0.9), "line_id"
        )
        .join(lines, "line_id")
        .select(
            "line_id",
            "plant",
            "run_count",
            "downtime_minutes",
            "p90_downtime",
            "stop_days",
            ratio("stop_span", col("stop_days") - 1).alias("days_between_stops"),
        )
    )
    sort_order = ranking_order("downtime_minutes", "line_id")
    return sliced_window(line_metrics, ["plant"], sort_order, rank_no=row_number())


def compute_oee(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per line and month.

    The result includes the three OEE factors: availability, performance and quality.
    """
    monthly = (
        drop_null_rows(
            runs, "line_id", "run_date", "shift_name", "units_produced", "defect_units"
        )
        .groupBy("line_id", month_start("run_date").alias("run_month"))
        .agg(
            count_distinct("run_date", "shift_name").alias("shift_count"),
            F.sum("units_produced").alias("units"),
            F.sum("defect_units").alias("defects"),
            sum_hundredths("downtime_minutes").alias("lost"),
        )
    )
    capacity = col("capacity_units_per_hour")
    planned_minutes = col("shift_count") * float(SHIFT_MINUTES)
    operating_minutes = from_hundredths(planned_minutes * 100 - col("lost"))
    good_units = col("units") - col("defects")
    return monthly.join(lines.filter(capacity > 0), "line_id").select(
        "line_id",
        "run_month",
        "shift_count",
        ratio(operating_minutes, planned_minutes).alias("availability"),
        ratio("units", capacity * operating_minutes / 60).alias("performance"),
        ratio(good_units, "units").alias("quality"),
        ratio(good_units, capacity * planned_minutes / 60).alias("effectiveness"),
    )


def downtime_shares_by_shift(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each shift's share of its plant's runs and downtime."""
    shift_totals = totals_by_attribute(
        runs,
        lines,
        "line_id",
        ["plant", "shift_name"],
        run_count=count("*"),
        lost=sum_hundredths("downtime_minutes"),
    ).withColumn("downtime_minutes", from_hundredths("lost"))
    plant_window = Window.partitionBy("plant")
    plant_downtime = from_hundredths(
        F.sum(to_hundredths("downtime_minutes")).over(plant_window)
    )
    rank = F.row_number().over(
        plant_window.orderBy(*ranking_order("downtime_minutes", "shift_name"))
    )
    return shift_totals.drop("lost").withColumns(
        {
            "run_share_pct": share_pct(
                "run_count", F.sum("run_count").over(plant_window)
            ),
            "downtime_share_pct": share_pct("downtime_minutes", plant_downtime),
            "is_worst": rank == 1,
        }
    )


def find_out_of_control_runs(runs: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return runs above the p-chart upper control limit for their line and product."""
    process_keys = ["line_id", "product_id"]
    valid_runs = drop_null_rows(runs, *process_keys).filter(has_plausible_counts())
    centre_lines = valid_runs.groupBy(*process_keys).agg(
        (F.sum("defect_units") / F.sum("units_produced")).alias("centre")
    )
    centre = col("centre")
    std_error = sqrt(try_divide(centre * (1 - centre), "units_produced"))
    return (
        lookup_join(valid_runs, centre_lines, process_keys, "inner")
        .select(
            "run_id",
            *process_keys,
            "run_date",
            try_divide("defect_units", "units_produced").alias("defect_share"),
            centre,
            (centre + sigmas * std_error).alias("upper_limit"),
        )
        .filter(col("defect_share") > col("upper_limit"))
    )


def find_downtime_streaks(runs: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of ``min_days`` or more consecutive days with a line down an hour or more a day."""
    stop_days = (
        drop_null_rows(runs, "line_id", "run_date")
        .groupBy("line_id", "run_date")
        .agg(
            count("*").alias("run_count"),
            sum_hundredths("downtime_minutes").alias("lost"),
        )
        .filter(from_hundredths("lost") >= STOP_MINUTES)
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_num = F.row_number().over(Window.partitionBy("line_id").orderBy("run_date"))
    return (
        stop_days.withColumn("streak", unix_date("run_date") - row_num)
        .groupBy("line_id", "streak")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("run_count").alias("run_count"),
            from_hundredths(F.sum("lost")).alias("downtime_minutes"),
        )
        .filter(col("day_count") >= min_days)
        .drop("streak")
    )


def compute_changeover_effects(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate downtime and defects by category transition between consecutive runs on a line."""
    lagged_runs = sliced_window(
        drop_null_rows(runs, "line_id", "product_id", "run_date").drop("shift_name"),
        ["line_id"],
        ["run_date", "run_id"],
        from_product=lag("product_id"),
    )
    transitions = (
        drop_null_rows(lagged_runs, "from_product")
        .groupBy("from_product", col("product_id").alias("to_product"))
        .agg(
            count("*").alias("run_count"),
            sum_hundredths("downtime_minutes").alias("lost"),
            *(expr.alias(name) for name, expr in _defect_rate_aggregates().items()),
        )
    )
    for side in ("from", "to"):
        categories = products.select("product_id", "category")
        transitions = lookup_join(
            transitions,
            categories.toDF(f"{side}_product", f"{side}_category"),
            f"{side}_product",
        )
    is_changeover = (col("from_product") != col("to_product")).alias("is_changeover")
    return transitions.groupBy("from_category", "to_category", is_changeover).agg(
        F.sum("run_count").alias("run_count"),
        (F.sum("lost") / 100 / F.sum("run_count")).alias("mean_downtime"),
        percent(F.sum("rated_defects"), F.sum("rated_units")).alias(
            "pooled_defect_pct"
        ),
    )


def compute_unexpired_stock(
    runs: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count non-defective units still within their shelf life, per plant, category and day.

    Each batch produces two stock movements, production and expiry, regardless of its shelf life.
    The stock level is the running sum of these movements.
    """
    good_units = col("units_produced").cast("bigint") - col("defect_units")
    batches = (
        drop_null_rows(runs, "run_date")
        .filter(good_units > 0)
        .groupBy(
            "line_id",
            "product_id",
            unix_date("run_date").cast("bigint").alias("made_on"),
        )
        .agg(F.sum(good_units).alias("units"))
    )
    perishables = products.filter(col("shelf_life_days") > 0)
    enriched_batches = lookup_join(
        lookup_join(batches, lines, "line_id", "inner"),
        perishables,
        "product_id",
        "inner",
    )
    production_day = col("made_on")
    units = col("units")
    zero = lit(0).cast("bigint")
    movement_expr = stack(
        lit(2),
        production_day,
        units,
        zero,
        production_day + col("shelf_life_days"),
        zero,
        units,
    ).alias("day", "made_units", "expired_units")
    group_cols = ["plant", "category"]
    movement_cols = ["made_units", "expired_units"]
    movements, observed_metrics = pin_and_observe(
        enriched_batches.select(*group_cols, movement_expr)
        .groupBy(*group_cols, "day")
        .agg(*(F.sum(name).alias(name) for name in movement_cols)),
        last_day=F.max(when(col("made_units") > 0, col("day"))),
    )
    last_day = lit(observed_metrics["last_day"]).cast("int")
    movements_to_date = movements.filter(col("day") <= last_day).select(
        *group_cols,
        date_from_unix_date(col("day").cast("int")).alias("stock_date"),
        *movement_cols,
    )
    balance = F.sum(col("made_units") - col("expired_units"))
    return fill_gaps(
        movements_to_date, group_cols, "stock_date", until=date_from_unix_date(last_day)
    ).withColumn(
        "fresh_units",
        balance.over(Window.partitionBy(*group_cols).orderBy("stock_date")),
    )
