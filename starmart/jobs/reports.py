"""Report jobs: read raw files or the warehouse, log the results, and export them as CSV."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_number,
    lit,
    replace,
)

from starmart.analytics import production
from starmart.analytics.sales import (
    revenue_by_category,
    revenue_by_region,
    top_customer_names,
)
from starmart.operators.cleaning import first_per_key, typed
from starmart.runtime import literal_rows, pin, run_concurrently, union_all
from starmart.schema import Table
from starmart.sources.csv_files import (
    FAULT,
    LINE_TEXT,
    read_raw,
    spool_and_validate,
    write_csv,
)
from starmart.sources.warehouse import Warehouse
from starmart.stars import (
    CUSTOMERS,
    FOOD_PRODUCTS_DIM,
    LINES_DIM,
    PRODUCTION_SCHEMA,
    PRODUCTS,
    PRODUCTION_RUNS_FACT,
    SALES,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RetailFiles:
    """All raw sales, deduplicated dimensions (first row per key) and each file's row count."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    row_counts: dict[str, int]


def _retail_files(spark: SparkSession, raw_folder: str) -> _RetailFiles:
    """Parse the three raw files once for all reports, raising on any malformed line."""

    def read_dimension(table: Table) -> tuple[DataFrame, int]:
        df = spool_and_validate(read_raw(spark, raw_folder, table), table.source)
        return first_per_key(df, [table.key]), _count_dimension(df, table)

    def read_fact() -> tuple[DataFrame, int]:
        raw_df = read_raw(spark, raw_folder, SALES, ordered=False)
        projected_df = raw_df.select(
            "customer_id", "product_id", "sale_amount", FAULT, LINE_TEXT
        )
        df = spool_and_validate(typed(projected_df, SALES), SALES.source)
        return df, df.count()

    readers = [
        partial(read_dimension, CUSTOMERS),
        partial(read_dimension, PRODUCTS),
        read_fact,
    ]
    (customers, products, sales), counts = zip(*run_concurrently(spark, readers))
    row_counts = {}
    for table, row_count in zip((CUSTOMERS, PRODUCTS, SALES), counts):
        log.info(
            "%s: %d rows, %d columns",
            table.source,
            row_count,
            len(table.source_columns),
        )
        row_counts[table.source] = row_count
    return _RetailFiles(sales, typed(customers, CUSTOMERS), products, row_counts)


def _count_dimension(raw_df: DataFrame, table: Table) -> int:
    duplicate_count_expr = count(table.key) - count_distinct(table.key)
    row_count, duplicate_count = raw_df.agg(count("*"), duplicate_count_expr).first()
    if duplicate_count:
        log.warning(
            "%s: %d rows repeat an id; the first row counts",
            table.source,
            duplicate_count,
        )
    return row_count


def _log_top_ranked(ranking_df: DataFrame, label: str) -> DataFrame:
    ranking_df = pin(ranking_df)
    if top_row := ranking_df.filter(col("rank_no") == 1).first():
        log.info("Top %s: %s ($%s)", label, top_row[label], f"{top_row.revenue:,.2f}")
    return ranking_df


def _revenue_rankings(files: _RetailFiles) -> list[DataFrame]:
    return run_concurrently(
        files.sales.sparkSession,
        [
            lambda: _log_top_ranked(
                revenue_by_region(files.sales, files.customers), "region"
            ),
            lambda: _log_top_ranked(
                revenue_by_category(files.sales, files.products), "category"
            ),
        ],
    )


def _format_ranking(ranking_df: DataFrame, label: str, measure: str) -> DataFrame:
    """Sort and format a ranking for export, avoiding scientific notation such as ``1.2E7``."""
    is_double = dict(ranking_df.dtypes)[measure] == "double"
    formatted_measure = replace(format_number(measure, 2), lit(",")).alias(measure)
    return ranking_df.orderBy("rank_no").select(
        label, formatted_measure if is_double else measure
    )


def _export(
    spark: SparkSession, output_folder: str, reports: dict[str, DataFrame]
) -> None:
    run_concurrently(
        spark,
        [
            partial(write_csv, df, f"{output_folder}/{name}")
            for name, df in reports.items()
        ],
    )


def sales_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report revenue by region and by category, and each raw retail file's row and column counts.

    The result has one row per ``section`` and ``label``.
    """
    files = _retail_files(spark, raw_folder)
    rankings = dict(zip(("region", "category"), _revenue_rankings(files)))
    sections = [
        ranking_df.select(lit(label), label, "revenue", "rank_no").toDF(
            "section", "label", "figure", "rank_no"
        )
        for label, ranking_df in rankings.items()
    ]
    file_stats = []
    for table in (CUSTOMERS, PRODUCTS, SALES):
        file_stats.append(("rows", table.source, files.row_counts[table.source]))
        file_stats.append(("columns", table.source, len(table.source_columns)))
    return union_all(
        [
            *sections,
            literal_rows(
                spark, file_stats, "section string, label string, figure double"
            ),
        ]
    )


def concentration_report(
    spark: SparkSession, raw_folder: str, output_folder: str, top_n: int = 5
) -> DataFrame:
    """Export the top customers and the region and category rankings from the raw retail files.

    Returns the top customer names with their combined revenue share and the input row counts.
    """
    if top_n < 1:
        raise ValueError(f"the number of customers must be at least 1, not {top_n}")
    files = _retail_files(spark, raw_folder)
    top_customers_df, (regions_df, categories_df) = run_concurrently(
        spark,
        [
            lambda: _log_top_ranked(
                top_customer_names(files.sales, files.customers, top_n), "customer_name"
            ),
            partial(_revenue_rankings, files),
        ],
    )
    reports = {
        "sales_by_region": _format_ranking(regions_df, "region", "revenue"),
        "sales_by_category": _format_ranking(categories_df, "category", "revenue"),
        "top_customers": _format_ranking(top_customers_df, "customer_name", "revenue"),
    }
    _export(spark, output_folder, reports)
    _log_share(top_customers_df.first(), top_n)
    count_columns = {
        "customer_rows": CUSTOMERS,
        "product_rows": PRODUCTS,
        "sales_rows": SALES,
    }
    return top_customers_df.withColumns(
        {
            name: lit(files.row_counts[t.source]).cast("bigint")
            for name, t in count_columns.items()
        }
    )


def _log_share(row: Row | None, top_n: int) -> None:
    share_pct, top_revenue, total_revenue = (
        (row.share_pct, row.top_revenue, row.total_revenue) if row else (0, 0, 0)
    )
    amounts = f"${top_revenue:,.2f} of ${total_revenue:,.2f}"
    log.info(
        "The top %d customers hold %.1f%% of revenue (%s)", top_n, share_pct, amounts
    )


def production_rankings(
    runs: DataFrame, lines: DataFrame, products: DataFrame
) -> production.Rankings:
    """Compute the production line, category and shift rankings concurrently."""
    return production.Rankings(
        *run_concurrently(
            runs.sparkSession,
            [
                lambda: pin(production.units_by_line_name(runs, lines)),
                lambda: pin(production.mean_defect_rate_by_category(runs, products)),
                lambda: pin(production.total_downtime_by_shift(runs)),
            ],
        )
    )


def production_report(
    spark: SparkSession, location: str, output_folder: str
) -> DataFrame:
    """Export the three production rankings and their top entries, and return the top entries."""
    warehouse = Warehouse(spark, location, PRODUCTION_SCHEMA.name)
    rankings = production_rankings(
        *(
            warehouse.read(t.name)
            for t in (PRODUCTION_RUNS_FACT, LINES_DIM, FOOD_PRODUCTS_DIM)
        )
    )
    insight_rows = rankings.insights().collect()
    for row in insight_rows:
        log.info("%s: %s (%s)", *row)
    schema = "metric string, value string, detail string"
    insights_df = literal_rows(spark, insight_rows, schema).coalesce(1)
    reports = {
        name: _format_ranking(df, *df.columns[:2])
        for name, df in vars(rankings).items()
    }
    _export(
        spark,
        output_folder,
        reports | {"insights": insights_df.toDF("Metric", "Value", "Detail")},
    )
    return insights_df
