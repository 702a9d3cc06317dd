"""Command-line interface with one subcommand per job.

A subcommand's arguments are the parameters of its function after ``spark``. Those with a default
become options.
"""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import (
    corrections,
    dimensions,
    incremental,
    load,
    reports,
    staged_load,
)
from starmart.jobs.migrate import migrate_to_enriched
from starmart.jobs.prepare import prepare_files
from starmart.jobs.rebuild import list_columns, rebuild_star
from starmart.jobs.scan import scan_till_files
from starmart.jobs.whole_files import load_files_atomically
from starmart.operators import profiling
from starmart.operators.cleaning import infer_types
from starmart.plans.catalogue import all_queries
from starmart.runtime import build_session
from starmart.schema import StarSchema
from starmart.sources.csv_files import read_csv, with_file_order
from starmart.sources.landed import LandingZone
from starmart.sources.warehouse import (
    MissingTableError,
    RowCountError,
    Warehouse,
    short_digest,
)
from starmart.stars import ENRICHED_RETAIL_SCHEMA, RETAIL_SCHEMA, STAR_SCHEMAS
from starmart.streaming.feeds import StreamOptions
from starmart.streaming.sales import start_sales_load

log = logging.getLogger(__name__)

_ROWS_SHOWN = 50
_EXPECTED_ERRORS = (ValueError, FileNotFoundError, MissingTableError, RowCountError)
_PROFILES = {
    "preview": profiling.preview,
    "missing": profiling.missing_values,
    "duplicates": profiling.duplicate_rows,
    "numbers": profiling.numeric_summary,
}
_ARGUMENTS = {
    "check": {"choices": list(_PROFILES)},
    "star": {"choices": list(STAR_SCHEMAS)},
    "location": {"help": "the folder that holds the warehouse's databases"},
    "database": {"help": "the database at that location, named like its star"},
    "data_dir": {"help": "the folder of landed Parquet tables"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "as_of": {
        "type": datetime.date.fromisoformat,
        "help": "the day that tenure runs to (today)",
    },
    "delivery": {
        "type": datetime.date.fromisoformat,
        "help": "the date that names the delivery",
    },
    "top": {"type": int, "help": "the number of customers"},
    "max_stages": {"type": int, "help": "stop after this many stages"},
    "every": {"help": 'keep running at an interval such as "5 minutes"'},
}


def _profile(spark: SparkSession, check: str, csv_path: str) -> DataFrame:
    """Profile a CSV file with a header row, or a folder of such files."""
    raw_df = read_csv(spark, csv_path)
    df = with_file_order(raw_df) if check == "preview" else infer_types(raw_df)
    return _PROFILES[check]({Path(csv_path).name: df})


def _rebuild(spark: SparkSession, star: str, location: str) -> DataFrame:
    """Drop a star schema's tables and their data, then recreate them empty."""
    return rebuild_star(spark, STAR_SCHEMAS[star], location)


def _prepare(
    spark: SparkSession, star: str, raw_folder: str, prepared_folder: str
) -> DataFrame:
    """Prepare raw CSV files for loading."""
    return prepare_files(spark, STAR_SCHEMAS[star], raw_folder, prepared_folder)


def _load(
    spark: SparkSession,
    star: str,
    prepared_folder: str,
    location: str,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Load prepared CSV files, enforcing key constraints and verifying row counts."""
    return load.load_star(spark, STAR_SCHEMAS[star], prepared_folder, location, as_of)


def _load_in_stages(
    spark: SparkSession,
    star: str,
    prepared_folder: str,
    location: str,
    as_of: datetime.date | None = None,
    max_stages: int | None = None,
) -> DataFrame:
    """Start or resume a month-by-month load of prepared CSV files."""
    warehouse = Warehouse(spark, location, star)
    if not staged_load.is_load_staged(warehouse):
        batches = load.read_batches(spark, STAR_SCHEMAS[star], prepared_folder, as_of)
        staged_load.begin_load(warehouse, STAR_SCHEMAS[star], batches)
    load_job = staged_load.StagedLoad(warehouse, STAR_SCHEMAS[star])
    load_job.run(max_stages)
    return load_job.finished_stages().orderBy("stage_no")


def _load_declared(
    spark: SparkSession, json_file: str, data_dir: str, location: str
) -> DataFrame:
    """Load Parquet tables into a schema declared in a JSON file."""
    declaration = json.loads(Path(json_file).read_text(encoding="utf-8"))
    tables = StarSchema.from_declaration(declaration).tables
    sources = {table.name: LandingZone(spark, data_dir).raw(table) for table in tables}
    return load.load_declaration(
        spark, declaration, sources, location, short_digest(data_dir)
    )


def _list_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """List a database's tables with their columns, keys and row counts."""
    return list_columns(Warehouse(spark, location, database))


def _sales_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report revenue by region and category from raw CSV files."""
    return reports.sales_report(spark, raw_folder)


def _concentration_report(
    spark: SparkSession, raw_folder: str, output_folder: str, top: int = 5
) -> DataFrame:
    """Export the top customers and their share of revenue from raw CSV files."""
    return reports.concentration_report(spark, raw_folder, output_folder, top)


def _production_report(
    spark: SparkSession, location: str, output_folder: str
) -> DataFrame:
    """Export the rankings and findings of the production warehouse."""
    return reports.production_report(spark, location, output_folder)


def _scan(spark: SparkSession, csv_folder: str, location: str) -> DataFrame:
    """Scan a folder of till files, quarantining malformed records in the retail database."""
    warehouse = Warehouse(spark, location, RETAIL_SCHEMA.name)
    return scan_till_files(warehouse, csv_folder, short_digest(csv_folder))


def _load_files(spark: SparkSession, csv_folder: str, location: str) -> DataFrame:
    """Atomically load each till file in a folder into the retail database."""
    warehouse = Warehouse(spark, location, RETAIL_SCHEMA.name)
    return load_files_atomically(warehouse, csv_folder, short_digest(csv_folder))


def _load_delivery(
    spark: SparkSession,
    delivery: datetime.date,
    parquet_path: str,
    location: str,
    database: str = RETAIL_SCHEMA.name,
) -> DataFrame:
    """Append a delivery of raw sales, skipping transactions that are already loaded."""
    warehouse = Warehouse(spark, location, database)
    incremental.load_delivery(warehouse, delivery, spark.read.parquet(parquet_path))
    return warehouse.read(incremental.LOAD_LOG.name).orderBy("delivery")


def _merge_customers(
    spark: SparkSession,
    parquet_path: str,
    location: str,
    database: str = RETAIL_SCHEMA.name,
) -> DataFrame:
    """Merge customer updates into the customer dimension."""
    warehouse = Warehouse(spark, location, database)
    updates_df = spark.read.parquet(parquet_path)
    return (
        dimensions.merge_customer_updates(warehouse, updates_df)
        .groupBy("outcome")
        .count()
    )


def _merge_corrections(
    spark: SparkSession,
    parquet_path: str,
    location: str,
    database: str = RETAIL_SCHEMA.name,
) -> DataFrame:
    """Merge corrections into the sales fact table."""
    warehouse = Warehouse(spark, location, database)
    changes_df = spark.read.parquet(parquet_path)
    merged_df = corrections.merge_corrections(
        warehouse, changes_df, short_digest(parquet_path)
    )
    return merged_df.groupBy("outcome").count()


def _migrate(
    spark: SparkSession, location: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Add the enriched columns to the loaded retail database."""
    warehouse = Warehouse(spark, location, RETAIL_SCHEMA.name)
    migrate_to_enriched(warehouse, as_of)
    return list_columns(warehouse)


def _stream_sales(
    spark: SparkSession,
    input_folder: str,
    location: str,
    progress_folder: str,
    every: str | None = None,
    database: str = ENRICHED_RETAIL_SCHEMA.name,
) -> None:
    """Stream raw sales from incoming Parquet files into the fact table."""
    options = StreamOptions(every=every)
    stream = start_sales_load(
        spark, input_folder, location, progress_folder, options, database
    )
    stream.awaitTermination()


def _query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a named query over the tables in a landing zone folder."""
    return all_queries()[query](spark, data_dir)


_COMMANDS = {
    "profile": _profile,
    "rebuild": _rebuild,
    "prepare": _prepare,
    "load": _load,
    "load-in-stages": _load_in_stages,
    "load-declared": _load_declared,
    "list": _list_tables,
    "sales-report": _sales_report,
    "concentration-report": _concentration_report,
    "production-report": _production_report,
    "scan": _scan,
    "load-files": _load_files,
    "deliver": _load_delivery,
    "merge-customers": _merge_customers,
    "merge-corrections": _merge_corrections,
    "migrate": _migrate,
    "stream-sales": _stream_sales,
    "query": _query,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Star-schema warehouses on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        command = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            argument_kwargs = _ARGUMENTS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, **argument_kwargs)
            else:
                option = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    option, default=parameter.default, **argument_kwargs
                )
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if the input is rejected."""
    options = vars(_parser().parse_args(argv))
    handler = options.pop("run")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        result_df = handler(build_session(), **options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result_df is not None and save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None:
        result_df.show(_ROWS_SHOWN, truncate=60)
    return 0
