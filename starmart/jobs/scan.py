"""Parse till (point-of-sale) files into one typed DataFrame and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.jobs.quarantine import quarantine
from starmart.runtime import pin
from starmart.sources.till_files import MALFORMED, parse_lines, read_files
from starmart.sources.warehouse import Warehouse
from starmart.stars import SALES


def scan_till_files(
    warehouse: Warehouse, files: DataFrame | str, batch: str = "all"
) -> DataFrame:
    """One typed row per data line; malformed lines also go to ``quarantine_till_lines``.

    ``files`` is a folder of CSV files, or a DataFrame of ``file_name`` and ``csv_text``.
    """
    if isinstance(files, str):
        files = read_files(warehouse.spark, files)
    parsed_df = pin(parse_lines(files, SALES))
    malformed_df = parsed_df.filter(col("status") == MALFORMED)
    quarantine(
        warehouse,
        "till_lines",
        batch,
        malformed_df.select("file_name", "line_no", "line_text"),
    )
    return parsed_df.drop("line_text")
