"""Edge-case rows to add to the landed tables.

All values, including the deliberately malformed text, are synthetic test data.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.frames import parse_timestamp

LARGEST_ID = 2**53 + 1
# This local time falls in the DST gap, so it does not exist in the session time zone.
DST_TRANSITION = parse_timestamp("2024-03-10 02:30")
BASE_TIMESTAMP = parse_timestamp("2024-03-01 12:00")

CUSTOMERS = [
    (-5, ' "Quoted", \\back\\\r\nsecond line\rthird\n', "o'neil-ÉTÉ x2y", "1582-10-10"),
    (0, "#hash", " none ", "0001-1-1"),
    (LARGEST_ID, "\ufeffmark", "\u2003south-west\u3000", "9999-12-31"),
    (1, "Twice Listed", "east", "2024-02-29"),
    (1, "Other Name", "west", "2024-02-30"),
    (2, " ", "", "2024-1-5\n"),
    (3, "NA", "n/a ", "2024"),
    (4, "ann 🌿 lee", "East", "2021-01-01"),
    (5, " ANN  LEE\t", "EAST", "2021-1-1"),
    (6, "ann lee", "east ", "2021-01-01"),
    (7, "x", "East", "2021-01-01"),
    (8, "é", "East", "2021-01-01"),
    (None, None, None, None),
]
PRODUCTS = [
    (1, 'say ""hi""', " ", "335"),
    (2, "", "garden ", "666.999"),
    (3, ",", "NULL", "667e0"),
    (3, "later", "Audio", "1"),
    (4, "\t", "Only Unreadable", "1e999"),
    (5, "credit", "Refunds", "-.5"),
]
SALES = [
    (-1, "2019-12-30", -5, 1, 1, 1, "1.005", BASE_TIMESTAMP),
    (0, "2021-1-3", 0, 2, 1, 1, "-0.005", BASE_TIMESTAMP),
    (LARGEST_ID, "2024-03-10", LARGEST_ID, 3, 2, 2, "\u00a0+1e3\n", DST_TRANSITION),
    (1, "2024-03-01", 1, 3, 2, None, "900000.10", BASE_TIMESTAMP),
    (2, "2024-03-02", 1, 4, None, 3, "inf", BASE_TIMESTAMP),
    (3, "2024-02-22", 4, 5, 2, 2, "-12", BASE_TIMESTAMP),
    (4, "2024-02-23", 4, None, 2, 1, "5.", BASE_TIMESTAMP),
    (5, "2024-03-01", 999, 1, 2, None, "7", BASE_TIMESTAMP),
    (5, "2024-03-01", 4, 1, 2, None, "8", parse_timestamp("2024-07-01")),
    (6, "2024-03-01", 2, 1, 2, None, "١٢", parse_timestamp("2024-07-01")),
    (6, "2024-03-01", 3, 1, 2, None, "NaN", BASE_TIMESTAMP),
    (7, " ", None, None, None, None, " ", BASE_TIMESTAMP),
    (None, None, None, None, None, None, None, BASE_TIMESTAMP),
    (None, "NA", None, None, None, None, "", BASE_TIMESTAMP),
]
LINES = [
    (1, "  4th line", None, 0),
    (2, None, " none", 60),
    (3, "4TH LINE ", "Lone Plant", 90),
]
FOOD_PRODUCTS = [
    (1, "jam", None, "?", 2**31 - 1),
    (2, "tea", "brief", "1", 1),
    (3, "", "Idle", "", 0),
]
RUNS = [
    (
        1,
        "2025-09-01",
        1,
        1,
        None,
        "2147483647",
        "-2147483648",
        "479.995",
        BASE_TIMESTAMP,
    ),
    (2, "2025-09-02", 1, 1, "NA", "2147483647.5", "2.5", "1e6", BASE_TIMESTAMP),
    (3, "2025-09-03", 1, 2, "4th crew", "3.5", "0.5", "59.995", BASE_TIMESTAMP),
    (4, "2025-9-3", 2, 2, "night", "10", "1", "480", BASE_TIMESTAMP),
    (5, None, 2, 3, " Night", "0", "0", "-1", BASE_TIMESTAMP),
    (6, "2025-10-01", 3, 3, "Day", "0", "5", "?", BASE_TIMESTAMP),
    (7, "2025-10-01", None, None, "Day", "-4", "1", "500", BASE_TIMESTAMP),
    (7, "2025-10-01", 3, 2, "Day", "4", "1", "500", BASE_TIMESTAMP),
]
CORRECTIONS = [
    (parse_timestamp("2024-02-29 12:00"), False, 1, "2019-01-01", 4, 1, 9, None, "1"),
    (
        parse_timestamp("2024-02-29 11:59:59.999999"),
        True,
        1,
        None,
        999,
        None,
        None,
        None,
        "3",
    ),
    (parse_timestamp("2024-03-15 12:00"), False, 2, None, 999, 1, 2, None, "2"),
    (
        parse_timestamp("2024-03-15 12:00:00.000001"),
        True,
        3,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
    (
        parse_timestamp("2024-03-24 02:30"),
        True,
        LARGEST_ID,
        None,
        999,
        None,
        None,
        None,
        None,
    ),
    (
        parse_timestamp("2024-03-24 03:00"),
        True,
        LARGEST_ID,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
    (BASE_TIMESTAMP, True, -1, None, None, None, None, None, None),
    (BASE_TIMESTAMP, True, 4, None, None, None, None, None, None),
    (BASE_TIMESTAMP, False, 4, "bad", None, None, None, None, "?"),
    (BASE_TIMESTAMP, False, None, "2024-03-01", 4, 1, 2, None, "6"),
]
UPDATES = [
    (parse_timestamp("2024-03-01 00:00"), 1, "Twice Listed", "Midnight", "2024-02-29"),
    (
        parse_timestamp("2024-03-01 00:00:00.000001"),
        1,
        "Twice Listed",
        None,
        "2024-02-29",
    ),
    (DST_TRANSITION, 2, "Changed", "x", None),
    (DST_TRANSITION, 2, " ", "NA", "2024-01-05"),
    (BASE_TIMESTAMP, 3, None, None, None),
    (BASE_TIMESTAMP, -9, None, None, None),
]
ID_CHANGES = [
    (BASE_TIMESTAMP, *id_pair)
    for id_pair in [(-7, 9), (9, 8), (8, 7), (7, 9), (1, 1), (2, 3), (2, None)]
]
CSV_CONTENTS = [
    "\ufeff\r\n\nsale_amount,transaction_id,sale_amount\r\n1.5, +17.0 ,9\r\n\r\n2\n1,2,3,4\n \n",
    '"transaction_id","a ""b"", c"\n"9223372036854775807",""\n9223372036854775808,"""x"""\n"1"x\n',
    'transaction_id,"broken\n1,2\n',
    "store_id,,sale_date",
    'remark,store_id\n"' + 'a,""' * 20_000 + '",1.00\nb"c,2\n,-3\r',
    "\n\r\n",
]

_EDGE_CASE_ROWS_BY_TABLE = {
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_sales": SALES,
    "raw_lines": LINES,
    "raw_food_products": FOOD_PRODUCTS,
    "raw_runs": RUNS,
    "sale_corrections": CORRECTIONS,
    "customer_updates": UPDATES,
    "customer_id_changes": ID_CHANGES,
    "sales_files": [(BASE_TIMESTAMP, text) for text in CSV_CONTENTS],
    "nation": [],
    "customer": [("NA", 999, 0.0, ""), (" kept ", None, None, None)],
    "orders": [
        (key, "O", 1.0, DST_TRANSITION, "") for key in (10**6, 10**6 + 1, -1, None)
    ],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the landed tables and add the edge-case rows, with generated ids in the first column."""
    for name, rows in _EDGE_CASE_ROWS_BY_TABLE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        id_type = str if name == "sales_files" else int
        edge_case_records = [
            dict(zip(table.column_names, (id_type(10**6 + i), *row), strict=True))
            for i, row in enumerate(rows)
        ]
        combined_table = pa.concat_tables(
            [pa.Table.from_pylist(edge_case_records, table.schema), table]
        )
        pq.write_table(combined_table, target_dir / f"{name}.parquet")


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write an empty copy of each landed table, preserving its schema."""
    for name in _EDGE_CASE_ROWS_BY_TABLE:
        empty_table = pq.read_schema(source_dir / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, target_dir / f"{name}.parquet")
