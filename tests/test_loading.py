"""Tests for the rebuild, prepare, load and report jobs. All file contents are synthetic."""

import csv
import logging
from pathlib import Path

import pytest

from starmart.cli import main
from starmart.jobs import load, reports
from starmart.jobs.migrate import migrate_to_enriched
from starmart.jobs.prepare import prepare_files
from starmart.jobs.rebuild import list_columns, rebuild_star, row_counts
from starmart.jobs.staged_load import StagedLoad, begin_load
from starmart.jobs.whole_files import load_files_atomically
from starmart.sources.csv_files import MalformedFileError
from starmart.sources.warehouse import Warehouse
from starmart.stars import (
    ENRICHED_RETAIL_SCHEMA,
    FOOD_PRODUCTS_DIM,
    LINES_DIM,
    PRODUCTION_SCHEMA,
    RETAIL_SCHEMA,
    PRODUCTION_RUNS_FACT,
    SALES,
)
from tests.frames import (
    list_data_files,
    parse_date,
    create_df,
    parse_timestamp,
    make_raw_sale,
    make_retail_batches,
    collect_sorted_rows,
    make_sale,
    seed_warehouse,
)
from tests.stops import stopping_at

RAW_FILES = {
    "customers.csv": (
        "CustomerID,Name,Region,JoinDate\n"
        '1," Ada, ""A""\nLine",south-west,2020-01-01\n'
        "2,Bo,East,someday\n"
        "2,Bo again,West,2020-01-01\n"
        ",Nobody,East,2020-01-01\n"
    ),
    "products.csv": "ProductID,ProductName,Category,UnitPrice\n1,Lamp, home,335\n",
    "sales.csv": (
        "TransactionID,SaleDate,CustomerID,ProductID,StoreID,CampaignID,SaleAmount\n"
        "1,2024-04-01,1,1,7,3.0,1500\n"
        "2,2024-04-01,9,1,7,,5\n"
        "2,2024-04-01,2,1,7,,500\n"
        "3,2024-13-01,,1,7,,?\n"
    ),
}


@pytest.fixture
def raw_folder(tmp_path):
    (tmp_path / "raw").mkdir()
    for name, text in RAW_FILES.items():
        (tmp_path / "raw" / name).write_text(text)
    return str(tmp_path / "raw")


def read_exported_csv(output_dir):
    """Return the header followed by the data rows of a CSV export, in part-file order."""
    files = [
        list(csv.reader(f.read_text().splitlines(True)))
        for f in sorted(output_dir.glob("*.csv"))
    ]
    return [files[0][0], *(row for rows in files for row in rows[1:])]


def test_rebuild_truncates_only_the_target_star_schema(spark, warehouse):
    seed_warehouse(warehouse, [make_sale(1)])
    old_files = list_data_files(warehouse.location)
    production_warehouse = Warehouse(spark, warehouse.location, PRODUCTION_SCHEMA.name)
    production_warehouse.replace(
        FOOD_PRODUCTS_DIM,
        create_df(FOOD_PRODUCTS_DIM.ddl, [(1, "Jam", "Sweet", 1.0, 9)]),
    )

    first_run_df = rebuild_star(spark, RETAIL_SCHEMA, warehouse.location)
    rerun_df = rebuild_star(spark, RETAIL_SCHEMA, warehouse.location)
    assert set(collect_sorted_rows(first_run_df, "rows_before", "rows_after")) == {
        (1, 0),
        (2, 0),
    }
    assert collect_sorted_rows(rerun_df.drop("rows_before")) == collect_sorted_rows(
        first_run_df.drop("rows_before")
    )
    assert not old_files & list_data_files(warehouse.location)
    assert (
        "dim_products",
        "product_id",
        1,
        "bigint",
        True,
        None,
        1,
    ) in collect_sorted_rows(list_columns(production_warehouse))


def test_rebuild_drops_facts_before_dimensions(spark, warehouse):
    seed_warehouse(warehouse, [make_sale(1)])
    with stopping_at("drop", SALES.name, after_writing=True):
        rebuild_star(spark, RETAIL_SCHEMA, warehouse.location)
    assert warehouse.table_names() == ["dim_customers", "dim_products"]


def test_prepare_reconciles_row_counts_and_is_idempotent(spark, raw_folder, tmp_path):
    first_run_dir = tmp_path / "once"
    rerun_dir = tmp_path / "twice"
    assert collect_sorted_rows(
        prepare_files(spark, RETAIL_SCHEMA, raw_folder, str(first_run_dir))
    ) == [
        ("raw_customers", 4, 1, 1, 0, 2, 1, 1, 0),
        ("raw_products", 1, 0, 0, 0, 1, 1, 0, 0),
        ("raw_sales", 4, 0, 1, 1, 2, 0, 4, 0),
    ]
    quarantined_rows = read_exported_csv(first_run_dir / "quarantine/raw_sales")[1:]
    assert sorted((row[0], row[-1]) for row in quarantined_rows) == [
        ("2", "orphan"),
        ("3", "repeated"),
    ]

    rerun_stats_df = prepare_files(
        spark, RETAIL_SCHEMA, str(first_run_dir), str(rerun_dir)
    )
    assert rerun_stats_df.filter("rows_in != kept_rows OR labels_changed > 0").isEmpty()
    for name in ("prepared_customers", "prepared_products", "prepared_sales"):
        assert sorted(read_exported_csv(rerun_dir / name)) == sorted(
            read_exported_csv(first_run_dir / name)
        )
    with pytest.raises(ValueError, match="own input"):
        prepare_files(spark, RETAIL_SCHEMA, str(first_run_dir), str(first_run_dir))


def test_cli_prepares_and_loads_but_rejects_duplicate_load(spark, raw_folder, tmp_path):
    prepared_dir = str(tmp_path / "prepared")
    location = str(tmp_path / "warehouse")
    assert main(["prepare", ENRICHED_RETAIL_SCHEMA.name, raw_folder, prepared_dir]) == 0
    assert (
        main(
            [
                "load",
                ENRICHED_RETAIL_SCHEMA.name,
                prepared_dir,
                location,
                "--as-of",
                "2024-01-01",
            ]
        )
        == 0
    )
    files = list_data_files(location)
    assert main(["load", ENRICHED_RETAIL_SCHEMA.name, prepared_dir, location]) == 1
    assert list_data_files(location) == files

    warehouse = Warehouse(spark, location, ENRICHED_RETAIL_SCHEMA.name)
    columns = (
        "customer_name",
        "region",
        "customer_tenure_years",
        "price_tier",
        "sale_quarter",
    )
    assert collect_sorted_rows(
        load.read_denormalized(warehouse, SALES.name), *columns
    ) == [
        (' Ada, "A"\nLine', "South-West", 4.0, "Medium", "Q2"),
        (None, None, None, "Medium", None),
    ]
    assert (
        collect_sorted_rows(warehouse.read("row_count_checks"), "status")
        == [("PASS",)] * 3
    )


MALFORMED_SALES = [
    "4,2024-04-01,C-999,1,7,,5",
    "5,2024-04-01,1,1,7,,1,200.50",
    "6,2024-04-01",
]


@pytest.mark.parametrize(
    "star",
    [RETAIL_SCHEMA, ENRICHED_RETAIL_SCHEMA, PRODUCTION_SCHEMA],
    ids=lambda star: star.name,
)
def test_load_fails_on_malformed_line(spark, tmp_path, star):
    for table in star.tables:
        header = ",".join(table.prepared_columns)
        num_columns = len(table.prepared_columns)
        fact_file = tmp_path / f"{table.source.replace('raw', 'prepared')}.csv"
        fact_file.write_text(header)
    for line in (
        "1,,C-999" + "," * (num_columns - 3),
        "1" + "," * num_columns + "200.50",
        "1,2024-04-01",
    ):
        fact_file.write_text(f"{header}\n{line}\n")
        with pytest.raises(MalformedFileError, match=line):
            load.load_star(spark, star, str(tmp_path), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_prepare_quarantines_malformed_lines_with_raw_text(spark, raw_folder, tmp_path):
    with open(f"{raw_folder}/sales.csv", "a") as sales_file:
        sales_file.write("\n".join([*MALFORMED_SALES, "5,2024-04-01,1,1,7,,1200.50"]))
    stats_df = prepare_files(spark, RETAIL_SCHEMA, raw_folder, str(tmp_path / "out"))
    assert collect_sorted_rows(stats_df, "rows_in", "kept_rows", "broken_rows")[-1] == (
        8,
        3,
        3,
    )
    quarantined_rows = read_exported_csv(tmp_path / "out/quarantine/raw_sales")[1:]
    reasons = ["unreadable id", "malformed line", "malformed line"]
    assert sorted((row[-2], row[-1]) for row in quarantined_rows if row[-2]) == [
        *zip(MALFORMED_SALES, reasons)
    ]


def test_batch_and_streaming_loads_succeed_after_migration(
    spark, warehouse, raw_folder, tmp_path
):
    load.append_checked(
        warehouse,
        RETAIL_SCHEMA,
        {t.name: create_df(t.ddl, []) for t in RETAIL_SCHEMA.tables},
    )
    migrate_to_enriched(warehouse)
    prepared_dir, input_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("prepared", "inbox", "progress")
    )
    prepare_files(spark, RETAIL_SCHEMA, raw_folder, prepared_dir)
    assert (
        main(
            [
                "load",
                RETAIL_SCHEMA.name,
                prepared_dir,
                warehouse.location,
                "--as-of",
                "2024-01-01",
            ]
        )
        == 0
    )
    create_df("raw_sales", [make_raw_sale(1, 9)]).write.parquet(input_dir)
    assert (
        main(
            [
                "stream-sales",
                input_dir,
                warehouse.location,
                checkpoint_dir,
                "--database",
                "retail",
            ]
        )
        == 0
    )
    stored_df = load.read_denormalized(warehouse, SALES.name)
    columns = ("transaction_id", "sale_quarter", "customer_tenure_years")
    assert collect_sorted_rows(stored_df, *columns) == [
        (1, "Q2", 4.0),
        (3, None, None),
        (9, "Q1", 4.0),
    ]


def test_files_are_loaded_atomically_in_order_or_rejected(warehouse):
    seed_warehouse(warehouse, [make_sale(99)])
    header = ",".join(SALES.columns)

    def make_csv(*ids, customer=1):
        return "\n".join(
            [header, *(f"{n},2024-01-05,{customer},1,7,,2.5" for n in ids)]
        )

    cases = [
        ("", "bad_header", 0),
        ("transaction_id\n1", "bad_header", 0),
        (make_csv(1) + ",extra", "bad_line", 0),
        (make_csv(1, customer="C-1"), "bad_id", 0),
        (make_csv(1, 1), "bad_key", 0),
        (make_csv(1, "NA"), "bad_key", 0),
        (make_csv(1, 99), "bad_key", 0),
        (make_csv(1, customer=9), "orphan", 0),
        ("\ufeff\r\n" + make_csv(1, "2.0"), "loaded", 2),
        (make_csv(2, 3), "bad_key", 0),
        (make_csv(3, 4), "loaded", 2),
        (make_csv(4, customer=9), "bad_key", 0),
        (make_csv(), "loaded", 0),
    ]
    rows = [
        (f"{n:02}", parse_timestamp("2024-01-05"), text)
        for n, (text, _, _) in enumerate(cases)
    ]
    outcomes = collect_sorted_rows(
        load_files_atomically(warehouse, create_df("sales_files", rows))
    )
    assert [row[1:] for row in outcomes] == [
        (status, n, n * 2.5) for _, status, n in cases
    ]
    assert collect_sorted_rows(
        warehouse.read("row_count_checks"), "actual_rows", "status"
    ) == [(5, "PASS")]
    assert warehouse.read("quarantine_sales_files").count() == 10
    load_files_atomically(warehouse, create_df("sales_files", rows))
    assert collect_sorted_rows(warehouse.read(SALES.name), SALES.key) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (99,),
    ]


@pytest.mark.parametrize(
    "faulty", [make_sale(1), make_sale(None), make_sale(2, customer_id=9)]
)
def test_fact_key_violation_also_blocks_dimension_writes(warehouse, faulty):
    with pytest.raises(load.KeyViolationError):
        load.append_checked(
            warehouse, RETAIL_SCHEMA, make_retail_batches([make_sale(1), faulty])
        )
    assert warehouse.table_names() == []


def test_load_into_outdated_schema_fails_instead_of_dropping_columns(warehouse):
    seed_warehouse(warehouse)
    with pytest.raises(ValueError, match="other columns"):
        load.load_table(
            warehouse,
            ENRICHED_RETAIL_SCHEMA.table(SALES.name),
            create_df(SALES.ddl, [make_sale(1)]),
        )


def test_incremental_load_validates_foreign_keys_against_stored_dimensions(warehouse):
    seed_warehouse(warehouse, [make_sale(1)])
    load.load_table(
        warehouse,
        SALES,
        create_df(SALES.ddl, [make_sale(2), make_sale(3, customer_id=None)]),
    )
    with pytest.raises(load.KeyViolationError):
        load.load_table(
            warehouse, SALES, create_df(SALES.ddl, [make_sale(4, product_id=9)])
        )
    assert warehouse.read(SALES.name).count() == 3


def test_row_count_mismatch_only_warns(warehouse, caplog):
    seed_warehouse(warehouse)
    load_counts = [
        load.LoadCounts("dim_customers", 3),
        load.LoadCounts("fact_sales", 0),
    ]
    checks_df = load.compare_row_counts(warehouse, load_counts)
    assert collect_sorted_rows(
        checks_df, "table_name", "expected_rows", "actual_rows", "status"
    ) == [
        ("dim_customers", 3, 2, "FAIL"),
        ("fact_sales", 0, 0, "PASS"),
    ]
    assert "FAIL: dim_customers" in caplog.text


def test_orphan_rejections_cascade_through_declared_schema(spark, tmp_path):
    columns = {"id": "int", "parent": "int"}
    declaration = {
        "name": "own",
        "tables": [
            {
                "name": "leaf",
                "columns": columns,
                "key": "id",
                "foreign_keys": {"parent": "branch"},
            },
            {
                "name": "branch",
                "columns": columns,
                "key": "id",
                "foreign_keys": {"parent": "root"},
            },
            {"name": "root", "columns": {"id": "int"}, "key": "id"},
        ],
    }
    sources = {
        "root": create_df("id int", [(1,)]),
        "branch": create_df("id int, parent int", [(10, 1), (11, 2), (12, None)]),
        "leaf": create_df("id int, parent int", [(100, 10), (101, 11), (102, 12)]),
    }
    warehouse = Warehouse(spark, str(tmp_path), "own")
    sources_with_duplicates = sources | {"leaf": sources["leaf"].union(sources["leaf"])}
    with pytest.raises(load.KeyViolationError):
        load.load_declaration(
            spark, declaration, sources_with_duplicates, str(tmp_path)
        )
    assert warehouse.table_names() == []

    checks_df = load.load_declaration(spark, declaration, sources, str(tmp_path))
    assert collect_sorted_rows(checks_df, "status") == [("PASS",)] * 3
    assert collect_sorted_rows(load.read_denormalized(warehouse, "leaf")) == [
        (100, 10, 1),
        (102, 12, None),
    ]
    assert collect_sorted_rows(warehouse.read("quarantine_leaf")) == [
        (101, 11, "orphan")
    ]


def test_resumed_load_reruns_only_the_uncommitted_stage(warehouse):
    sales = [make_sale(1, "2024-01-05"), make_sale(2, "2024-02-05"), make_sale(3, None)]
    begin_load(warehouse, RETAIL_SCHEMA, make_retail_batches(sales))
    interrupted_load = StagedLoad(warehouse, RETAIL_SCHEMA)
    interrupted_load.run(max_stages=3)
    committed_files = list_data_files(warehouse.location)
    interrupted_load.write(interrupted_load.pending[0])

    StagedLoad(warehouse, RETAIL_SCHEMA).run()
    final_files = list_data_files(warehouse.location)
    assert committed_files < final_files
    assert collect_sorted_rows(warehouse.read(SALES.name)) == sales

    StagedLoad(warehouse, RETAIL_SCHEMA).run()
    assert list_data_files(warehouse.location) == final_files
    with pytest.raises(ValueError, match="resume"):
        begin_load(warehouse, RETAIL_SCHEMA, make_retail_batches())
    assert row_counts(warehouse, ["finished_stages"]) == {"finished_stages": 5}


def test_concentration_report_exports_csv_and_logs_summary(
    spark, raw_folder, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "starmart")
    top_customers_df = reports.concentration_report(
        spark, raw_folder, str(tmp_path / "out"), top_n=1
    )
    assert collect_sorted_rows(top_customers_df.drop("customer_name")) == [
        (1, 1500.0, 1500.0, 2000.0, 75.0, 4, 1, 4)
    ]
    assert read_exported_csv(tmp_path / "out/top_customers")[1:] == [
        [' Ada, "A"\nLine', "1500.00"]
    ]
    assert read_exported_csv(tmp_path / "out/sales_by_category")[1:] == [
        [" home", "2005.00"]
    ]
    regions = [["region", "revenue"], ["South-West", "1500.00"], ["East", "500.00"]]
    assert read_exported_csv(tmp_path / "out/sales_by_region") == regions
    for line in ("1 rows repeat an id", "South-West ($1,500.00)", "4 rows, 7 columns"):
        assert line in caplog.text
    assert "Top customer_name:  Ada" in caplog.text
    assert "75.0% of revenue ($1,500.00 of $2,000.00)" in caplog.text


def test_concentration_report_exports_very_large_amount(spark, raw_folder, tmp_path):
    with open(f"{raw_folder}/sales.csv", "a") as sales_file:
        sales_file.write("4,2024-04-01,2,1,7,,1e40\n")
    reports.concentration_report(spark, raw_folder, str(tmp_path / "out"), top_n=1)
    [(name, revenue)] = read_exported_csv(tmp_path / "out/top_customers")[1:]
    assert (name, float(revenue), revenue[-3:]) == ("Bo", pytest.approx(1e40), ".00")


def test_production_report_exports_insights_in_order(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "starmart")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), PRODUCTION_SCHEMA.name)
    runs = [
        (1, parse_date("2025-09-01"), 1, 1, "Night", 10, 1, 1000.5, 10.0),
        (2, None, 1, 1, None, 1000, 10, 1000.5, 1.0),
    ]
    warehouse.replace(
        LINES_DIM, create_df(LINES_DIM.ddl, [(1, "Mixing", "North", 100)])
    )
    warehouse.replace(
        FOOD_PRODUCTS_DIM,
        create_df(FOOD_PRODUCTS_DIM.ddl, [(1, "Jam", "Sweet", 1.0, 9)]),
    )
    warehouse.replace(PRODUCTION_RUNS_FACT, create_df(PRODUCTION_RUNS_FACT.ddl, runs))
    paths_before = set(Path(warehouse.location).rglob("*"))

    reports.production_report(spark, warehouse.location, str(tmp_path / "out"))
    assert read_exported_csv(tmp_path / "out/insights") == [
        ["Metric", "Value", "Detail"],
        ["Highest-volume line", "Mixing", "1,010 units"],
        ["Highest avg defect rate category", "Sweet", "5.5%"],
        ["Highest downtime shift", "Night", "1,000 minutes"],
    ]
    assert [
        row[0] for row in read_exported_csv(tmp_path / "out/downtime_by_shift")[1:]
    ] == ["Night", ""]
    assert set(Path(warehouse.location).rglob("*")) == paths_before
    assert "Highest-volume line: Mixing (1,010 units)" in caplog.text
