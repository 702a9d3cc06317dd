"""Tests for schema declarations, CSV I/O and the warehouse. All file contents are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from starmart.cli import main
from starmart.jobs.scan import scan_till_files
from starmart.runtime import scratch_folder, shared_folder
from starmart.schema import DeclarationError, StarSchema, Table
from starmart.sources import csv_files
from starmart.sources.warehouse import MissingTableError, RowCountError, Warehouse
from starmart.stars import CUSTOMERS, RETAIL_SCHEMA, SALES
from tests.frames import (
    list_data_files,
    parse_date,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    make_sale,
    settings,
    seed_warehouse,
)

NUMBERS_TABLE = Table("numbers", {"id": "bigint"}, key="id")


def make_table_spec(name, **foreign_keys):
    columns = {"id": "int", "other": "int"}
    return {"name": name, "columns": columns, "key": "id", "foreign_keys": foreign_keys}


def test_declared_tables_are_sorted_in_dependency_order():
    tables = [
        make_table_spec("c", other="b"),
        make_table_spec("a"),
        make_table_spec("b", other="a"),
    ]
    assert StarSchema.from_declaration({"name": "s", "tables": tables}).table_names == [
        "a",
        "b",
        "c",
    ]


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        (
            [make_table_spec("a", other="b"), make_table_spec("b", other="a")],
            "circular",
        ),
        ([make_table_spec("a", other="a")], "circular"),
        ([make_table_spec("a", other="b")], "unknown b"),
        ([make_table_spec("a"), make_table_spec("b", absent="a")], "no column absent"),
        ([make_table_spec("a") | {"key": None}], "no primary key"),
        (
            [make_table_spec("a") | {"columns": {"id": "int); DROP"}}],
            "unsupported type",
        ),
        ([make_table_spec("a") | {"colour": "red"}], "malformed"),
        ([make_table_spec("a"), make_table_spec("a")], "name of its own"),
        ([make_table_spec("../a")], "plain identifier"),
    ],
)
def test_invalid_declarations_are_rejected(tables, message):
    with pytest.raises(DeclarationError, match=message):
        StarSchema.from_declaration({"name": "s", "tables": tables})


def test_scratch_folder_is_under_shared_folder_and_cluster_requires_checkpoint_dir(
    spark,
):
    assert scratch_folder(spark, "x").startswith(shared_folder(spark))
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    texts = [
        " padded\t",
        'a "b", c',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "\0",
    ]
    texts += ["", None, "NA", "🌿", "x" * 100_000]
    df = create_df(
        "first string, n string, last string",
        [(t, str(n), t) for n, t in enumerate(texts)],
    )
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(df)


def test_read_raw_discovers_files_maps_columns_by_header_and_numbers_rows(
    spark, tmp_path
):
    (tmp_path / "customers_2024.csv").write_text(
        "\ufeffRegion,CustomerID,Extra,Name,JoinDate\r\neast,7.0,x,Ada,2024-01-05\r\n,7,x,Bo,\r\n"
    )
    assert collect_sorted_rows(csv_files.read_raw(spark, str(tmp_path), CUSTOMERS)) == [
        (1, 7, "Ada", "east", "2024-01-05", None, None),
        (2, 7, "Bo", None, None, None, None),
    ]
    with pytest.raises(FileNotFoundError):
        csv_files.read_raw(spark, str(tmp_path), SALES)
    (tmp_path / "raw_sales.csv").write_text("transaction_id\n1\n")
    with pytest.raises(ValueError, match="lacks sale_date"):
        csv_files.read_raw(spark, str(tmp_path), SALES)


def test_large_file_is_split_into_partitions_and_rows_are_numbered_in_order(
    spark, tmp_path
):
    lines = (f'{number},2024-01-05,1,1,7,,"{number}"' for number in range(1, 5001))
    (tmp_path / "sales.csv").write_text("\n".join([",".join(SALES.columns), *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        unordered_df = csv_files.read_raw(spark, str(tmp_path), SALES, ordered=False)
        assert unordered_df.select(spark_partition_id()).distinct().count() > 4
        numbered_df = csv_files.read_raw(spark, str(tmp_path), SALES)
        assert collect_sorted_rows(numbered_df, "row_no", SALES.key) == [
            (n, n) for n in range(1, 5001)
        ]
    assert "Sort" not in get_physical_plan(numbered_df)


def test_read_csv_raises_when_line_does_not_match_header(spark, tmp_path):
    for name, text in {"long": "a,b\n1,2,3\n", "spanning": 'a,b\n"1\n2",3\n'}.items():
        (tmp_path / name).write_text(text)
        with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
            csv_files.read_csv(spark, str(tmp_path / name), multi_line=False).select(
                "a"
            ).collect()


def test_any_csv_file_can_be_profiled_with_inferred_types(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        "Item No.,Price,Note,Blank\n1,NA,7,\nN/A,2.5,x,\n3,4,8,\n"
    )
    for check in ("numbers", "preview"):
        args = [
            "profile",
            check,
            str(tmp_path / "any.csv"),
            "--save",
            str(tmp_path / check),
        ]
        assert main(args) == 0
    summary_df = spark.read.parquet(str(tmp_path / "numbers"))
    assert collect_sorted_rows(summary_df, "column_name", "mean_value") == [
        ("Item No.", 2.0),
        ("Price", 3.25),
    ]
    first_row_df = spark.read.parquet(str(tmp_path / "preview")).filter(
        "preview_no = 1"
    )
    assert collect_sorted_rows(first_row_df, "column_no", "cell") == [
        (1, "1"),
        (2, "NA"),
        (3, "7"),
        (4, None),
    ]


def test_scan_till_files_classifies_lines_and_quarantines_malformed_ones(
    warehouse, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/empty.csv").write_bytes(b"")
    (tmp_path / "in/till 1.csv").write_bytes(
        b'\xef\xbb\xbfstore_id,note\r\n\r\n7,\xff\r\n8\r\n9,"x\r\n'
    )
    lines_df = scan_till_files(warehouse, str(tmp_path / "in"))
    expected_statuses = [(3, "ok", 7), (4, "short", 8), (5, "malformed", None)]
    assert (
        collect_sorted_rows(lines_df, "line_no", "status", "store_id")
        == expected_statuses
    )
    assert collect_sorted_rows(warehouse.read("quarantine_till_lines")) == [
        ("till 1.csv", 5, '9,"x')
    ]


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(3), note="first")
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            NUMBERS_TABLE,
            spark.range(100).select(fail_on_last_row.alias("id")),
            note="second",
        )
    with pytest.raises(RowCountError):
        warehouse.replace(NUMBERS_TABLE, spark.range(9), expected_rows=3, note="third")
    assert (warehouse.read("numbers").count(), warehouse.properties("numbers")) == (
        3,
        {"note": "first"},
    )

    for _ in range(3):
        warehouse.replace(
            NUMBERS_TABLE, warehouse.read("numbers").selectExpr("id + 1 AS id")
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(3,), (4,), (5,)]


def test_reopened_warehouse_discovers_tables_and_keys_without_catalog(spark, warehouse):
    seed_warehouse(warehouse, [make_sale(1), make_sale(2, None)])
    reopened = Warehouse(spark, warehouse.location, RETAIL_SCHEMA.name)
    assert not spark.catalog.databaseExists(reopened.database)
    assert reopened.table_names() == RETAIL_SCHEMA.table_names
    assert reopened.declaration(SALES.name).foreign_keys == SALES.foreign_keys
    assert reopened.parts(SALES.name) == ["2024-01", "undated"]
    assert collect_sorted_rows(reopened.read(SALES.name, ["undated", "1999-01"])) == [
        make_sale(2, None)
    ]


def test_catalog_stays_in_sync_after_attach(spark, warehouse):
    table_name = f"{warehouse.attach()}.numbers"
    warehouse.create(NUMBERS_TABLE)
    assert spark.table(table_name).count() == 0
    warehouse.append("numbers", spark.range(2))
    assert spark.table(table_name).count() == 2
    warehouse.replace(NUMBERS_TABLE, spark.range(5))
    assert spark.table(table_name).count() == 5
    warehouse.drop("numbers")
    assert not spark.catalog.tableExists(table_name)
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")


def test_partition_overwrite_leaves_other_partitions_unchanged(warehouse):
    seed_warehouse(
        warehouse,
        [
            make_sale(1, "2024-01-05"),
            make_sale(2, "2024-02-05"),
            make_sale(3, "2024-03-05"),
        ],
    )
    january_files = list_data_files(warehouse.location, "2024-01")
    february_df = create_df(SALES.ddl, [make_sale(4, "2024-02-06")])
    with pytest.raises(ValueError, match="outside"):
        warehouse.replace_parts(SALES.name, ["2024-03"], february_df)
    warehouse.replace_parts(SALES.name, ["2024-02", "2024-03"], february_df)
    assert collect_sorted_rows(warehouse.read(SALES.name), "transaction_id") == [
        (1,),
        (4,),
    ]
    assert list_data_files(warehouse.location, "2024-01") == january_files


def test_partition_overwrites_alternate_directories_and_appends_use_active_one(
    spark, warehouse
):
    seed_warehouse(warehouse, [make_sale(1), make_sale(2, "2024-02-05")])
    table_name = f"{warehouse.attach()}.{SALES.name}"
    for iteration in range(3):
        updated_df = warehouse.read(SALES.name, ["2024-01"]).withColumn(
            "store_id", lit(iteration)
        )
        warehouse.replace_parts(
            SALES.name, ["2024-01"], updated_df, iteration + 1, turn=iteration
        )
        warehouse.append(SALES.name, create_df(SALES.ddl, [make_sale(10 + iteration)]))
    with pytest.raises(RowCountError):
        warehouse.replace_parts(
            SALES.name, ["2024-01"], create_df(SALES.ddl, [make_sale(5)]), 2, turn=9
        )
    expected = [(1, 2), (2, 7), (10, 2), (11, 2), (12, 7)]
    for stored_df in (warehouse.read(SALES.name), spark.table(table_name)):
        assert collect_sorted_rows(stored_df, "transaction_id", "store_id") == expected
    assert warehouse.properties(SALES.name) == {"turn": 2}


def test_reading_one_month_prunes_other_partitions(spark, warehouse):
    seed_warehouse(
        warehouse,
        [make_sale(n, f"2024-0{n}-05") for n in (1, 2, 3)]
        + [make_sale(4, "2024-02-20")],
    )
    table_name = f"{warehouse.attach()}.{SALES.name}"
    for file in list_data_files(warehouse.location) - list_data_files(
        warehouse.location, "2024-02"
    ):
        Path(file).write_text("made unreadable by the test")
    query = f"SELECT * FROM {table_name} WHERE stored_month = '2024-02' AND sale_date < '2024-02-10'"
    date_range_df = warehouse.read_days(
        SALES.name, parse_date("2024-02-01"), parse_date("2024-02-09")
    )
    for february_df in (date_range_df, spark.sql(query)):
        assert collect_sorted_rows(february_df, "transaction_id") == [(2,)]
        assert "PartitionFilters: [isnotnull" in get_physical_plan(february_df)


def test_drop_preserves_non_table_directory(warehouse):
    unrelated_file = Path(
        warehouse.location, RETAIL_SCHEMA.name, "notes", "blue", "keep.txt"
    )
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    warehouse.drop("notes")
    assert unrelated_file.exists()
