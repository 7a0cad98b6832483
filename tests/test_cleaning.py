"""Tests for raw data cleaning and CSV ingestion."""

import math

import pytest

from larder.errors import InputError
from larder.operators.cleaning import (
    check_columns,
    clean,
    normalize_columns,
    coalesce_sku,
)
from larder.plans.retail import RetailTables
from larder.schemas import LOSSES, SALES
from larder.settings import DEFAULTS
from tests.support import day, rows

CSV_SOURCE_SETTINGS = DEFAULTS.override({"source": {"format": "csv"}})


def test_normalizes_localized_headers_and_keeps_unknown_columns(spark):
    raw_df = spark.createDataFrame(
        [("a", "b", "c", "d")], ["datum", " Menge", "Produkt_ID", "No. 1"]
    )
    assert normalize_columns(raw_df).columns == [
        "date",
        "quantity",
        "product_id",
        "no._1",
    ]


def test_coalesces_colliding_columns_left_to_right(spark):
    raw_df = spark.createDataFrame(
        [(1.0, "2"), (None, "3")], "qty double, Menge string"
    )
    assert rows(clean(raw_df)) == [(1.0,), (3.0,)]


@pytest.mark.parametrize("delivered", ["sku", "product_id"])
def test_missing_id_column_is_copied_from_the_other(spark, delivered):
    result_df = coalesce_sku(spark.createDataFrame([("P1",)], [delivered]))
    assert rows(result_df, "sku", "product_id") == [("P1", "P1")]


def test_fills_only_sku_when_both_id_columns_exist(spark):
    raw_df = spark.createDataFrame(
        [("S", None), (None, "P")], "sku string, product_id string"
    )
    assert rows(coalesce_sku(raw_df)) == [("P", "P"), ("S", None)]


def test_deduplicates_after_parsing(spark):
    raw_df = spark.createDataFrame(
        [
            ("01.01.2024", "P1", math.nan),
            ("2024-1-1", "P1", None),
            ("2024-1-1", "p1", None),
        ],
        "date string, product_id string, quantity double",
    )
    expected = [(day(1), "P1", None), (day(1), "p1", None)]
    assert rows(clean(raw_df), "date", "sku", "quantity") == expected


def test_error_lists_missing_required_columns(spark):
    check_columns(
        spark.createDataFrame([("", "", "")], ["Дата", "Код", "Сумма"]), SALES
    )
    with pytest.raises(
        InputError, match="sales has no column for: date; quantity or amount"
    ):
        check_columns(spark.createDataFrame([("",)], ["sku"]), SALES)


def test_csv_columns_are_inferred_from_headers(spark, tmp_path, caplog):
    # Synthetic export with a BOM, a duplicate column name, and records with too few or too many fields.
    (tmp_path / "sales.csv").write_bytes(
        (
            "\ufeffDatum,SKU,sku,Menge,Beleg Nr.\r\n"
            '01.01.2024,007,x,2,"a, ""b""\nc\\"\r\n'
            "\r\n"
            "02.01.2024,,008\r\n"
            "03.01.2024,009,,1,d,,shifted\r\n"
        ).encode()
    )
    tables = RetailTables(spark, str(tmp_path), CSV_SOURCE_SETTINGS)
    assert rows(tables.clean(SALES)) == [
        (day(1), "007", 2.0, 'a, "b"\nc\\', "007"),
        (day(2), "008", None, None, "008"),
    ]
    assert rows(tables.daily_demand) == [
        ("ALL", "007", day(1), 2.0),
        ("ALL", "008", day(2), 0.0),
    ]
    assert tables.raw(SALES).count() == 2
    assert "1 records of" in caplog.text


def test_missing_or_empty_csv_file_yields_empty_table(spark, tmp_path):
    (tmp_path / "sales.csv").touch()
    tables = RetailTables(spark, str(tmp_path), CSV_SOURCE_SETTINGS)
    for table_spec in (SALES, LOSSES):
        assert tables.clean(table_spec).columns == list(table_spec.columns)
        assert tables.clean(table_spec).isEmpty()


def test_missing_csv_directory_raises(spark, tmp_path):
    with pytest.raises(InputError, match="no such folder"):
        RetailTables(spark, str(tmp_path / "typo"), CSV_SOURCE_SETTINGS).raw(SALES)


@pytest.mark.parametrize(("drop_repeats", "demand"), [(True, 2.0), (False, 4.0)])
def test_sales_deduplication_is_configurable(spark, tmp_path, drop_repeats, demand):
    (tmp_path / "sales.csv").write_text("date,sku,qty\n1.1.2024,A,2\n1.1.2024,A,2\n")
    settings = CSV_SOURCE_SETTINGS.override({"source": {"drop_repeats": drop_repeats}})
    assert rows(
        RetailTables(spark, str(tmp_path), settings).daily_demand, "demand"
    ) == [(demand,)]


def test_large_csv_file_is_split_across_tasks(spark, tmp_path):
    lines = "".join(f'1.1.2024,A,{n},"say ""hi"", {n}",9" pie\r\n' for n in range(5000))
    (tmp_path / "sales.csv").write_text(f"\ufeffdate,sku,qty,name,category\r\n{lines}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    sales_df = RetailTables(session, str(tmp_path), CSV_SOURCE_SETTINGS).clean(SALES)
    assert len(sales_df.inputFiles()) > 5
    expected = [(n, f'say "hi", {n}', '9" pie') for n in range(5000)]
    assert rows(sales_df, "quantity", "name", "category") == expected


def test_quarantines_malformed_records_and_rejects_mismatched_csv_headers(
    spark, tmp_path
):
    parts_dir = tmp_path / "sales.csv"
    rejected_dir = tmp_path / "rejected"
    parts_dir.mkdir()
    settings = CSV_SOURCE_SETTINGS.override(
        {"source": {"rejected_dir": str(rejected_dir)}}
    )
    (parts_dir / "a.csv").write_text("date,sku,quantity,amount\n1.1.2024,A,2,200\n")
    (parts_dir / "b.csv").write_text(
        "date,sku,quantity,amount\n1.1.2024,A,3,300\n1.1.2024,A,1,5,150\n"
    )
    assert rows(
        RetailTables(spark, str(tmp_path), settings).daily_demand, "demand"
    ) == [(5,)]
    [rejected_row] = spark.read.parquet(f"{rejected_dir}/*").collect()
    assert rejected_row.file.endswith("b.csv") and rejected_row.fields == [
        "1.1.2024",
        "A",
        "1",
        "5",
        "150",
    ]

    (parts_dir / "c.csv").write_text("date,sku,amount,quantity\n2.1.2024,A,200,2\n")
    with pytest.raises(InputError, match="different headers"):
        RetailTables(spark, str(tmp_path), settings).raw(SALES)
