"""Round trips of the detail sinks, the CSV scans and the exported report."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from salesmix.schemas import DETAIL_SCHEMA, declared_schema
from salesmix.sources import files, report_csv

from conftest import normalized


def _odd_detail(spark):
    # Made-up detail rows with text that trips CSV writers.
    rows = [
        ("o,1", 1, "p\"1", " s1 ", "livros", "books, \"used\"", "delivered", dt.datetime(2021, 1, 2, 3, 4, 5),
         10.5, None, 1, 10.5, 10.5, dt.date(2021, 1, 2)),
        ("o2", None, "p2", "", "cama\nmesa", "bed & bath", None, None, -5.0, 0.0, 1, -5.0, -5.0, None),
        ("01001", 3, "p3", None, "x", "x", "CANCELED", dt.datetime(2023, 12, 31, 23, 59, 59),
         1e-3, 12345678.9, 1, 1e-3, 12345678.901, dt.date(2023, 12, 31)),
    ]
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_detail_round_trip_and_replacement(spark, scratch, fmt):
    detail = _odd_detail(spark)
    path = str(scratch / "detail")
    files.write_detail(detail, path, fmt, num_files=2)
    back = files.read_detail(spark, path, fmt)
    assert back.schema == DETAIL_SCHEMA
    assert normalized(back.collect()) == normalized(detail.collect())
    files.write_detail(detail.limit(1), path, fmt)
    assert files.read_detail(spark, path, fmt).count() == 1


def test_csv_writes_one_header_per_file(spark, scratch):
    path = str(scratch / "detail")
    files.write_detail(_odd_detail(spark), path, "csv", num_files=3)
    parts = glob.glob(f"{path}/part-*")
    for part in parts:
        text = open(part, encoding="utf-8").read()
        if text:
            assert text.startswith("order_id,order_item_id,")
            assert text.count("order_id,order_item_id,") == 1


def test_scan_declared_keeps_text_and_nulls_bad_numbers(spark, scratch):
    # Made-up raw lines written as backslash-escaped CSV.
    path = scratch / "items"
    path.mkdir()
    (path / "part-0.csv").write_text(
        'a,b,c,d,e,f,g\n'
        'o1, 2,p1,s1,"",85.53,x\n'
        'o2,1.0,p2,,  ,abc,"3,50"\n'
        '"o\\"3",01,p3,s3,2021-01-01, 1e3 ,\n',
        encoding="utf-8",
    )
    df = files.scan_csv_declared(spark, str(path), declared_schema("ods_order_items"))
    rows = df.collect()
    assert [tuple(r) for r in rows] == [
        ("o1", 2, "p1", "s1", "", 85.53, None),
        ("o2", None, "p2", None, "  ", None, None),
        ('o"3', 1, "p3", "s3", "2021-01-01", 1000.0, None),
    ]


def test_scan_inferred_reads_multiline_and_doubled_quotes(spark, scratch):
    path = scratch / "reviews.csv"
    # Made-up review text with a doubled quote and a line break inside quotes.
    path.write_text('id,score,msg\nr1,5,"bom ""muito"" bom"\nr2,4,"linha\r\noutra"\n', encoding="utf-8")
    df = files.scan_csv_inferred(spark, str(path))
    assert dict(df.dtypes)["score"] == "int"
    assert [r.msg for r in df.orderBy("id").collect()] == ['bom "muito" bom', "linha\r\noutra"]


def _report(spark):
    # Made-up report rows with names that need quoting or keep their spaces.
    rows = [
        ("home, garden", 3, 50.0, 52.0, 2, 2, 50.0, 50.0, 1, "核心类目"),
        ("sapato_fino ", 1, 20.0, 22.5, 1, 1, 16.67, 20.0, 2, "核心类目"),
        ('say "hi"', 1, 10.0, 10.5, 1, 1, 16.67, 10.0, 12, "辅助类目"),
        (" lar", 1, 20.0, 24.0, 1, 1, 16.67, 20.0, 31, "弱势类目"),
    ]
    return spark.createDataFrame(
        rows,
        "category_name_en string, sales_quantity bigint, sales_amount double, sales_amount_with_freight double, "
        "order_count bigint, product_count bigint, quantity_ratio double, sales_amount_ratio double, "
        "sales_amount_rank int, category_type string",
    )


def test_export_one_file_with_bom_in_rank_order(spark, scratch):
    path = str(scratch / "export")
    report_csv.export_report_csv(_report(spark), path)
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 1
    raw = open(parts[0], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbf")
    lines = raw.decode("utf-8-sig").splitlines()
    assert lines[0] == ",".join(report_csv.EXPORT_COLUMNS)
    assert [line.split(",")[-2] for line in lines[1:]] == ["1", "2", "12", "31"]
    back = report_csv.read_export(spark, path)
    got = {r.category_name_en: (r.sales_amount_rank, r.category_type_code) for r in back.collect()}
    assert got == {"home, garden": (1, "core"), "sapato_fino ": (2, "core"), 'say "hi"': (12, "support"),
                   " lar": (31, "weak")}
    # a second export replaces the first
    report_csv.export_report_csv(_report(spark).where("sales_amount_rank = 1"), path)
    assert report_csv.read_export(spark, path).count() == 1


def test_export_of_empty_report_fails_and_writes_nothing(spark, scratch):
    path = scratch / "export"
    with pytest.raises(report_csv.EmptyReportError):
        report_csv.export_report_csv(_report(spark).where("false"), str(path))
    assert not path.exists()


def test_load_report_decodes_and_coerces(spark, scratch):
    path = scratch / "report.csv"
    # Made-up export with an unknown code, a NULL code and junk in number columns.
    path.write_bytes(
        "﻿category_name_en,sales_quantity,sales_amount,sales_amount_rank,category_type_code\n"
        "books,3,50.0,1,core\n"
        "games,x,1e3,2,Core\n"
        "toys, 7 ,n/a,3,\n"
        "lar,,NaN,4,weak\n".encode("utf-8")
    )
    rows = report_csv.load_report_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [
        ("books", 3.0, 50.0, 1.0, "core", "核心类目"),
        ("games", None, 1000.0, 2.0, "Core", "Core"),
        ("toys", 7.0, None, 3.0, None, None),
        ("lar", None, None, 4.0, "weak", "弱势类目"),
    ]


def test_load_missing_report_is_empty(spark, scratch):
    df = report_csv.load_report_csv(spark, str(scratch / "nowhere.csv"))
    assert df.count() == 0
    assert df.columns == [f.name for f in report_csv.LOADED_SCHEMA.fields]


def test_coerce_leaves_absent_columns_absent(spark):
    df = spark.createDataFrame([("a", " 1.5 ", "z")], "category_name_en string, sales_amount string, note string")
    out = report_csv.coerce_report_numbers(df)
    assert out.columns == ["category_name_en", "sales_amount", "note"]
    assert tuple(out.collect()[0]) == ("a", 1.5, "z")
    assert dict(out.dtypes)["sales_amount"] == "double"
