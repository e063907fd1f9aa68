"""Delivered archives built in the test: listing, validation, unpacking and landing."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import warnings
import zipfile
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from salesmix.plans import landing
from salesmix.plans.landing import land_deliveries, landed_records
from salesmix.schemas import REQUIRED_DATASET_FILES

# Made-up member text: BOM, CRLF, a quoted field with a line break and doubled quotes.
TRICKY = '﻿id,name,value,note\r\n01001,item 0,5,"say ""hi"",\r\nthere"\r\n2,item 1,,plain\r\n'


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def _archives(spark):
    full = {f"dados/brutos/{n}": "id,name\n1,a\n" for n in REQUIRED_DATASET_FILES}
    full["dados/brutos/orders_dataset.csv"] = TRICKY
    full["readme.txt"] = "not data"
    full["__MACOSX/._orders_dataset.csv"] = "x\n"
    full["dados/ORDERS_DATASET.CSV"] = "y\n"
    full["dados/orders_dataset.csv.bak"] = "z\n"
    missing = {f"export/{n}": "h\n" for n in REQUIRED_DATASET_FILES if n != "sellers_dataset.csv"}
    missing["export/empty/customers_dataset.csv"] = ""
    rows = [
        ("d1", "a.zip", dt.datetime(2021, 1, 1), _zip(full)),
        ("d2", "b.zip", dt.datetime(2021, 2, 1), _zip(missing)),
    ]
    return spark.createDataFrame(rows, "delivery_id string, archive_name string, received_at timestamp, content binary")


def test_landing_lands_complete_archives_once(spark, scratch):
    archives = _archives(spark)
    landed = spark.createDataFrame([("d1", "geolocation_dataset.csv", dt.datetime(2021, 1, 1))],
                                   "delivery_id string, file_name string, landed_at timestamp")
    base = str(scratch / "raw")
    report = {(r.delivery_id, r.file_name): (r.status, r.records, r.table_name)
              for r in land_deliveries(archives, landed, base).collect()}
    assert report[("d1", "orders_dataset.csv")] == ("landed", 2, "ods_orders")
    assert report[("d1", "geolocation_dataset.csv")][0] == "already_landed"
    assert report[("d2", "sellers_dataset.csv")][0] == "missing_source"
    assert all(v[0] == "missing_source" for k, v in report.items() if k[0] == "d2")
    orders = landed_records(spark, base, "ods_orders").orderBy("record_no").collect()
    assert [(r.delivery_id, r.header, r.record) for r in orders] == [
        ("d1", "id,name,value,note", '01001,item 0,5,"say ""hi"",\r\nthere"'), ("d1", "id,name,value,note", "2,item 1,,plain"),
    ]
    assert not (Path(base) / "table_name=ods_geolocation").exists()


def test_landing_again_replaces_a_file_even_by_an_empty_one(spark, scratch):
    nothing = spark.createDataFrame([], "delivery_id string, file_name string, landed_at timestamp")
    base = str(scratch / "raw")
    # Made-up exports of two deliveries, of which the first is sent again with other and with no customers.
    for customers, expected in (("id\n1\n2\n", ["1", "2"]), ("key\n3\n", ["3"]), ("", [])):
        members = {name: "id\n9\n" for name in REQUIRED_DATASET_FILES} | {"customers_dataset.csv": customers}
        archives = spark.createDataFrame([("d1", bytearray(_zip(members)))], "delivery_id string, content binary")
        land_deliveries(archives, nothing, base, overwrite=True)
        rows = landed_records(spark, base, "ods_customers").where("delivery_id = 'd1'").orderBy("record_no").collect()
        assert [r.record for r in rows] == expected and {r.header for r in rows} <= {"id", "key"}
        other = archives.withColumn("delivery_id", F.lit("d2"))
        assert land_deliveries(other, nothing, base).agg(F.sum("records")).first()[0] == 8 + len(expected)
    assert landed_records(spark, base, "ods_orders").count() == 2


def test_a_large_file_lands_through_several_tasks(spark, scratch, monkeypatch):
    # A made-up export with one long file.
    lines = "".join(f'{n},"{n * n}\n{n}"\n' for n in range(60_000))
    members = {name: "id\n" for name in REQUIRED_DATASET_FILES} | {"orders_dataset.csv": "id,text\n" + lines}
    archives = spark.createDataFrame([("d1", bytearray(_zip(members)))], "delivery_id string, content binary")
    monkeypatch.setattr(landing, "STRETCH", 10_000)
    nothing = spark.createDataFrame([], "delivery_id string, file_name string, landed_at timestamp")
    land_deliveries(archives, nothing, str(scratch / "raw"))
    assert len(list((scratch / "raw" / "table_name=ods_orders" / "delivery_id=d1").glob("part-*"))) > 1
    landed = landed_records(spark, str(scratch / "raw"), "ods_orders").orderBy("record_no").collect()
    assert [r.record for r in landed] == [f'{n},"{n * n}\n{n}"' for n in range(60_000)]


def test_strict_landing_fails_on_missing_source(spark, scratch):
    import pytest

    from salesmix.plans.landing import MissingSourceError

    landed = spark.createDataFrame([], "delivery_id string, file_name string, landed_at timestamp")
    with pytest.raises(MissingSourceError, match="d2: sellers_dataset.csv"):
        land_deliveries(_archives(spark), landed, str(scratch / "raw"), strict=True)
    assert not (scratch / "raw").exists()


def _zipped(members, kind=zipfile.ZIP_DEFLATED):
    """Bytes of a made-up archive with these (path, content) members."""
    out = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(out, "w", kind) as archive:
        warnings.simplefilter("ignore")  # a path may come twice
        for path, content in members:
            archive.writestr(path, content)
    return out.getvalue()
