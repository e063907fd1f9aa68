"""Archive jobs on the given tables against a plain Python reading of the same ZIPs."""

from __future__ import annotations

import io
import zipfile

import duckdb
import pytest
from hypothesis import given

from salesmix.jobs import storage
from salesmix.schemas import REQUIRED_DATASET_FILES


def reference_records(data: bytes) -> list[str]:
    """Split at LF outside double quotes, one character at a time; drop a BOM and each record's CR."""
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    text = data.decode("utf-8", errors="replace")
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "\n" and not quoted:
            rec = "".join(cur)
            out.append(rec[:-1] if rec.endswith("\r") else rec)
            cur = []
        else:
            cur.append(ch)
    if cur:
        rec = "".join(cur)
        out.append(rec[:-1] if rec.endswith("\r") else rec)
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1"])
def test_archive_jobs_match_plain_reading(spark, data_root, table_set):
    tables = data_root / table_set
    con = duckdb.connect()
    archives = con.execute(f"SELECT delivery_id, content FROM '{tables}/delivery_archives.parquet'").fetchall()
    landed = set(con.execute(f"SELECT delivery_id, file_name FROM '{tables}/landed_files.parquet'").fetchall())
    names, records, missing = set(), [], set()
    for delivery_id, content in archives:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            present = set()
            for info in z.infolist():
                if info.is_dir() or not info.filename.endswith(".csv"):
                    continue
                base = info.filename.split("/")[-1]
                present.add(base)
                names.add((delivery_id, base))
                for no, rec in enumerate(reference_records(z.read(info))):
                    records.append((delivery_id, info.filename, base, no, rec))
        missing |= {(delivery_id, n) for n in REQUIRED_DATASET_FILES if n not in present}
    path = str(tables)
    assert {tuple(r) for r in storage.dataset_file_names(spark, path).collect()} == names
    assert {tuple(r) for r in storage.validate_deliveries(spark, path).collect()} == missing
    assert {tuple(r) for r in storage.skip_ingested(spark, path).collect()} == names - landed
    assert sorted(tuple(r) for r in storage.ingest_delivery_archives(spark, path).collect()) == sorted(records)
