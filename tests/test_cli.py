"""The command line runs a job in its own session and stops it, also when the job fails."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import zipfile
from pathlib import Path

import pyarrow.parquet as pq

ROOT = Path(__file__).resolve().parents[1]


def _run(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": str(ROOT)}
    return subprocess.run(
        [sys.executable, "-m", "salesmix.cli", "--master", "local[2]", *args],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600,
    )


def test_detail_and_export_commands(data_root, scratch):
    tables = str(data_root / "sf0.001")
    detail = _run("detail", "--tables", tables, "--output", str(scratch / "detail"), "--format", "csv", "--files", "2")
    assert detail.returncode == 0, detail.stderr[-2000:]
    parts = glob.glob(str(scratch / "detail" / "part-*.csv"))
    assert len(parts) == 2
    export = _run("export", "--tables", tables, "--output", str(scratch / "export"))
    assert export.returncode == 0, export.stderr[-2000:]
    (part,) = glob.glob(str(scratch / "export" / "part-*.csv"))
    assert Path(part).read_bytes().startswith(b"\xef\xbb\xbfcategory_name_en,")


def test_refresh_and_rebuild_commands(data_root, scratch):
    archives = pq.read_table(data_root / "sf0.001" / "export_archives.parquet").to_pylist()
    for archive in archives:
        (scratch / f"{archive['delivery_id']}.zip").write_bytes(archive["content"])
    refresh = _run("refresh", "--archives", str(scratch), "--database", "sales", "--location", str(scratch / "refreshed"))
    assert refresh.returncode == 0, refresh.stderr[-2000:]
    reported = [a["delivery_id"] for a in archives if a["delivery_id"] in refresh.stdout]
    assert reported
    exports = scratch / "exports"
    exports.mkdir()
    with zipfile.ZipFile(scratch / f"{reported[0]}.zip") as archive:
        for path in archive.namelist():
            if path.endswith(".csv"):
                (exports / path.rsplit("/", 1)[-1]).write_bytes(archive.read(path))
    rebuild = _run("rebuild", "--tables", str(exports), "--database", "sales", "--location", str(scratch / "rebuilt"), "--format", "csv")
    assert rebuild.returncode == 0, rebuild.stderr[-2000:]
    assert glob.glob(str(scratch / "rebuilt" / "ads_category_sales_ratio" / "part-*"))


def test_failing_command_exits_with_error(scratch):
    failed = _run("detail", "--tables", str(scratch / "no-such-folder"), "--output", str(scratch / "out"))
    assert failed.returncode != 0
    assert not (scratch / "out").exists()
