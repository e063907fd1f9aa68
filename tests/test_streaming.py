"""Streams over arriving files: results equal the batch jobs across restarts and replays."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from salesmix.jobs import storage
from salesmix.sources.raw import read_table
from salesmix.streaming import delivery_stream

from conftest import normalized


def _split(df, folder: Path, parts: int) -> list[Path]:
    """Write ``df`` as ``parts`` Parquet files in a staging folder, one file per part."""
    staging = folder / "staging"
    df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts).repartition(parts, "_part").drop("_part") \
        .write.parquet(str(staging))
    return sorted(staging.glob("part-*.parquet"))


def _arrive(files: list[Path], inbox: Path) -> None:
    inbox.mkdir(exist_ok=True)
    for f in files:
        os.link(f, inbox / f.name)


def _drop_last_commit(checkpoint: Path) -> None:
    """Forget that the last batch finished, as if the job died before committing it."""
    commits = sorted((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    sidecar = last.with_name(f".{last.name}.crc")
    if sidecar.exists():
        sidecar.unlink()


def test_landing_stream_survives_restart(spark, data_root, scratch):
    tables = str(data_root / "sf0.1")
    archives = read_table(spark, tables, "delivery_archives")
    landed = read_table(spark, tables, "landed_files")
    files = _split(archives, scratch, 3)
    inbox, state, ck = scratch / "inbox", str(scratch / "state"), scratch / "ck"

    def run():
        stream = delivery_stream.read_archive_stream(spark, str(inbox), 1)
        delivery_stream.start_landing_stream(stream, landed, str(scratch / "raw"), state, str(ck)).awaitTermination()

    _arrive(files[:2], inbox)
    run()
    _drop_last_commit(ck)
    _arrive(files[2:], inbox)
    run()
    got = normalized(delivery_stream.landed_files(spark, state).collect())
    batch = storage.land_raw_tables(spark, tables).where("status = 'landed'").select("delivery_id", "file_name", "records")
    assert got == normalized(batch.collect())
    reported = {r.delivery_id: r.missing_files for r in delivery_stream.incomplete_archives(spark, state).collect()}
    expected = {}
    for r in storage.validate_deliveries(spark, tables).collect():
        expected.setdefault(r.delivery_id, []).append(r.missing_file)
    assert reported == {k: sorted(v) for k, v in expected.items()}
    assert reported
