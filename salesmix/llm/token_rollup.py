"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger holds what each document adds to the totals.  A batch of changes writes signed rows to it: a document that
comes is added, one that goes is taken back, and a revised one is taken back and added anew.  Totals are sums of signed
rows, so they never need a full recount, and partial sums of batches can be added in any order.

A batch takes effect when one small row, naming the batch and the folder of its rows, is appended to the list of
commits.  Only the first commit of a batch counts: running a batch again, also after a failure half way, changes
nothing.  Batches are to be committed one after another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmix.llm.storage import stored
from salesmix.llm.tokens import steps, word_tokenizer

KEYS = ("source", "lang", "version")
LEDGER = "document long, source string, lang string, version string, documents long, tokens long"
TOTALS = "source string, lang string, version string, documents long, tokens long"
COMMITS = "batch string, folder string, committed_at timestamp"


def token_counts(documents: DataFrame, definition: str, version: str, id_column: str = "doc_id") -> DataFrame:
    """document, source, lang, version and tokens (of the whole text; 0 for a missing one) for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            for part in steps(batch, "text"):
                _, offsets = tokenizer.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(np.diff(offsets))], ["document", "source", "lang", "tokens"])

    rows = documents.select(F.col(id_column).cast("long").alias("document"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    counted = rows.mapInArrow(run, "document long, source string, lang string, tokens long")
    return counted.select("document", "source", "lang", F.lit(version).alias("version"), "tokens")


class TokenRollup:
    """The ledger and the totals under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self) -> list[str]:
        """Folders of the batches that count, one small row per batch."""
        try:
            rows = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        first = rows.groupBy("batch").agg(F.min_by("folder", F.struct("committed_at", "folder")).alias("folder"))
        return sorted(row.folder for row in first.collect())

    def _read(self, kind: str, schema: str) -> DataFrame:
        folders = self._commits()
        paths = [f"{self.folder}/{folder}/{kind}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """What each document adds to the totals now: a row per document and version."""
        rows = self._read("ledger", LEDGER)
        return rows.groupBy("document", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")

    def totals(self) -> DataFrame:
        """documents and tokens by source, language and version; groups without documents are left out."""
        sums = self._read("totals", TOTALS).groupBy(*KEYS)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")

    def commit(self, batch: str, counts: DataFrame, deleted: DataFrame | None = None) -> bool:
        """Apply a batch once; False if it was committed before.

        ``counts`` has a row for each new or revised document and version, as ``token_counts`` returns; of repeated
        rows for one document and version, the one with the most tokens (then the greatest source and language)
        counts.  ``deleted`` has the documents that go, in a column ``document``, with all their versions; it is
        ignored for documents that ``counts`` also has.  Missing sources and languages form groups of their own.
        Each row without a document id counts, but can't be revised or deleted later.
        """
        try:
            done = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits").where(F.col("batch") == batch)
            if not done.isEmpty():
                return False
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        counts = stored(counts, "token-counts")  # texts are encoded once, however often their counts are needed
        folder = f"batches/{uuid.uuid4().hex}"
        one = F.lit(1).cast("long").alias("documents")
        known = counts.where("document is not null").groupBy("document", "version").agg(F.max(F.struct("tokens", "source", "lang")).alias("row"))
        new = known.select("document", "row.source", "row.lang", "version", one, "row.tokens").unionByName(
            counts.where("document is null").select("document", "source", "lang", "version", one, "tokens")
        )
        signed = new
        if self._commits():
            old = self.current()
            again = new.select("document", "version")
            back = old.join(again, ["document", "version"], "left_semi")
            if deleted is not None:
                gone = deleted.select("document").distinct().join(counts.select("document"), "document", "left_anti")
                back = back.unionByName(old.join(gone, "document", "left_semi"))
            signed = new.unionByName(back.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")}))
        signed.write.parquet(f"{self.folder}/{folder}/ledger")
        written = self.spark.read.schema(LEDGER).parquet(f"{self.folder}/{folder}/ledger")
        sums = written.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{self.folder}/{folder}/totals")
        entry = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(folder).alias("folder"), F.current_timestamp().alias("committed_at"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True
