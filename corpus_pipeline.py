"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder of tables, and returns a
DataFrame.  ``run`` stores what each stage returns and gives it to the next.  All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmix.llm import jobs
from salesmix.llm.line_dedup import without_repeated_lines
from salesmix.llm.packing import pack
from salesmix.llm.simhash import near_duplicates
from salesmix.llm.storage import stored, unused
from salesmix.llm.tokens import definition_text


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose quality score is below one half.

    Each row is judged by its own text, repeated ones too.  Missing and very short texts get the share of good ones among
    the labelled documents, so they stay where most of those are good.
    """
    name = unused(docs, "score")
    scored = jobs.with_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), name)
    return scored.where(F.col(name) >= 0.5).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents.

    Each row is judged by its own text, repeated ones too.  Missing and empty texts hold nothing toxic and stay.
    """
    name = unused(docs, "score")
    scored = jobs.with_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), name)
    return scored.where(F.col(name) < 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents that have nothing else; n_chars follows the text."""
    kept = without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and all documents without an id.

    Which document comes first is told by ids, so those without one are not compared.
    """
    known = docs.where("doc_id is not null")
    first = near_duplicates(known).where("doc_id = component_id").select("doc_id")
    return known.join(first, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 token ids.

    Every row is packed, repeated ones too; a missing or empty text is just the id that ends a document.
    """
    return pack(docs, definition_text(None, jobs.WORD_BPE), jobs.PACKED_END)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
