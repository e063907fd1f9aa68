"""One job per operator of this package, over a folder of tables.

Each takes a session and the folder that holds ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmix.llm import (
    byte_bpe, inner_products, lexical, line_dedup, mixing, neighbours, packing, quality, repetition, simhash, token_files, token_rollup,
    toxicity,
)
from salesmix.llm.tokens import definition_text
from salesmix.session import new_work_dir

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.tiktoken"

#: Ids that end a document in packed sequences and in token files.
PACKED_END, FILED_END = 2, 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> F.Column:
    """Documents that classifiers don't learn from: one part of several by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def labelled(documents: DataFrame, labels: DataFrame, label: str, parts: int, part: int, most: int) -> DataFrame:
    """doc_id, text and label of up to ``most`` labelled documents that may be learnt from, chosen by a hash of their ids.

    They are chosen by id alone, so no texts are shuffled, and the chosen ids are few enough to broadcast.  Documents
    without a text and ids that occur more than once are left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isin(0, 1) & ~_held_out(parts, part))
    texts = documents.select("doc_id", "text").where("text is not null")
    single = texts.select("doc_id").join(known, "doc_id").groupBy("doc_id").agg(F.min("label").alias("label"), F.count("*").alias("n"))
    chosen = single.where("n = 1").drop("n").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return texts.join(F.broadcast(chosen), "doc_id")


def with_quality(documents: DataFrame, labels: DataFrame, name: str = "score", most: int = 4000) -> DataFrame:
    """``documents`` with a quality score learnt from up to ``most`` labelled ones among them."""
    return quality.score(documents, quality.learn(labelled(documents, labels, "quality", 3, 1, most), most=most), name=name)


def with_toxicity(documents: DataFrame, labels: DataFrame, name: str = "score", most: int = 3000) -> DataFrame:
    """``documents`` with a toxicity score learnt from up to ``most`` labelled ones among them."""
    return toxicity.score(documents, toxicity.learn(labelled(documents, labels, "toxic", 5, 0, most), most=most), name=name)


def _predictions(scored: DataFrame, parts: int, part: int) -> DataFrame:
    return scored.select("doc_id", _held_out(parts, part).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and which of them repeat earlier lines."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 ids, with a checksum of its ids."""
    packed = packing.pack(_table(spark, tables_dir, "documents"), definition_text(None, WORD_BPE), PACKED_END)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, checksums of its byte-level ids and of the text decoded from them."""
    ranks = byte_bpe.load_ranks(byte_bpe.ranks_file(None, BYTE_BPE))
    coded = byte_bpe.round_trip(_table(spark, tables_dir, "documents"), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), "id % 100 = 0")


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector."""
    return inner_products.top_products(_table(spark, tables_dir, "embeddings"), "id % 50 = 0")


def filed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what the token files written for all documents hold of it."""
    folder = new_work_dir(spark, "token-files")
    files = token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, definition_text(None, WORD_BPE), FILED_END)
    return token_files.read_token_files(spark, files)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality score, and whether its label, if any, was held out."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _predictions(with_quality(documents, _table(spark, tables_dir, "labels")), 3, 1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity score, and whether its label, if any, was held out."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _predictions(with_toxicity(documents, _table(spark, tables_dir, "labels")), 5, 0)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after all documents came in as one batch."""
    rollup = token_rollup.TokenRollup(spark, new_work_dir(spark, "token-rollup"))
    counts = token_rollup.token_counts(_table(spark, tables_dir, "documents"), definition_text(None, WORD_BPE), WORD_BPE)
    rollup.commit("documents", counts)
    return rollup.totals()


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words a mix takes of it in which sources weigh 5, 2 and 1 in turn."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, to find where its text or vocabulary turns up."""
    return lexical.ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = repetition.periodic_runs(documents)
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest_run.start", "longest_run.length", "longest_run.period",
        F.expr("1000 * longest_run.length div longest_run.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
