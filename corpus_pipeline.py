"""Prepare a document table for training: filter, deduplicate, decontaminate, tokenise.

Every stage takes the documents that the one before it kept and returns a
frame of the same columns; only the last returns token ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, contamination, jaccard, line_dedup, toxicity
from tickwise.llm.common import tokenizer_file, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model of the data folder doesn't reject."""
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_folder(spark, data_dir))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated lines; documents with nothing else go, those that were empty before stay."""
    cut = line_dedup.remove_repeated_lines(docs)
    cut = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text. Of rows equal in both, one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard.find_near_copies(rows, "_row").groupBy("_row", "component_id").agg(F.count("*").alias("copies"))
    groups = write_table(groups.join(rows.select("_row", "doc_id").distinct(), "_row"), "near-copy-groups")
    firsts = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"), F.count("*").alias("members"))
    later = groups.join(firsts.where("members > 1"), "component_id").where("_row != first._row").select("_row")
    kept = rows.join(later, "_row", "left_anti")
    # Only texts that stand there more than once are shuffled.
    repeated = groups.where("copies > 1").select("_row")
    one_of_each = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.join(repeated, "_row", "left_anti").unionAll(one_of_each).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return contamination.find_contamination(docs, benchmark).where("n_hit = 0").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    encoded = bpe.encode_and_decode(docs, tokenizer_file(bpe.RANKS_FILE))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("round_trip", same).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is written before the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
