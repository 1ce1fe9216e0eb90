"""Exact token counts for every context limit from one length histogram."""

from __future__ import annotations

from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import RANKS_FILE, SPLIT_PATTERN, read_ranks
from tickwise.llm.common import read_texts, tokenizer_file, with_text_columns, write_table

#: Lengths are summed in blocks of this many, so no task holds the whole histogram.
BLOCK = 4096


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def encoded_lengths(df: DataFrame, ranks_path: str, column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the encoded length of a text; null and empty texts have 0."""

    def compute(texts: list[bytes]) -> list[list]:
        encode = _tokenizer(ranks_path).encode_ordinary
        return [[len(encode(text.decode())) for text in texts]]

    return with_text_columns(df, column, "n_tokens bigint", compute)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each encoded length that occurs, with running sums from both ends.

    ``documents`` have exactly ``n_tokens``; ``documents_up_to`` at most that
    many, and ``share_up_to`` is their share, so the q-quantile is the first
    length whose share reaches q. ``documents_over`` are longer and would be
    cut at this context limit; ``tokens_within`` is what all documents add up
    to when each is cut there. Rows without a length are left out; an empty
    input gives an empty histogram.
    """
    # The histogram is small and read twice; the texts behind it are encoded once.
    counts = write_table(lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-counts")
    counts = (
        counts.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(before), F.lit(0)).alias("documents_before"),
            F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
            F.sum("d").over(Window.partitionBy()).alias("all_documents"),
        )
    )
    within = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    up_to = F.col("documents_before") + F.sum("documents").over(within)
    tokens_up_to = F.col("tokens_before") + F.sum("tokens").over(within)
    over = F.col("all_documents") - F.col("documents_up_to")
    return (
        counts.join(blocks, "block")
        .withColumn("documents_up_to", up_to)
        .withColumn("tokens_up_to", tokens_up_to)
        .select(
            "n_tokens",
            "documents",
            "documents_up_to",
            over.alias("documents_over"),
            (F.col("documents_up_to") / F.col("all_documents")).alias("share_up_to"),
            (F.col("tokens_up_to") + F.col("n_tokens") * over).alias("tokens_within"),
        )
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents cut and tokens left at given context limits, from the histogram alone."""
    rows = F.explode(F.array(*[F.lit(x).cast("bigint") for x in limits])).alias("context_limit")
    return (
        histogram.select("n_tokens", "documents", rows)
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("documents")).otherwise(0)).alias("documents_over"),
            F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("tokens_within"),
        )
    )


def corpus_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token budget of the corpus at every context limit, to plan sequence lengths."""
    path = tokenizer_file(RANKS_FILE, tokenizer_dir)
    return length_histogram(encoded_lengths(read_texts(spark, data_dir, "documents", "doc_id"), path).select("n_tokens"))
