"""Prepares a table of documents for training a language model.

The stages run in order, each on what the one before it kept: toxic documents go, repeated
lines go, one document of each group of near copies stays, documents that hold passages of the
benchmark go, and the rest is encoded as token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import bpe, contamination, lines, simhash
from tavola.llm.joins import broadcast_if_few, unused_name
from tavola.llm.queries import TOXIC_FROM, corpus_table, toxicity_of
from tavola.session import materialize, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return docs.where(toxicity_of(docs, corpus_table(spark, sf_dir, "labels")) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those of which nothing is left go."""
    cleaned = lines.drop_repeated_lines(docs)
    return (cleaned.where("lines_removed = 0 or trim(text) <> ''")
            .select(*[F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col(c)).cast("long").alias(c) if c == "n_chars"
                      else F.col(f"`{c}`") for c in docs.columns]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(broadcast_if_few(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = contamination.find_passages(docs, corpus_table(spark, sf_dir, "benchmark")).where(F.size("spans") > 0)
    name = unused_name(docs, "found")
    found = materialize(found.select(F.struct("doc_id", "text_hash").alias(name)).distinct())
    same = F.col("doc_id").eqNullSafe(F.col(f"{name}.doc_id")) & (F.xxhash64("text") == F.col(f"{name}.text_hash"))
    return docs.join(broadcast_if_few(found), same, "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (four little-endian bytes each), and whether they decode to its text."""
    vocabulary = bpe.load_vocabulary(spark)
    coded = docs.select("doc_id", bpe.encode_and_check(vocabulary).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids", "coded.lossless")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``.

    Each stage's result is written as Parquet to the folder that the cluster shares and read
    again, so a lost executor repeats no earlier stage.
    """
    docs, folder = corpus_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
