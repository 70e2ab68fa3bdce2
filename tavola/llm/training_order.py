"""Token sequences in a random but reproducible order, as files a training run reads in sequence.

Texts are tokenized, joined with an end-of-text token and cut into sequences of one length. A
keyed permutation gives every sequence its slot in the training order without sorting by random
numbers: a Feistel network permutes a power of two, and numbers that fall outside the actual
range go through it again until they land inside. Slot n starts at byte n times the stride, so a run
can resume anywhere. The same key gives the same order as long as Spark splits the input in the
same way, since texts are packed into sequences where they are read.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value
from tavola.llm.bpe import WORDS
from tavola.session import scratch_path

ship_by_value(__name__)

END_OF_TEXT = 50256
ROUNDS = 4
WRITES = 2
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Each number's place in a permutation of 0 .. count - 1 that ``key`` picks."""
    half = max((max(count - 1, 1).bit_length() + 1) // 2, 1)
    mask, out = np.uint64((1 << half) - 1), numbers.astype(np.uint64)
    seeds = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for seed in seeds:
            mixed = (right + seed) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, length: int, ranks_path: str | None = None) -> DataFrame:
    """Sequences of ``length`` tokens, two little-endian bytes each: ``part, number, tokens``.

    Every text is followed by an end-of-text token. Sequences continue from text to text within
    a partition, and the last of a partition is filled up with end-of-text tokens. Null texts
    count as empty. ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    content = Path(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.value.splitlines())}
        coder = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        number, rest = 0, np.empty(0, "<u2")
        for batch in batches:
            parts = batch.column("part").to_pylist()
            for start in range(0, len(batch), 256):
                texts = batch.column("text").slice(start, 256).to_pylist()
                rest = np.concatenate([rest, *(np.array([*coder.encode_ordinary(t or ""), END_OF_TEXT], "<u2") for t in texts)])
                full = len(rest) // length
                rows = [row.tobytes() for row in rest[:full * length].reshape(full, length)]
                yield pa.record_batch({"part": pa.array(parts[:1] * full, pa.int32()), "number": pa.array(range(number, number + full), pa.int64()),
                                       "tokens": pa.array(rows, pa.binary())})
                number, rest = number + full, rest[full * length:]
        if len(rest):
            last = np.append(rest, np.full(length - len(rest), END_OF_TEXT, "<u2"))
            yield pa.record_batch({"part": pa.array(parts[:1], pa.int32()), "number": pa.array([number], pa.int64()),
                                   "tokens": pa.array([last.tobytes()], pa.binary())})

    return docs.select(F.spark_partition_id().alias("part"), "text").mapInArrow(cut, "part int, number long, tokens binary")


def in_training_order(docs: DataFrame, length: int = 2048, per_shard: int = 4096, key: int = 1) -> DataFrame:
    """All sequences by slot: ``slot, shard, tokens``, range-partitioned by shard and sorted.

    The sequences are written once to the shared folder, since their number must be known
    before any of them has a slot. Every shard but the last has ``per_shard`` sequences.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sequences")
    token_sequences(docs, length).write.option("compression", "zstd").parquet(path)
    sequences = spark.read.parquet(path)
    sizes = sequences.groupBy("part").agg(F.count("*").alias("size"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    @F.pandas_udf("bigint")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(slots(numbers.to_numpy(), total, key))

    placed = sequences.join(F.broadcast(before), "part").select(slot(F.col("before") + F.col("number")).alias("slot"), "tokens")
    shards = max(-(-total // per_shard), 1)
    return (placed.select("slot", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"), "tokens")
            .repartitionByRange(min(shards, 10_000), "shard").sortWithinPartitions("shard", "slot"))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard as one file of fixed-length records below ``path/shard=N``.

    A record is a sequence's tokens and one newline byte, so record n of a shard starts at
    byte n times (2 * length + 1). Spark commits the files, so lost tasks leave no halves.

    The shards are written in two turns, and Spark drops what it shuffled after each. So never more than half
    of the sequences lie on disk as shuffled data, beside the stored sequences and the shards.
    """
    spark = ordered.sparkSession
    records = ordered.select("shard", F.col("tokens").cast("string").alias("value"))
    dropping = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        for turn in range(WRITES):
            mode = "append" if turn else "errorifexists"
            records.where(F.col("shard") % WRITES == turn).write.mode(mode).partitionBy("shard").text(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, dropping)


def read_shards(spark: SparkSession, path: str, length: int = 2048, per_shard: int = 4096) -> DataFrame:
    """The records of all shard files below ``path``: ``slot, shard, tokens``, in order within a shard."""
    stride = 2 * length + 1
    shard = F.regexp_extract("path", "/shard=([0-9]+)/[^/]*$", 1).cast("int")  # without files there is no partition column
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("length", "content", shard.alias("shard"))
    numbers = F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1)
    # The outer transform holds the content once; read as a column, it would be copied for every record.
    records = F.flatten(F.transform(F.array("content"), lambda content: F.transform(numbers, lambda n: F.struct(
        (F.col("shard").cast("long") * per_shard + n).alias("slot"), F.substring(content, n * stride + 1, F.lit(2 * length)).alias("tokens")))))
    return files.select("shard", F.inline(records)).select("slot", "shard", "tokens")


def read_records(content: bytes, length: int) -> np.ndarray:
    """The sequences of a shard file, or of any run of whole records, as rows of token ids."""
    return np.frombuffer(content, np.dtype([("tokens", "<u2", length), ("end", "u1")]))["tokens"]
