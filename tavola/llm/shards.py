"""Deals documents to shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash of the document's id. A bucket that holds
more bytes than a shard may have is split on the next bit, and only such a bucket, until every
one fits. A document's shard is thus the shortest prefix of its hash whose bucket fits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.joins import dealt_anew
from tavola.session import materialize

START_ABOVE = 3
SPLITS_AT_ONCE = 10


def _wide_buckets(cells: DataFrame, start: int, max_bytes: int) -> DataFrame:
    """``root, prefix_<start>, wide``: the depth below ``start`` at which a bucket fits already, if one does.

    That happens where a few large texts make up most of the bytes. One row per bucket of depth
    ``start`` is summed up for every depth above it, so no task holds the whole directory.
    """
    narrow = f"prefix_{start}"
    above = (cells.groupBy("root", narrow).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"))
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(start - 1))))
             .withColumn("around", F.expr(f"shiftright({narrow}, {start} - depth)")))
    fit = (above.groupBy("root", "depth", "around").agg(F.sum("n_bytes").alias("b"), F.sum("n_rows").alias("r"))
           .where((F.col("b") <= max_bytes) | (F.col("r") == 1)).select("root", "depth", "around"))
    return above.join(dealt_anew(fit), ["root", "depth", "around"]).groupBy("root", narrow).agg(F.min("depth").alias("wide"))


def _directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """The buckets of ``rows`` (root, hash, n_bytes): ``root, cell, bits, prefix, fits``.

    A cell is a fine bucket; ``prefix`` and ``bits`` name the widest bucket around it that fits.
    """
    largest = rows.groupBy("root").agg(F.sum("n_bytes").alias("b")).agg(F.max("b")).first()[0]
    start = max(math.ceil(math.log2(max(largest / max_bytes, 1))) - START_ABOVE, 0)
    finest = start + SPLITS_AT_ONCE
    cells = rows.groupBy("root", F.shiftrightunsigned("hash", 64 - finest).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
    inside, bits = ["root"], F.lit(None).cast("int")
    for depth in range(start, finest + 1):
        name = f"prefix_{depth}"
        cells, inside = cells.withColumn(name, F.shiftright("cell", finest - depth)), [*inside, name]
        bucket = Window.partitionBy(*inside)
        fits = (F.sum("n_bytes").over(bucket) <= max_bytes) | (F.sum("n_rows").over(bucket) == 1)
        cells = cells.withColumn(f"fits_{depth}", fits)
        bits = F.coalesce(bits, F.when(F.col(f"fits_{depth}"), depth))
    if start:
        cells = cells.join(_wide_buckets(cells, start, max_bytes), ["root", f"prefix_{start}"], "left")
        bits = F.coalesce("wide", bits)
    return (cells.select("root", "cell", bits.alias("fit"))
            .select("root", "cell", F.col("fit").isNotNull().alias("fits"), F.coalesce("fit", F.lit(finest)).alias("bits"))
            .withColumn("prefix", F.when(F.col("bits") == 0, "").otherwise(F.lpad(F.bin(F.expr(f"shiftright(cell, {finest} - bits)")), F.col("bits"), "0")))
            .withColumn("finest", F.lit(finest)))


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's shard: ``key, n_bytes, shard``, where ``shard`` is a string of hash bits.

    No shard holds more than ``max_bytes`` of UTF-8 text, except one with a single text that is
    larger by itself. Null and empty texts have no bytes. Rows that share a key, or have none,
    share a shard as long as they fit; where they do not, each row's own number is hashed after
    the key's bits, so that copies of one key spread too. Such shards have a dot in the name.
    """
    rows = materialize(docs.select(key, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                                   F.xxhash64(key).alias("hash"), F.monotonically_increasing_id().alias("row")))
    left, placed, turn = rows.withColumn("root", F.lit("")), None, 0
    while not left.isEmpty():
        directory = materialize(_directory(left, max_bytes))
        finest = directory.select("finest").first()[0]
        found = (left.withColumn("cell", F.shiftrightunsigned("hash", 64 - finest))
                 .join(dealt_anew(directory), ["root", "cell"]).withColumn("shard", F.concat("root", "prefix")))
        done = found.where("fits").select(key, "n_bytes", "shard")
        placed, turn = done if placed is None else placed.unionByName(done), turn + 1
        left = materialize(found.where("not fits").select(key, "n_bytes", F.xxhash64("row", F.lit(turn)).alias("hash"), "row",
                                                           F.concat("shard", F.lit(".")).alias("root")))
    return placed if placed is not None else rows.select(key, "n_bytes", F.lit("").alias("shard"))
