"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Each vector gets several short signatures: the sides of random hyperplanes on which it lies.
Vectors with a small angle between them probably share one of the signatures. Those that do
are compared exactly, in double precision, and links are chained into groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value
from tavola.llm.components import connected_components
from tavola.session import materialize

ship_by_value(__name__)

BLOCK_ROWS = 1024


def signature_shape(vectors: int, min_cosine: float, recall: float, bucket_rows: int = 128) -> tuple[int, int]:
    """How many hyperplanes a signature needs, and how many signatures.

    A signature has one bit for each doubling of ``vectors`` beyond ``bucket_rows``, so that
    buckets keep their size as the input grows. There are enough signatures that a pair at
    exactly ``min_cosine`` shares one with probability ``recall``; closer pairs do more often.
    """
    bits = min(max(math.ceil(math.log2(max(vectors, 1) / bucket_rows)), 4), 30)
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log1p(-same))


def signatures(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes >= 0).reshape(len(vectors), tables, bits)
    return (sides @ (1 << np.arange(bits))).astype(np.int32)


def _block_links(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between the vectors of one bucket, or between two blocks of a large one.

    Returns for each linked vector how many rows it is linked with here and one of the
    vectors that it is linked with, besides the smallest linked with that one in turn, so that
    the links returned join what all links join. A pair that shares several signatures counts
    only in the bucket of the first.
    """
    table, first, second = int(rows.table.iloc[0]), rows.block_a.iloc[0], rows.block_b.iloc[0]
    vectors = np.stack(rows.unit.map(lambda b: np.frombuffer(b, np.float64)).to_list())
    marks = np.stack(rows.marks.map(lambda b: np.frombuffer(b, np.int32)).to_list())
    at_a, at_b = np.flatnonzero(rows.block == first), np.flatnonzero(rows.block == second)
    near = vectors[at_a] @ vectors[at_b].T >= min_cosine
    i, j = np.nonzero(near)
    keep = (at_a[i] < at_b[j]) if first == second else np.ones(len(i), bool)
    i, j = at_a[i[keep]], at_b[j[keep]]
    new = ~(marks[i, :table] == marks[j, :table]).any(axis=1)
    i, j = i[new], j[new]
    copies, ids = rows.copies.to_numpy(), rows.vec.to_numpy()
    count = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    low = np.arange(len(rows))
    while True:
        lower = low.copy()
        np.minimum.at(lower, i, low[j])
        np.minimum.at(lower, j, low[i])
        if (lower == low).all():
            break
        low = lower
    linked = np.flatnonzero(count)
    return pd.DataFrame({"vec": ids[linked], "links": count[linked].astype("int64"), "other": ids[low[linked]]})


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", within: str = "label",
                    min_cosine: float = 0.93, recall: float = 0.995, seed: int = 7) -> DataFrame:
    """Per row: ``key``, ``n_links`` (rows linked directly) and ``component_id`` (smallest linked key).

    Only vectors of one ``within`` value are compared; those without one, and vectors that are
    null, empty, zero or not finite throughout, are linked with nothing. Equal vectors are
    compared once and count as linked with each other. Vectors of different lengths are never
    linked. A row without a key keeps its own row and names no group.
    """
    size = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sound = F.col(within).isNotNull() & size.isNotNull() & ~F.isnan(size) & (size > 0) & (size < float("inf"))
    rows = vectors.select(key, F.when(sound, F.struct(F.col(within).alias("label"), F.col(vector).alias("vector"))).alias("what"))
    distinct = materialize(rows.where("what is not null").groupBy("what")
                           .agg(F.min(key).alias("vec"), F.count("*").alias("copies")).where("vec is not null"))
    shape = distinct.agg(F.count("*"), F.approx_count_distinct("what.label")).first()
    bits, tables = signature_shape(shape[0] // max(shape[1], 1), min_cosine, recall)

    @F.pandas_udf("unit binary, marks binary")
    def hashed(values: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"unit": [b""] * len(values), "marks": [b""] * len(values)})
        lengths = values.map(len)
        for n in lengths.unique():
            at = np.flatnonzero(lengths == n)
            some = np.stack(values.iloc[at].to_list()).astype(np.float64)
            some /= np.abs(some).max(axis=1, keepdims=True)
            some /= np.sqrt((some * some).sum(axis=1, keepdims=True))
            out.loc[at, "unit"] = [v.tobytes() for v in some]
            out.loc[at, "marks"] = [m.tobytes() for m in signatures(some, bits, tables, seed)]
        return out

    marked = distinct.select("vec", "copies", F.col("what.label").alias("label"), hashed("what.vector").alias("h"))
    marked = materialize(marked.select("vec", "copies", "label", "h.unit", "h.marks"))
    place = F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table")
    mark = F.expr("substring(marks, table * 4 + 1, 4)").alias("mark")
    spots = marked.select("vec", "label", F.octet_length("unit").alias("width"), "marks", place).select("vec", "label", "width", "table", mark)
    shared = spots.groupBy("label", "width", "table", "mark").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    met = (spots.join(shared, ["label", "width", "table", "mark"])
           .withColumn("blocks", blocks).withColumn("block", F.expr("cast(pmod(xxhash64(vec), blocks) as int)"))
           .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
           .select("vec", "label", "width", "table", "mark", "block",
                   F.least("block", "with").alias("block_a"), F.greatest("block", "with").alias("block_b")))
    full = met.join(marked.select("vec", "copies", "unit", "marks"), "vec")
    found = materialize(full.groupBy("label", "width", "table", "mark", "block_a", "block_b")
                        .applyInPandas(lambda rows: _block_links(rows, min_cosine), "vec long, links long, other long"))
    groups = connected_components(found.select("vec", "other"))
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, "vec", "left").join(groups, F.col("vec") == F.col("node"), "left")
             .select("what", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec").alias("component_id")))
    return rows.join(known, "what", "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
