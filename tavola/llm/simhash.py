"""Near-duplicate documents by SimHash, with no near pair missed.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's word shingles.
Texts are near copies when their fingerprints differ in few bits. To find such pairs,
covering locality-sensitive hashing looks at each fingerprint through structured bit masks.
Bit i gets a code c(i) of r + 1 bits, and mask v (v = 1 .. 2^(r+1) - 1) keeps bit i if c(i)
and v have an odd number of bits in common. For any r bits there is a v that keeps none of
them, so two fingerprints that differ in at most r bits look alike through some mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value
from tavola.llm.components import connected_components
from tavola.llm.joins import dealt_anew
from tavola.session import materialize

ship_by_value(__name__)

BITS = 64
PAIRED_BUCKET = 256


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a whole text.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts.tolist(), last.tolist())], dtype="<u8")
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(F.col(text))


def covering_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks such that any ``max_bits`` bits lie outside one of them."""
    codes = 2 ** (max_bits + 1) - 1
    masks = [sum(1 << i for i in range(BITS) if ((i % codes + 1) & v).bit_count() % 2) for v in range(1, codes + 1)]
    return [m - 2**BITS if m >= 2 ** (BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links ``a, b`` between the distinct values of column ``fingerprint``.

    Every two values within ``max_bits`` bits are linked, directly or through others, and no
    link joins values further apart. Values that look alike through a mask form a bucket.
    Buckets of up to ``paired_bucket`` values are compared pair by pair. The values of larger
    buckets meet at midpoints instead: two values lie within 2r bits just when some value lies
    within r bits of both. That takes a fixed number of rows for each value, however many
    near copies there are. An odd ``max_bits`` lets one side of a midpoint be a bit closer.
    """
    seen = F.explode(F.array(*[F.struct(F.lit(n).cast("short").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("view"))
                               for n, m in enumerate(covering_masks(max_bits))]))
    views = prints.select("fingerprint", seen.alias("v")).select("fingerprint", "v.mask", "v.view")
    shared = views.groupBy("mask", "view").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(views.join(shared, ["mask", "view"]))
    near = lambda b: (b > F.col("a")) & (F.bit_count(F.col("a").bitwiseXOR(b)) <= max_bits)
    pairs = (members.where(F.col("size") <= paired_bucket)
             .groupBy("mask", "view").agg(F.collect_list("fingerprint").alias("all"))
             .select("all", F.explode("all").alias("a")).select("a", F.explode(F.filter("all", near)).alias("b")).distinct())
    crowded = members.where(F.col("size") > paired_bucket).select("fingerprint").distinct()
    return pairs.unionByName(_links_by_midpoint(crowded, max_bits))


def _links_by_midpoint(prints: DataFrame, max_bits: int) -> DataFrame:
    """Exact links by shared midpoints; see :func:`fingerprint_links`."""
    half, signs = max_bits // 2, [1 << i if i < BITS - 1 else -(2 ** (BITS - 1)) for i in range(BITS)]
    flips = F.explode(F.array(*[F.struct(F.lit(i).alias("bit"), F.lit(s).alias("flag")) for i, s in enumerate(signs)]))
    ring = prints.select("fingerprint", F.col("fingerprint").alias("middle"), F.lit(0).alias("steps"), F.lit(-1).alias("last"))
    balls = ring
    for step in range(1, half + max_bits % 2 + 1):
        ring = (ring.select("*", flips.alias("flip")).where("flip.bit > last")
                .select("fingerprint", F.col("middle").bitwiseXOR(F.col("flip.flag")).alias("middle"),
                        F.lit(step).alias("steps"), F.col("flip.bit").alias("last")))
        balls = balls.unionByName(ring)
    lows = balls.where(F.col("steps") <= half).groupBy("middle").agg(F.min("fingerprint").alias("b"))
    return (balls.join(dealt_anew(lows), "middle").where("fingerprint <> b")
            .select(F.col("fingerprint").alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id") -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``: one row ``key, fingerprint, component_id`` per document.

    ``component_id`` is the smallest ``key`` that chains of near copies reach, the document's
    own included. Equal texts share a fingerprint and are compared once. Null and blank texts
    have fingerprint zero and are linked like any other; a row without a key still links its
    near copies but never names a component.
    """
    marked = materialize(docs.select(key, fingerprint("text", shingle_words).alias("fingerprint")))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("first")))
    groups = connected_components(fingerprint_links(prints, max_bits))
    linked = prints.join(groups, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first")
    firsts = dealt_anew(linked.groupBy("component").agg(F.min("first").alias("lowest")))
    named = (prints.join(linked.join(firsts, "component").select("fingerprint", "lowest"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("lowest", "first").alias("component_id")))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
