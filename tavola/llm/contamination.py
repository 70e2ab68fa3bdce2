"""Finds passages of benchmark items in training documents.

Both sides are reduced to fingerprints by winnowing: of every run of ``window_words`` words,
the smallest hash of its ``gram_words``-word grams is kept. A run that occurs on both sides
keeps the same gram on both, so joining the fingerprints misses none. Each hit is then extended
word by word in both directions, and counts when a whole window matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value
from tavola.llm.word_arrays import shared_start
from tavola.session import materialize

ship_by_value(__name__)

FILTER_BITS = 1 << 24
MARK = "array<struct<length int, gram bigint, at int, before array<string>, words array<string>, after array<string>>>"

# A-Z become a-z; a-z, digits and all bytes of non-ASCII characters stay; the rest separates words.
_WORD_BYTES = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words, given a code per word."""
    mixed = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each run of ``window`` hashes; the last one of equals."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(runs)) + window - 1 - runs.argmin(axis=1))


def fingerprints(words: list[bytes], length: int, gram_words: int, accept: np.ndarray | None) -> list[dict]:
    """Winnowed grams of a text for windows of ``length`` words, with the words around each.

    ``accept`` is a bit map of hashes worth keeping. Windows shorter than a gram plus one are
    their own gram.
    """
    gram = gram_words if gram_words < length else length
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    hashes = gram_hashes(codes, gram)
    at = winnow(hashes, length - gram + 1)
    if accept is not None:
        bit = hashes[at] % np.uint64(FILTER_BITS)
        at = at[(accept[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    part = lambda a, b: [w.decode("utf-8", "replace") for w in words[max(a, 0):b]]
    return [{"length": length, "gram": int(hashes[p].astype(np.int64)), "at": p, "before": part(p - length + gram, p),
             "words": part(p, p + gram), "after": part(p + gram, p + length)} for p in at.tolist()]


def _marked(texts: str, lengths: list[int] | None, longest: int, gram_words: int,
            accept: Broadcast | None) -> Column:
    """Per text its number of words and its fingerprints for windows of the given ``lengths``.

    Without ``lengths`` the text is a benchmark item, whose windows are as long as itself but
    no longer than ``longest``.
    """

    @F.pandas_udf(f"n_words bigint, marks {MARK}")
    def mark(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        allowed = accept.value if accept else None
        for values in batches:
            counts, marks = [], []
            for text in values:
                words = words_of(text)
                counts.append(len(words))
                wanted = [min(len(words), longest)] if lengths is None else [n for n in lengths if n <= len(words)]
                marks.append([m for n in wanted if n for m in fingerprints(words, n, gram_words, allowed)])
            yield pd.DataFrame({"n_words": counts, "marks": marks})

    return mark(F.col(texts))


def _hash_filter(tests: DataFrame) -> np.ndarray:
    """A bit map of the items' hashes: two megabytes, however many items there are."""
    slot = F.expr(f"(gram & {FILTER_BITS - 1}) + 1")
    parts = (tests.groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 8 // 4096, 4096), np.uint8)
    for row in parts:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) what it shares with ``benchmark`` (item_id, text).

    Returns ``doc_id, text_hash, n_words, spans, items``: the matching runs of words as
    structs ``start, stop`` (end exclusive, they may overlap), and the distinct ids of the
    items with a window in the document. A window is ``window_words`` consecutive words of an
    item, or the whole of a shorter item. Null and wordless texts have and match nothing.
    Items without an id are ignored. Each row of ``docs`` is returned once.
    """
    tests = materialize(benchmark.where("item_id is not null")
                        .select("item_id", F.explode(_marked("text", None, window_words, gram_words, None)["marks"]).alias("m"))
                        .select("item_id", "m.*"))
    lengths = [row.length for row in tests.select("length").distinct().collect()]
    accept = docs.sparkSession.sparkContext.broadcast(_hash_filter(tests))
    marked = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                     _marked("text", lengths, window_words, gram_words, accept).alias("found"))
                         .select("doc_id", "text_hash", "found.n_words", "found.marks"))
    theirs = tests.select("item_id", "length", "gram", "words", F.reverse("before").alias("item_before"), F.col("after").alias("item_after"))
    ours = (marked.select("doc_id", "text_hash", F.explode("marks").alias("m")).select("doc_id", "text_hash", "m.*")
            .withColumn("before", F.reverse("before")))
    hits = (ours.join(theirs, ["length", "gram", "words"])
            .withColumn("start", F.col("at") - shared_start("before", "item_before"))
            .withColumn("stop", F.col("at") + F.size("words") + shared_start("after", "item_after"))
            .where("stop - start >= length"))
    row = F.struct("doc_id", "text_hash").alias("row")
    by_row = hits.groupBy(row).agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set("item_id").alias("items"))
    return (marked.select(row, "n_words").join(by_row, "row", "left")
            .select("row.*", "n_words", *[F.coalesce(c, F.array()).alias(c) for c in ("spans", "items")]))


def words_hit(spans: str = "spans") -> Column:
    """How many words lie in at least one of the spans."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["stop"] - 1)))))
