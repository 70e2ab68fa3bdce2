"""Shows how the words of each source differ from those of the other sources in its language.

Every group of documents (a language and a source) gives each term a smoothed share of its
words. Two groups differ by the sum, over all terms, of the squared difference of their shares
relative to both. The sums are built by rows, as in Gustavson's matrix product: a group walks
through its own terms, looks up each in a term-major index of all groups, and adds into one
dense accumulator with a place for every other group. So no row is made for two groups that
share a term. Terms that a group lacks still have a share there, its baseline. It is
the same for all of them, so their part is added from counts instead of term by term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value
from tavola.session import materialize

ship_by_value(__name__)

SCALE = 1_000_000_000
COUNTED_AT_ONCE = 400_000

# A-Z become a-z; a-z and all bytes of non-ASCII characters stay; the rest separates terms.
_TERM_BYTES = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("n_docs", pa.int64())])


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of each group hold each term, and how many of them do, added up per task."""
    words, texts = defaultdict(Counter), defaultdict(Counter)

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in ((group, found) for group, found in words.items() if found):
            rows = {"lang": [lang] * len(found), "source": [source] * len(found),
                    "term": [t.decode("utf-8", "replace") for t in found], "n": list(found.values()),
                    "n_docs": list(map(texts[lang, source].__getitem__, found))}
            yield pa.RecordBatch.from_pydict(rows, COUNTS)
        words.clear()
        texts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            found, key = terms_of(text.as_py()), (lang.as_py(), source.as_py())
            words[key].update(found)
            texts[key].update(set(found))
        if sum(map(len, words.values())) > COUNTED_AT_ONCE:
            yield from flushed()
    yield from flushed()


def share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / size), digit by digit so that no product overflows."""
    rest, found = np.asarray(count, np.int64) + 2, 0
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // size, rest % size
    return found + 1


def _gap(p, q):
    return (p - q) ** 2 // (p + q)


def _compared(groups: Broadcast, top_terms: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group in a block of the term-major index, what the block adds to its sums.

    ``near`` goes to the group's sum with each peer, ``far`` to each peer's sum with the
    group. ``terms`` are the block's ``top_terms`` that set the group apart from its language.
    """
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            block = batch.filter(pc.equal(batch.column("lang"), lang))
            sources, sizes, bases, lang_size = groups.value[lang.as_py()]
            term = pc.list_parent_indices(block.column("sources")).to_numpy()
            who = pc.index_in(pc.list_flatten(block.column("sources")), pa.array(sources, pa.string())).to_numpy()
            p = share(pc.list_flatten(block.column("counts")).to_numpy(), sizes[who])
            usual = share(block.column("n").to_numpy(), lang_size)
            width = np.bincount(term, minlength=block.num_rows)
            start, names = np.cumsum(width) - width, block.column("term")
            out = {"near": [], "far": [], "terms": [], "gaps": []}
            present = np.unique(who)
            for group in present:
                own = np.flatnonzero(who == group)
                base, shares, terms = bases[group], p[own], term[own]
                reach = width[terms]
                at = np.arange(reach.sum()) + np.repeat(start[terms] - (np.cumsum(reach) - reach), reach)
                peer, mine = who[at], np.repeat(shares, reach)
                both = _gap(mine, p[at]) - _gap(mine, bases[peer]) - _gap(base, p[at]) + _gap(base, bases[peer])
                values, copies = np.unique(shares, return_counts=True)
                alone = np.zeros(len(sources), np.int64)
                for value, n in zip(values, copies):
                    alone += n * (_gap(value, bases) - _gap(base, bases))
                # Sums of a block stay under 2**53, so adding them as doubles is exact.
                out["near"].append(alone + np.bincount(peer, both, len(sources)).astype(np.int64))
                out["far"].append(alone)
                more = np.flatnonzero(shares > usual[terms])
                gaps = _gap(shares[more], usual[terms[more]])
                if len(more) > top_terms:
                    least = np.partition(gaps, -top_terms)[-top_terms]
                    more, gaps = more[gaps >= least], gaps[gaps >= least]
                best = sorted(zip((-gaps).tolist(), (names[t].as_py().encode() for t in terms[more].tolist())))[:top_terms]
                out["terms"].append([t.decode() for _, t in best])
                out["gaps"].append([-g for g, _ in best])
            yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()] * len(present), "source": [sources[g] for g in present]} | {
                k: pa.array(v, pa.list_(pa.string() if k == "terms" else pa.int64())) for k, v in out.items()})


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the groups of ``docs`` (lang, source, text) are apart: ``lang, source, part, item, value, rank``.

    Rows of part ``pair`` compare a group with each other source of its language, the most
    different first; rows of part ``term`` name the ``top_terms`` terms that the group uses more
    than its language does. Terms are runs of letters, without regard to the case of A-Z;
    those in fewer than ``min_docs`` texts of a language do not count. All values are exact
    whole numbers. Null languages, sources and texts are empty ones, repeated rows count
    repeatedly, and a group without terms is compared by its baseline. Ties are ranked by item.

    One row per group reaches Spark's driver; the result has one for every two of a language.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_counted, "lang string, source string, term string, n long, n_docs long")
    index = materialize(
        counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("posts"))
        .where(F.col("n_docs") >= min_docs)
        .select("lang", "term", "n", F.col("posts.source").alias("sources"), F.col("posts.n").alias("counts")))

    kept = {r.lang: (r.v, r.n) for r in index.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("n")).collect()}
    held = index.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("p")).groupBy("lang", F.col("p.sources").alias("source")).agg(
        F.sum("p.counts").alias("n"))
    sizes = {(r.lang, r.source): r.n for r in held.collect()}
    of_lang = defaultdict(list)
    for r in texts.select("lang", "source").distinct().collect():
        of_lang[r.lang].append(r.source)
    groups, rows = {}, []
    for lang, sources in of_lang.items():
        terms, words = kept.get(lang, (0, 0))
        size = np.array([max(sizes.get((lang, s), 0) + 2 * terms, 2) for s in sources], np.int64)
        groups[lang] = (sources, size, share(np.zeros(len(sources)), size), words + 2 * terms)
        rows += [(lang, s, place, int(base), terms) for place, (s, base) in enumerate(zip(sources, groups[lang][2]))]

    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(groups)
    found = materialize(index.mapInArrow(lambda batches: _compared(sent, top_terms, batches),
                                         "lang string, source string, near array<long>, far array<long>, terms array<string>, gaps array<long>"))
    group = spark.createDataFrame(rows, "lang string, source string, place int, base long, terms long")
    peer = group.select("lang", F.col("source").alias("item"), F.col("place").alias("peer"), F.col("base").alias("peer_base"))
    sums = (found.join(group.select("lang", "source", "place"), ["lang", "source"])
            .select("lang", "place", F.posexplode(F.arrays_zip("near", "far")).alias("peer", "v"))
            .select("lang", F.explode(F.array(F.struct("place", "peer", F.col("v.near").alias("value")),
                                              F.struct(F.col("peer").alias("place"), F.col("place").alias("peer"), F.col("v.far").alias("value")))).alias("s"))
            .groupBy("lang", "s.place", "s.peer").agg(F.sum("s.value").alias("more")))
    gap = F.expr("terms * (((base - peer_base) * (base - peer_base)) div (base + peer_base))")
    pairs = (group.join(peer, "lang").where("place <> peer").join(sums, ["lang", "place", "peer"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", (gap + F.coalesce("more", F.lit(0))).alias("value")))
    apart = found.select("lang", "source", F.lit("term").alias("part"), F.explode(F.arrays_zip("terms", "gaps")).alias("t")).select(
        "lang", "source", "part", F.col("t.terms").alias("item"), F.col("t.gaps").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
