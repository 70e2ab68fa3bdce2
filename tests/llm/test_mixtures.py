"""Source comparison, mixing and hard negatives on small tables made up for the tests, against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.llm import divergence, hard_negatives, mixing, queries

DOCS = "doc_id long, text string, lang string, source string, rank string"


@pytest.fixture(scope="module")
def corpus():
    """Odd rows included: null columns, no terms, repeated rows, a long text, letters beyond ASCII, and a clashing column."""
    rng = random.Random(11)
    vocabulary = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)] + ["Éclair", "ÉCLAIR", "čaj"]
    made = []
    for i in range(240):
        source, lang = f"s{i % 7}", ("en", "de", None)[i % 3 if i % 5 else 0]
        words = [rng.choice(vocabulary[i % 7:]).upper() if rng.random() < 0.2 else rng.choice(vocabulary[i % 7:]) for _ in range(rng.randrange(40))]
        made.append((i, rng.choice([" ", "\n", "3,", "_"]).join(words), lang, source, "x"))
    made += [(500, None, "en", "s1", "x"), (501, "", "en", None, "x"), (502, "1 2 3", "fr", "s1", "x"), (None, "wab wab", "en", "s2", "x")]
    return made + [(503, "wab wcb wdb", "en", "s3", "x")] * 12 + [(504, "wab \x0b wcb " * 4000, "en", "s0", "x")]


def audited(rows, min_docs):
    """The same comparison, term by term and pair by pair."""
    terms = lambda t: [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
                       for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = terms(text or "")
        counts[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = sorted((t for t, n in texts[lang].items() if n >= min_docs), key=str.encode)
        groups = {s: {t: c[t] for t in kept} for (of, s), c in counts.items() if of == lang}
        groups[None] = {t: sum(c[t] for c in groups.values()) for t in kept}
        p = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept} for s, c in groups.items()}
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups.keys() - {None}:
            pairs = {o: sum(gap(p[s][t], p[o][t]) for t in kept) for o in groups.keys() - {None, s}}
            own = {t: gap(p[s][t], p[None][t]) for t in kept if groups[s][t] and p[s][t] > p[None][t]}
            for part, values, most in (("pair", pairs, None), ("term", own, 10)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("min_docs", [10, 1, 10_000])
def test_source_differences_match_brute_force(spark, corpus, min_docs):
    got = divergence.audit_sources(spark.createDataFrame(corpus, DOCS).repartition(5), min_docs).collect()
    assert {tuple(r) for r in got} == audited(corpus, min_docs) and len(got) == len({tuple(r) for r in got})


def test_shares_of_huge_counts_are_exact():
    count, size = np.array([0, 7, 4 * 10**15]), np.array([9, 7 * 10**15, 4 * 10**15 + 2])
    assert divergence.share(count, size).tolist() == [1 + 10**9 * (c + 2) // s for c, s in zip(count.tolist(), size.tolist())]


def test_no_documents_have_no_differences(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 10, 997])
def test_permutations_hit_every_number_once(spark, count):
    rows = spark.range(count).select(*[mixing.permuted(F.col("id"), F.lit(count).cast("long"), F.lit(key)).alias(f"k{key}") for key in (1, 2)]).collect()
    assert all(sorted(r[k] for r in rows) == list(range(count)) for k in ("k1", "k2"))
    assert count < 10 or [r.k1 for r in rows] != [r.k2 for r in rows]


def test_targets_stop_at_what_sources_can_give(spark):
    packed = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 90), ("d", 0)], "source string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 8), ("c", 1), (None, 4), ("d", 3)], "source string, weight int")
    got = {r.source: r.target for r in mixing.word_targets(packed, weights, 1.5, 2.0).collect()}
    assert got == pytest.approx({"b": 20, None: 180, "d": 0, "a": 1200, "c": 1000})
    unweighted = mixing.word_targets(packed, weights.where("source = 'a'"), 1.5, 2.0).collect()
    assert {r.source: r.target for r in unweighted} == {"a": 2000, "b": 0, "c": 0, "d": 0, None: 0}


def test_mix_takes_whole_blocks_near_the_targets(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    packed = mixing.pack(docs)
    weights = spark.createDataFrame([(f"s{i}", i + 1) for i in range(7)], "source string, weight int")
    targets = mixing.word_targets(packed, weights, 1.2, 2.0)
    found = mixing.mix(packed, targets, block_words=8, shard_slots=100)
    runs = found.collect()
    assert sorted(map(tuple, mixing.mix(packed.repartition(3), targets, block_words=8, shard_slots=100).collect()), key=str) == sorted(map(tuple, runs), key=str)
    blocks, words, seen = defaultdict(int), defaultdict(int), Counter()
    for r in runs:
        blocks[r.shard, r.slot] += r.n_words
        words[r.source] += r.n_words
        seen.update((r.source, r.start + r.first_word + n) for n in range(r.n_words))
    shards = Counter(shard for shard, _ in blocks)
    assert all(n == 100 for shard, n in shards.items() if shard < max(shards)) and {slot for shard, slot in blocks if shard == 0} == set(range(100))
    assert set(blocks.values()) >= {8} and sum(n < 8 for n in blocks.values()) <= 2 * 7 and max(seen.values()) <= 2
    sizes = {r.source: (r.source_size, r.target) for r in targets.collect()}
    assert all(abs(words[s] - target) <= 12 for s, (_, target) in sizes.items())
    assert len({min(seen[s, n] for n in range(sizes[s][0])) for s in ("s6",)}) == 1


def test_mixed_documents_keep_every_row(spark, corpus, tmp_path):
    spark.createDataFrame(corpus, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.mixed_documents(spark, str(tmp_path)).collect()
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in corpus)
    assert sorted(r["size"] for r in rows) == sizes and all(r.taken <= 2 * r["size"] for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(sizes), rel=0.03)
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.mixed_documents(spark, f"{tmp_path}/none").count() == 0


def mined(rows):
    """All scores of each anchor, sorted and cut to their windows."""
    sound = [(i, lab, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, lab in rows
             if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, vector in {r[0]: r for r in sound if r[0] % 10 == 0}.values():
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, lab) for i, lab, v in sound)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:5]:
            fits = [(n, i) for n, i, lab in scored if lab != label and 80 * -s <= 100 * -n <= 100 * -s][:5]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell_rows,index_rows", [(256, 1 << 16), (4, 150)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, cell_rows, index_rows):
    """Small cells and blocks make the search end early and carry windows from block to block."""
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "INDEX_ROWS", index_rows)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 9))
    rows = [(i, (centres[i % 12] + 0.4 * rng.standard_normal(9)).astype("float32").tolist(), i % 4 if i % 3 else 1) for i in range(600)]
    rows += [(700 + i, rows[0][1], i % 2) for i in range(20)] + [(800, None, 1), (801, rows[1][1], None), (810, [float("nan")] * 9, 1), (820, [None] * 9, 1),
                                                                 (830, [], 2), (840, [0.0] * 9, 2), (None, rows[2][1], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("anchor", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    rows = [(i, v + [0.0] * (9 - len(v)) if v is not None else v, lab) for i, v, lab in rows]
    assert sorted(map(tuple, got)) == mined(rows) and len(got) > 500


def test_no_anchor_has_no_negatives(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
