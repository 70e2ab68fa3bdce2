"""The corpus operators on small tables made up for the tests, against brute force where SQL cannot say it."""

import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tavola.llm import chat, contamination, embeddings, lines, personal_data, queries, shards, simhash, toxicity, training_order
from tavola.llm.components import connected_components

DOCS = "doc_id long, text string, score string"


def words(rng, n):
    return " ".join(rng.choice("amber brook cedar delta ember frost grove haven inlet jolly".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, empty and blank texts, repeated rows, one very long text, and a clashing column."""
    long = words(random.Random(5), 60_000)
    rows = [(1, None), (2, ""), (3, " \n\n "), (4, long), (5, long), (6, "one"), (None, "one two three"), (None, None), (7, "x" * 200_000),
            (8, "same row"), (8, "same row")]
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], DOCS)


def test_components_match_union_find(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    group = {n: n for pair in pairs for n in pair}
    for _ in group:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    links = spark.createDataFrame(pairs + [(5, None), (7, 7)], "left long, right long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: g for n, g in group.items() if any(n in p and p[0] != p[1] for p in pairs)}


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits,paired", [(4, 256), (4, 2), (3, 2), (2, 2)])
def test_fingerprint_links_join_exactly_the_near_values(spark, max_bits, paired):
    """``paired`` of 2 sends nearly all buckets through midpoints."""
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(12)})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    group = {v: v for v in signed}
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    for _ in signed:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits, paired)
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= max_bits for r in found.collect())
    got = {r.node: r.component for r in connected_components(found).collect()}
    assert {v: got.get(v, v) for v in signed} == group


def test_near_copies_share_a_component(spark, odd_docs):
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(4, 4), (5, 4), (1, 1), (2, 1), (3, 1), (None, 1), (8, 8)} <= got


def test_only_repeats_of_earlier_lines_go(spark):
    first = "the quick brown fox jumps over the lazy dog"
    texts = [first + "\nshort line", "new words stand here alone today\n" + first.replace("lazy", "tired"), first + " again\nshort line",
             first.replace("quick ", ""), first.replace("quick", "slow").replace("dog", "cat"), "  " + first]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).selectExpr("*", "1 as places", "2 as gone", "3 as text_hash")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "new words stand here alone today", 2: "", 3: "", 4: texts[4], 5: ""}


def test_short_and_unspaced_lines_go_if_repeated(spark):
    texts = ["Room 101\n\n今天的天气非常好我们去公园散步", "Room 102\n\n今天的天气非常好我们去花园散步", "Room 101\n\n明天", "明天\n后天"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "Room 102\n", 2: "\n明天", 3: "后天"}


def test_line_edits_match_brute_force(spark):
    rng = random.Random(3)
    base = [words(rng, n).split() for n in (5, 6, 7, 9, 12)]
    made = []
    for i in range(150):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(line))
            line[at:at + rng.randrange(2)] = [rng.choice("abc")] * rng.randrange(2)
        made.append(line)

    def near(a, b):
        cut = lambda x, i: x[:i] + x[i + 1:]
        return (a == b or len(a) == len(b) and any(cut(a, i) == cut(b, i) for i in range(len(a)))
                or len(a) == len(b) + 1 and any(cut(a, i) == b for i in range(len(a))) or len(b) == len(a) + 1 and near(b, a))

    want = [any(a == b or min(len(a), len(b)) >= 5 and near(a, b) for a in made[:i]) for i, b in enumerate(made)]
    docs = spark.createDataFrame([(i, " ".join(line), "x") for i, line in enumerate(made)], DOCS)
    got = {r.doc_id: r.lines_removed for r in lines.drop_repeated_lines(docs).collect()}
    assert [got[i] == 1 for i in range(150)] == want


def test_passages_are_found_whole(spark):
    rng = random.Random(2)
    item = words(rng, 30).split()
    docs = [" ".join(["start", *item[3:13], "end"]), " ".join(item[3:12]), "Tiny ITEM, here", None, " ".join(item + ["gap"] + item)]
    found = contamination.find_passages(spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], DOCS),
                                        spark.createDataFrame([(1, " ".join(item)), (2, "tiny item"), (3, None), (None, "start")], "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.hit, sorted(r["items"])) for r in found.withColumn("hit", contamination.words_hit()).collect()}
    assert got == {0: (12, 10, [1]), 1: (9, 0, []), 2: (3, 2, [2]), 3: (0, 0, []), 4: (61, 60, [1])}


def test_toxicity_is_learnt_from_confirmed_texts(spark):
    """The insults are made up."""
    rng = random.Random(4)
    texts = [words(rng, 40) + (" blarghead" if i % 5 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = docs.withColumn("score", toxicity.score(toxicity.train(docs, labels))).where("doc_id >= 300 or doc_id is null").collect()
    assert all((r.score >= 0.3) == (r.doc_id is not None and r.doc_id % 5 == 0) for r in rows)
    untaught = toxicity.train(docs, labels.limit(0))
    assert untaught.weights == {}


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((20, 24))
    made = [(i, (centres[i % 20] + rng.standard_normal(24) * 0.25).astype("float32").tolist(), i % 3) for i in range(300)]
    made += [(300 + i, made[0][1], 0) for i in range(5)]
    odd = [(400, [0.0] * 24, 0), (401, None, 0), (402, [float("nan")] * 24, 0), (403, made[0][1], None), (404, [], 0), (405, [None] * 24, 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([v for _, v, _ in made]) / np.linalg.norm([v for _, v, _ in made], axis=1, keepdims=True)
    label = np.array([m[2] for m in made])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    want = near.sum(axis=1) - 1
    links = np.array([got[m[0]].n_links for m in made])
    assert (links <= want).all() and links.sum() >= 0.98 * want.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _, _ in odd)


@pytest.mark.parametrize("large", [[], [60_000], [9_000, 70_000, 5_000]])
def test_only_buckets_that_are_too_large_split(spark, large):
    sizes = dict(enumerate([*large, *random.Random(3).choices(range(40), k=300)]))
    docs = spark.createDataFrame([(i, "x" * n) for i, n in sizes.items()], "doc_id long, text string")
    bits = {r.doc_id: format(r.h & (1 << 64) - 1, "064b") for r in docs.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}

    def split(ids, prefix=""):
        if len(ids) < 2 or sum(sizes[i] for i in ids) <= 500:
            return dict.fromkeys(ids, prefix)
        return {i: shard for bit in "01" for i, shard in split([i for i in ids if bits[i].startswith(prefix + bit)], prefix + bit).items()}

    got = {r.doc_id: r.shard for r in shards.assign_shards(docs, 500).collect()}
    assert got == split(list(sizes))


def test_shards_fit_their_limit(spark):
    rows = [(i, "a" * (i % 90)) for i in range(3000)] + [(7, "b" * 50)] * 400 + [(None, None), (5000, "c" * 9000)]
    got = shards.assign_shards(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS), max_bytes=4000).collect()
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert len(got) == len(rows) and sum(map(sum, sizes.values())) == sum(len(t or "") for _, t in rows)
    assert all(sum(s) <= 4000 or sum(map(bool, s)) == 1 for s in sizes.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]) if "." not in b)


@pytest.mark.parametrize("count", [1, 2, 3, 1000, 4097])
def test_slots_are_a_permutation(count):
    got = training_order.slots(np.arange(count), count, key=9)
    assert sorted(got) == list(range(count))
    assert count < 10 or (got != training_order.slots(np.arange(count), count, key=10)).any()


def test_shard_files_hold_every_token_in_order(spark, odd_docs, tmp_path):
    ordered = training_order.in_training_order(odd_docs, length=64, per_shard=500)
    training_order.write_shards(ordered, f"file://{tmp_path}/out")
    want = [np.frombuffer(r.tokens, "<u2").tolist() for r in ordered.orderBy("slot").collect()]
    files = sorted(tmp_path.glob("out/shard=*/part-*"), key=lambda f: int(f.parent.name.split("=")[1]))
    got = [row.tolist() for f in files for row in training_order.read_records(f.read_bytes(), 64)]
    assert got == want and len(files) == -(-len(want) // 500)
    back = training_order.read_shards(spark, f"file://{tmp_path}/out", length=64, per_shard=500)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ordered.collect()))


def test_training_sequences_are_written_as_shard_files(spark, odd_docs, tmp_path, monkeypatch):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "scratch_path", lambda spark, name: f"file://{tmp_path}/{name}")
    got = queries.training_sequences(spark, str(tmp_path))
    size = sum(f.stat().st_size for f in tmp_path.glob("shards/shard=*/part-*"))
    assert sorted(r.slot for r in got.collect()) == list(range(size // 4097)) and size > 0
    training_order.write_shards(training_order.in_training_order(odd_docs.limit(0)), f"file://{tmp_path}/none")
    assert training_order.read_shards(spark, f"file://{tmp_path}/none").count() == 0


def test_shuffled_sequences_leave_the_disk_once_their_shards_are_written(spark, odd_docs, tmp_path):
    ordered = training_order.in_training_order(odd_docs, length=64, per_shard=500)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\w+\.data", blocks.getAllFiles().mkString(" ")))
    before = shuffled()
    training_order.write_shards(ordered, f"file://{tmp_path}/out")
    for _ in range(100):  # Spark removes them in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before


def test_preferences_share_their_prompt(spark):
    """The conversations are made up."""
    turn = lambda role, text: Row(role=role, text=text)
    start = [turn("user", "Hi"), turn("assistant", "Hello")]
    pairs = spark.createDataFrame([(1, start + [turn("user", "Why?"), turn("assistant", "So.")], start + [turn("assistant", "No")]),
                                   (2, start, start), (3, None, start), (4, start[:1], start)],
                                  "id int, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>")
    got = {r.id: r for r in chat.format_preferences(pairs).collect()}
    assert [got[i].n_shared for i in (1, 2, 3, 4)] == [2, 2, 0, 1]
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert [got[1].chosen_text[m.start:m.stop] for m in got[1].chosen_mask] == ["So.<|im_end|>"]
    assert [got[1].rejected_text[m.start:m.stop] for m in got[1].rejected_mask] == ["No<|im_end|>"]
    assert got[2].chosen_text == "" and got[2].chosen_mask == [] and got[3].prompt == ""


def test_personal_data_spans(spark, odd_docs):
    """The addresses and numbers are made up."""
    text = "é mail a.b@c.org or +1 (456) 555-2186, host 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111"
    docs = odd_docs.unionByName(spark.createDataFrame([(50, text, "x")], DOCS))
    got = {r.doc_id: [(s["kind"], text[s["start"]:s["stop"]]) for s in r.certain] for r in personal_data.find_personal_data(docs).collect()}
    assert got[50] == [("email", "a.b@c.org"), ("phone", "+1 (456) 555-2186"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert not any(spans for i, spans in got.items() if i != 50)


def test_copies_do_not_keep_the_trees_from_learning(spark):
    """The numbers and codes are made up."""
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    rows = [("id", digits(8), 0.0) for _ in range(60)] + [("phone", digits(11), 1.0) for _ in range(60)] + [("copy", "5" * 11, 1.0)] * 2000
    made = spark.createDataFrame([(i, v, known, float(len(v))) for i, (_, v, known) in enumerate(rows)] + [(9000, "7" * 11, None, 11.0)],
                                 "doc_id long, value string, known double, length double")
    blank = {name: F.lit(0.0) for name in personal_data.FEATURES if name != "length"}
    proposals = made.withColumns(blank | {"text_hash": F.xxhash64("value"), "value_hash": F.xxhash64("value"), "start": F.lit(0)})
    assert [r.doc_id for r in personal_data._likely(proposals, 0.9, 100).collect()] == [9000]


def test_phones_without_plus_and_written_out_addresses_are_likely(spark):
    """The addresses, numbers and codes are made up."""
    rng = random.Random(9)
    n = lambda size: "".join(rng.choice("23456789") for _ in range(size))
    texts = [t for _ in range(120) for t in (f"ring +1 ({n(3)}) 555-{n(4)} now",
                                             f"write to {rng.choice(['ann', 'jo.lee', 'info'])}{n(rng.randrange(3))}@{rng.choice(['web.net', 'mail.example.org'])} now",
                                             f"key c{n(9)}f ends", f"order {n(8)} came", f"on 2024-05-{rng.randrange(10, 29)} 10.30 it rained", f"meet bo{n(2)} (at) noon")]
    wanted = {9000: ("phone", "(555) 123-4567"), 9001: ("email", "name (at) host.org")}
    texts = [*enumerate(texts), *((i, f"or {value} today") for i, (_, value) in wanted.items())]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)).where("size(likely) > 0").collect()
    text = dict(texts)
    assert {r.doc_id: (s.kind, text[r.doc_id][s.start:s.stop]) for r in found for s in r.likely} == wanted
