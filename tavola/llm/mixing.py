"""Mixes the sources of a corpus so that each has its wanted part of the words.

The texts of each source, in a shuffled order, are packed end to end and cut into blocks of
equally many words. The mix is a row of slots, dealt to output shards, and each slot takes one
block. How many slots of a shard go to each source is drawn at random by the sources' targets
(a multinomial draw). A source's slots are numbered through all shards, and a keyed
permutation of the numbers says which block each slot takes, so every block is taken before
one is taken again. Blocks and slots then meet in a plain join.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.joins import dealt_anew
from tavola.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
CELL_ROWS = 1000
SWAPS = 16


def pack(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text) laid end to end within their source: ``doc_id, source, size, start``.

    ``size`` counts words, which end at ASCII white space; a null text has none. ``start`` is
    how many words of the source lie before the row, in an order that only a hash of id and
    text decides. Null is a source of its own.
    """
    rows = materialize(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
                                   F.xxhash64("doc_id", "text").alias("mark")))
    cells = max(rows.count() // CELL_ROWS, 1)  # so that no window holds a whole source
    rows = rows.withColumn("cell", F.pmod("mark", F.lit(cells)))
    sums = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    before = F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell")) - F.col("cell_size")
    sums = sums.select(F.col("source").alias("of"), F.col("cell").alias("at"), before.alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "cell").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("inside", inside - F.col("size"))
    return materialize(placed.join(sums, (F.col("cell") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
                       .select("doc_id", "source", "size", (F.col("before") + F.col("inside")).alias("start")))


def word_targets(packed: DataFrame, weights: DataFrame, ratio: float, most: float) -> DataFrame:
    """How many words the mix wants of each source: ``source, source_size, target``.

    The sources share ``ratio`` times all words by ``weights`` (source, weight), but none gives
    more than ``most`` times its own; what it cannot give goes to the others by their weights.
    Sources without a weight, or with one that is not positive, give nothing.

    In the order of how soon a source is used up, the first one that isn't sets the level for
    itself and all that follow.
    """
    sizes = packed.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.where("weight > 0").select(F.col("source").alias("named"), "weight")
    order = Window.orderBy(F.col("most") / F.col("weight"), "source")
    known = (sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left")
             .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"), (F.col("source_size") * F.lit(most)).alias("most")))
    weighed = known.where("weight > 0")
    level = (known.agg(F.sum("source_size")).first()[0] or 0) * ratio - (F.sum("most").over(order) - F.col("most"))
    weighed = weighed.withColumn("level", level / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True)
    shared = levels.over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("most", F.coalesce(shared * F.col("weight"), "most"))
    return weighed.select("source", "source_size", target.alias("target")).unionByName(
        known.where("weight = 0").select("source", "source_size", F.lit(0.0).alias("target")))


def permuted(index: Column, count: Column, *key: Column) -> Column:
    """A pseudorandom permutation of the numbers below ``count``, another one for each ``key``.

    In each turn all numbers are paired by a reflection, and a hash of each pair says whether its
    two numbers change places.
    """
    def turn(x: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(step, *key), count) - x, count)
        return F.when(F.xxhash64(F.greatest(x, other), step, *key) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), index.cast("long"), turn)


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _owner(number: Column, counts: list[int]) -> Column:
    """The place in ``counts`` that ``number`` falls to if each entry owns so many numbers."""
    return F.size(F.filter(_longs(list(accumulate(counts))), lambda end: end <= number))


def _deal(targets: list, total: int, shard_slots: int, seed: int, spark) -> DataFrame:
    """The slots of all shards: ``shard, slot``, the ``place`` of the slot's source in ``targets``, and its number ``i`` there.

    The draws of all shards together may miss a source's number of slots by a few. The slots
    that a source has too many, its last ones, go to those that have too few.
    """
    wanted = [t.slots for t in targets]
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(total))
    counts = materialize(spark.range(total).select(F.expr(f"id div {shard_slots}").alias("shard"), _owner(drawn, wanted).alias("place"))
                         .groupBy("shard", "place").agg(F.count("*").alias("n")))
    got = {r.place: r.n for r in counts.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    over = [max(got.get(i, 0) - w, 0) for i, w in enumerate(wanted)]
    short = [max(w - got.get(i, 0), 0) for i, w in enumerate(wanted)]
    running = lambda group, order: F.sum("n").over(Window.partitionBy(group).orderBy(order)) - F.col("n")
    placed = (counts.withColumn("first", running("place", "shard")).withColumn("before", running("shard", "place"))
              .withColumn("filled", F.sum("n").over(Window.partitionBy("shard"))))
    numbered = (dealt_anew(placed)  # few rows so far, of many slots each
                .select("shard", "place", "first", "before", "filled", F.explode(F.expr("sequence(0L, n - 1)")).alias("j"))
                .select("shard", permuted(F.col("before") + F.col("j"), F.col("filled"), F.lit(seed), F.col("shard")).alias("slot"), "place",
                        (F.col("first") + F.col("j")).alias("i")))
    at = lambda values, place: F.get(_longs(values), place)
    spare = F.when(F.col("i") >= at(wanted, F.col("place")),
                   F.col("i") - at(wanted, F.col("place")) + at([0, *accumulate(over)], F.col("place")))
    moved = numbered.withColumn("spare", spare).withColumn("taker", _owner(F.col("spare"), short))
    held = [w - s for w, s in zip(wanted, short)]
    number = F.col("spare") - at([0, *accumulate(short)], F.col("taker")) + at(held, F.col("taker"))
    return moved.select("shard", "slot", F.when(F.col("spare").isNull(), F.col("place")).otherwise(F.col("taker")).alias("place"),
                        F.coalesce(number, "i").alias("i"))


def mix(packed: DataFrame, targets: DataFrame, block_words: int = 64, shard_slots: int = 8192, seed: int = 1) -> DataFrame:
    """The mixed corpus as runs of words: ``shard, slot, source, start, doc_id, first_word, n_words``.

    ``packed`` and ``targets`` are results of :func:`pack` and :func:`word_targets`. ``source`` and ``start``
    name the row of ``packed`` that a run comes from, ``first_word`` counts from 0 in its text. All runs of a slot make up
    one block of ``block_words`` words; only the last block of a source is shorter. A source
    gives as many blocks as come nearest to its target. The same input and ``seed`` always give the same mix.

    The sources of a mix are few, since each has a weight, so their targets are literals here.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    rows = targets.where("target > 0").select("source", blocks.alias("blocks"), slots.alias("slots")).collect()
    rows = sorted(rows, key=lambda r: (r.source is None, r.source))
    total, spark = sum(r.slots for r in rows), packed.sparkSession
    places = spark.createDataFrame([(r.source, i, r.blocks) for i, r in enumerate(rows)],
                                   f"source {packed.schema['source'].dataType.simpleString()}, place int, blocks long")
    slots = _deal(rows, total, shard_slots, seed, spark) if total else spark.createDataFrame([], "shard long, slot long, place int, i long")
    taken = slots.join(F.broadcast(places), "place").select("shard", "slot", "place", permuted(
        F.col("i") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("place"), F.expr("i div blocks")).alias("block"))
    runs = (packed.where("size > 0").join(F.broadcast(places.select(F.col("source").alias("of"), "place")), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
            .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
            .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("start"), "size") - F.col("first_word")))
    return taken.join(runs, ["place", "block"]).select("shard", "slot", "source", "start", "doc_id", "first_word", "n_words")
