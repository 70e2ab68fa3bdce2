"""Removes lines that repeat an earlier line of any document, exactly or but for one word.

The search joins deletion neighbourhoods. Two lines are within one word edit just when they
agree after one word is blanked at the same place in both, or after one is deleted from the
longer. So a line emits hashed keys of these variants, and a line that shares a key with an
earlier one repeats it. Only the earliest line of a key matters, so nothing is paired within a
key, however many lines share it.

A line is first cut into three blocks. One edit touches one block and leaves the rest of the
line intact, so only lines that share all but one block with a different line emit variants,
and only of that block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.joins import broadcast_if_few, dealt_anew, unused_name
from tavola.llm.word_arrays import shared_start
from tavola.session import materialize

BLOCKS = 3
KEYS_AT_ONCE = 1_000_000
FROM_THAI = r"[\x{0E00}-\x{10FFFF}]"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _lines(docs: DataFrame) -> DataFrame:
    """All lines: the document and place of each, its text without outer spaces, and the text's hash."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "raw"))
            .select("doc_id", "text_hash", "place", F.trim("raw").alias("content")).withColumn("line", F.xxhash64("content")))


def _unspaced() -> Column:
    """Whether a line has characters of a script without spaces. All of them come after the European
    ones, so most lines are spared the slow look at each character's script."""
    return (F.octet_length("content") > F.length("content")) & F.col("content").rlike(FROM_THAI) & F.col("content").rlike(UNSPACED)


def _words() -> Column:
    """The words of a line. Each character of a script without spaces is one."""
    apart = F.regexp_replace("content", rf"(?<={UNSPACED})(?=[^ ])|(?<=[^ ])(?={UNSPACED})", " ")
    return F.split(F.when(_unspaced(), apart).otherwise(F.col("content")), " ")


def _block(shorter: int, block: int) -> tuple[Column, Column]:
    """How many words lie before and behind a block, if the line is cut as one with ``shorter`` fewer words."""
    length = F.size("words") - shorter
    return F.floor(length * block / BLOCKS).cast("int"), (length - F.floor(length * (block + 1) / BLOCKS)).cast("int")


def _outer_keys() -> Column:
    """Hashes of the line without each block, by its own length and by that of a line one word shorter."""
    keys = []
    for shorter in (0, 1):
        for block in range(BLOCKS):
            before, behind = _block(shorter, block)
            keys.append(F.struct(F.lit(shorter).alias("shorter"), F.lit(block).alias("block"), F.xxhash64(
                F.size("words") - shorter, F.lit(block), F.slice("words", F.lit(1), before),
                F.slice("words", F.size("words") - behind + 1, behind)).alias("outer")))
    return F.array(*keys)


def _variants() -> Column:
    """The keys of a line whose block ``inner`` may hold the edit.

    Cut by its own length, a line may match others with one word replaced, or a longer line
    that has a word more; cut by the shorter length, it is that longer line.
    """
    without = "concat(slice(inner, 1, i - 1), slice(inner, i + 1, size(inner)))"
    each = "if(size(inner) = 0, array(), sequence(1, size(inner)))"
    return F.expr(f"""if(shorter = 0,
        concat(array(struct('whole' as kind, xxhash64(outer, inner) as key)),
               transform({each}, i -> struct('blank' as kind, xxhash64(outer, i, {without}) as key))),
        transform({each}, i -> struct('cut' as kind, xxhash64(outer, {without}) as key)))""")


def _with_shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` another ``line`` has too."""
    shared = rows.groupBy(key).agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select(key)
    return rows.join(broadcast_if_few(materialize(shared), KEYS_AT_ONCE), key)


def _near_earlier(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which lines (by hash) are one word edit from an earlier one."""
    outer = known.select("line", F.explode("keys").alias("k")).select("line", "k.*")
    suspects = materialize(_with_shared(outer, "outer").distinct())
    names = materialize(suspects.select("line").distinct())
    distinct = materialize(_lines(docs).join(broadcast_if_few(names, KEYS_AT_ONCE), "line").groupBy("line")
                           .agg(F.min(F.struct("doc_id", "text_hash", "place")).alias("first"), F.min("content").alias("content"))
                           .select("line", "first", _words().alias("words")))
    before, behind = (F.element_at(F.array(*[F.array(*[_block(s, b)[side] for b in range(BLOCKS)]) for s in (0, 1)]),
                                   F.col("shorter") + 1)[F.col("block")] for side in (0, 1))
    inner = F.slice("words", before + 1, F.size("words") - before - behind).alias("inner")
    emitted = (suspects.join(distinct, "line").select("line", "first", "outer", "shorter", inner)
               .select("line", "first", F.explode(_variants()).alias("v")).select("line", "first", "v.kind", "v.key"))
    met = materialize(_with_shared(emitted, "key"))
    who, cut = F.struct("first", "line"), F.col("kind") == "cut"
    earliest = met.groupBy("key").agg(F.min(F.when(~cut, who)).alias("kept"), F.min(F.when(cut, who)).alias("longer"))
    hits = (met.join(dealt_anew(earliest), "key")
            .withColumn("other", F.when(F.col("kind") == "whole", F.col("longer")).otherwise(F.col("kept")))
            .where("other.first < first").select("line", F.col("other.line").alias("other")).distinct())
    ours, theirs = (distinct.select(F.col("line").alias(k), F.col("words").alias(w)) for k, w in (("line", "a"), ("other", "b")))
    compared = hits.join(ours, "line").join(theirs, "other").select("line", "a", "b", F.reverse("a").alias("ra"), F.reverse("b").alias("rb"))
    same = shared_start("a", "b") + shared_start("ra", "rb")
    return compared.where(same >= F.greatest(F.size("a"), F.size("b")) - 1).select("line").distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and with their number in ``lines_removed``.

    Words end at spaces; spaces around a line do not count. A line goes if
    an earlier line, in the order of ``doc_id`` and place, has the same words but for at most
    one that is replaced, added or missing; the earlier line counts even if it goes itself.
    Lines of fewer than ``min_words`` words go only if they repeat a line exactly, and empty
    lines stay. In scripts without spaces each character counts as a word, and as they say less
    than words, such lines need twice as many. Null texts stay null, and a document whose
    lines all go keeps an empty text. Rows without an id come first; rows that are equal in id
    and text are one document, so neither loses lines to the other. An existing column
    ``lines_removed`` is replaced.
    """
    enough = F.size("words") >= F.when(_unspaced(), 2 * min_words).otherwise(min_words)
    # A slice, since Spark would split the line again for every key inside a condition.
    keys = F.slice(_outer_keys(), F.lit(1), F.when(enough, 2 * BLOCKS).otherwise(0))
    known = materialize(_lines(docs).where("content <> ''").withColumn("words", _words())
                        .select("doc_id", "text_hash", "place", "line", keys.alias("keys")))
    at = F.struct("doc_id", "text_hash", "place")
    firsts = known.groupBy("line").agg(F.min(at).alias("first"), F.count("*").alias("copies"))
    near = _near_earlier(docs, known).withColumn("near", F.lit(True))
    judged = materialize(firsts.join(near, "line", "left").where("near or copies > 1").select("line", "first", "near"))
    gone = (known.join(broadcast_if_few(judged), "line").where(F.col("near") | (at != F.col("first")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")))
    name = unused_name(docs, "gone")
    gone = materialize(gone.select(F.struct("doc_id", "text_hash", "places").alias(name)))
    same_row = F.col("doc_id").eqNullSafe(F.col(f"{name}.doc_id")) & (F.xxhash64("text") == F.col(f"{name}.text_hash"))
    places = F.col(f"{name}.places")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(places, i)), "\n")
    marked = docs.drop("lines_removed").join(broadcast_if_few(gone), same_row, "left")
    return marked.select(*[F.when(places.isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
                           for c in docs.columns if c != "lines_removed"],
                         F.coalesce(F.size(places), F.lit(0)).alias("lines_removed"))
