"""Finds personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks (Luhn digits, number ranges) give the spans that are certain.
Wider generators also propose everything that merely looks similar: numbers in groups, written
out addresses. Boosted trees learn to tell what the strict rules confirm from what is clearly no
personal data, without seeing the marks that only the strict rules ask for, such as a phone
number's plus sign. They judge the proposals that are neither by format and context. Such a
proposal is redacted too if its score reaches a threshold above which held-out proposals were
confirmed nearly always.

All of it is DataFrame operations; the trees are Spark ML's.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.joins import broadcast_if_few
from tavola.session import materialize

KINDS = ("email", "ip", "card", "phone")

# A match may start where a run of its first characters starts, or where the last match ended.
# Possessive quantifiers (++) keep long runs from being tried again and again.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9]){13,}+",  # shorter runs cannot hold 14 digits
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "address": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]++",
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
}
# A quick look that spares most texts the search.
MAY_HAVE = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "address": r"@|[(\[]at[)\]]", "number": "[0-9]"}

SPAN = "struct<start: int, stop: int, value: string, before: string, after: string>"
FEATURES = ("length", "digits", "groups", "dots", "dashes", "spaces", "letters", "has_at", "has_bracket",
            "joined_before", "joined_after", "named")
AT = r"\x20?[(\[]at[)\]]\x20?"
CONTEXT_WORDS = r"(?i)\b(?:call|tel|phone|mobile|fax|mail|e-?mail|contact|card|visa|account|ip|host|address)\b"


def _with_matches(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds array column ``name``: the leftmost non-overlapping matches, with the text around each."""
    here = F.coalesce("text", F.lit("")).rlike(MAY_HAVE[name])
    docs = docs.withColumns({"_found": F.when(here, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array()),
                             "_gaps": F.when(here, F.split("text", pattern)).otherwise(F.array())})
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))

    def add(state: Column, value: Column) -> Column:
        begin = state["at"] + F.length(F.get("_gaps", state["n"]))
        span = F.struct(begin.alias("start"), (begin + F.length(value)).alias("stop"), value.alias("value"),
                        F.right(F.get("_gaps", state["n"]), F.lit(20)).alias("before"),
                        F.left(F.get("_gaps", state["n"] + 1), F.lit(1)).alias("after"))
        return F.struct((begin + F.length(value)).alias("at"), (state["n"] + 1).alias("n"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return docs.withColumn(name, F.aggregate("_found", start, add, lambda state: state["spans"])).drop("_found", "_gaps")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    each = F.transform(F.split(digits, ""), lambda d, i: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)) * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _confirmed(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _unmarked(value: Column) -> Column:
    """A proposal as it reads without the marks of the strict rules: international prefix and written-out at sign."""
    return F.regexp_replace(F.regexp_replace(value, AT, "@"), r"^\+(?:[0-9]{1,3}[\x20.-]++)?", "")


def _harmless(value: Column, before: Column, after: Column) -> Column:
    """Whether an unconfirmed proposal is clearly no personal data.

    That is a part of a longer code, a date, a decimal number, a bare number that no word near it
    explains, a number as long as a card's with wrong check digits, four groups that are no IP
    address, or an address without a domain.
    """
    return (before.rlike("[0-9A-Za-z]$") | after.rlike("^[0-9A-Za-z]") | value.rlike(r"^[0-9]+\.[0-9]+$|^[0-9]+(?:\.[0-9]+){3}$")
            | value.rlike(r"^(?:(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2})(?![0-9])")
            | (value.rlike("^[0-9]+$") & ~before.rlike(CONTEXT_WORDS)) | (F.length(_digits(value)) >= 14)
            | (value.rlike(f"@|{AT}") & ~value.rlike(r"[A-Za-z0-9]\.[A-Za-z]{2,}\.?$")))


def _features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    value = _unmarked(value)
    count = lambda what: F.length(F.regexp_replace(value, f"[^{what}]", ""))
    return dict(zip(FEATURES, (
        F.length(value), count("0-9"), F.size(F.split(value, "[^0-9A-Za-z]+")), count("."), count(r"\-"), count(r"\x20"), count("A-Za-z"),
        value.contains("@"), value.contains("("),
        before.rlike("[0-9A-Za-z]$"), after.rlike("^[0-9A-Za-z]"), before.rlike(CONTEXT_WORDS))))


def _proposals(found: DataFrame) -> DataFrame:
    """One row per wide match: where it is, its features, and what is ``known``.

    That is 1 if a strict span lies on it, 0 if it is clearly no personal data, and else null.
    """
    each = found.select("doc_id", "text_hash", "certain", F.explode(F.concat("address", "number")).alias("p"))
    parts = F.col("p.value"), F.col("p.before"), F.col("p.after")
    known = (F.when(F.exists("certain", lambda c: (c["start"] < F.col("p.stop")) & (c["stop"] > F.col("p.start"))), 1)
             .when(F.coalesce(_harmless(*parts), F.lit(False)), 0))
    digits = F.length(_digits(F.col("p.value")))
    kind = (F.when(F.col("p.value").rlike(r"@|[(\[]at[)\]]"), "email").when(F.col("p.value").rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(digits >= 14, "card").otherwise("phone"))
    features = _features(*parts)
    return each.select("doc_id", "text_hash", F.xxhash64("p.value").alias("value_hash"), F.col("p.start").alias("start"), F.col("p.stop").alias("stop"), kind.alias("kind"),
                       known.cast("double").alias("known"), *[c.cast("double").alias(n) for n, c in features.items()])


def _likely(proposals: DataFrame, precision: float, max_examples: int) -> DataFrame | None:
    """The undecided proposals that trees trained on the known ones take for personal data."""
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        proposals.withColumn("held_out", F.xxhash64("value_hash") % 4 == 0))
    seen = {(r.known, r.held_out) for r in ready.select("known", "held_out").distinct().collect()}
    if not {(0.0, False), (1.0, False), (1.0, True)} <= seen:
        return None
    # Copies of a proposal count once, and each outcome has its own half, so neither can fill the sample.
    different = ready.where("not held_out").select("value_hash", "known", "features").distinct()
    halves = [different.where(F.col("known") == known).orderBy(F.xxhash64("value_hash", F.lit(1)), "value_hash").limit(max_examples // 2)
              for known in (0.0, 1.0)]
    model = GBTClassifier(labelCol="known", maxIter=8, maxDepth=3, seed=1).fit(materialize(halves[0].unionByName(halves[1])))
    score = F.round(vector_to_array("probability")[1], 3).alias("score")
    steps = (model.transform(ready.where("held_out and known is not null")).select(score, "known").groupBy("score")
             .agg(F.sum("known").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect())
    threshold, right, all_ = None, 0, 0
    for step in steps:
        right, all_ = right + step["right"], all_ + step["all"]
        if right >= precision * all_:
            threshold = step["score"]
    if threshold is None:
        return None
    return model.transform(ready.where("known is null")).where(F.round(vector_to_array("probability")[1], 3) >= threshold)


def find_personal_data(docs: DataFrame, precision: float = 0.98, max_examples: int = 20_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the spans to redact: ``doc_id, text_hash, certain, likely``.

    Both are arrays of ``start, kind_order, kind, stop``, sorted; positions count characters
    and the end is exclusive. ``certain`` has what the strict rules find, ``likely`` what the
    trees add, which never overlaps it. The trees learn from at most ``max_examples``
    different proposals; without examples of both outcomes they add nothing. ``precision`` is the
    share of all held-out known proposals above the threshold that must be confirmed. Null and empty texts have
    no spans.
    """
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    for name, pattern in {**STRICT, **WIDE}.items():
        found = _with_matches(found, name, pattern)
    spans = lambda n, kind: F.transform(F.filter(kind, lambda s: _confirmed(kind, s)), lambda s: F.struct(
        s["start"].alias("start"), F.lit(n).alias("kind_order"), F.lit(kind).alias("kind"), s["stop"].alias("stop")))
    found = materialize(found.select("doc_id", "text_hash", F.array_sort(F.concat(*[spans(n, k) for n, k in enumerate(KINDS)])).alias("certain"),
                                     "address", "number"))
    none = F.expr("cast(array() as array<struct<start: int, kind_order: int, kind: string, stop: int>>)")
    likely = _likely(materialize(_proposals(found)), precision, max_examples)
    if likely is None:
        return found.select("doc_id", "text_hash", "certain", none.alias("likely"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = materialize(likely.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set(F.struct("start", order.alias("kind_order"), "kind", "stop"))).alias("likely")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return found.join(broadcast_if_few(added), same, "left").select("doc_id", "text_hash", "certain", F.coalesce("likely", none).alias("likely"))
