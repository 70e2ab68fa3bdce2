"""Promotional posts: item picks per store, descriptions, templates and generator answers.

Per store three items are picked from its sales (highest revenue, highest quantity, highest
weekend quantity). Each post's text is the text generator's kept answer for
``(item, lang, content_type)`` when there is a usable one, else the store's template filled
in. Generator answers are looked up by an equi-join on the request key, so each distinct
request is asked (and stored) once however many stores share it.
"""

from __future__ import annotations

import math
from typing import Callable, Iterator, Optional

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.tasks import ship_by_value
from tavola.functions.text import store_lang, tag
from tavola.session import materialize

CONTENT_TYPES = ["daily_special", "top_seller", "weekend_promo"]
LANGS = ["en", "sr"]
DEFAULT_ITEM = "House Espresso"
NO_DATA = "No data available."

# Description used when a dish has none, per post kind.
DEFAULT_DESCRIPTIONS = {
    "daily_special": "A favourite from our kitchen.",
    "top_seller": "",
    "weekend_promo": "A guest favourite.",
}

REQUESTS_PER_TASK = 20
REQUEST_KEY = ["item_name", "lang", "content_type"]


def default_description(content_type: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, text in DEFAULT_DESCRIPTIONS.items():
        out = F.when(content_type == kind, F.lit(text)).otherwise(out)
    return out


def item_picks(sales: DataFrame, by=("store_id",)) -> DataFrame:
    """Per group: best item by revenue, by quantity (with the quantity) and by weekend quantity.

    Weekend quantity is over Saturday and Sunday lines, or over all lines when the group has
    no weekend line. Ties go to the smallest name. Two small aggregations, no joins.
    """
    weekend = F.weekday("date") >= 5
    items = (sales.where(F.col("item_name").isNotNull())
             .groupBy(*by, "item_name")
             .agg(F.sum("revenue").alias("rev"), F.sum("quantity").alias("qty"),
                  F.sum(F.when(weekend, F.col("quantity"))).alias("wk_qty"),
                  F.max(weekend).alias("has_wk")))
    picks = (items.groupBy(*by)
             .agg(F.min(F.struct(F.lit(0) - F.col("rev"), F.col("item_name").alias("n")))["n"].alias("daily_special"),
                  F.min(F.struct(F.lit(0) - F.col("qty"), F.col("item_name").alias("n"), F.col("qty").alias("q")))
                  .alias("top"),
                  F.min(F.when(F.col("has_wk"), F.struct(F.lit(0) - F.col("wk_qty"), F.col("item_name").alias("n"))))
                  ["n"].alias("weekend_item")))
    return picks.select(*by, "daily_special", F.col("top.n").alias("top_seller"),
                        F.col("top.q").cast("bigint").alias("sold"),
                        F.coalesce("weekend_item", F.col("top.n")).alias("weekend_promo"))


def latest_answers(replies: DataFrame) -> DataFrame:
    """The kept answer per request: the latest reply that is neither null nor empty; blanks count."""
    return replies.where("reply <> ''").groupBy(*REQUEST_KEY).agg(F.max_by("reply", "reply_id").alias("answer"))


def descriptions(notes: DataFrame) -> DataFrame:
    """One description per ``(item_name, lang)`` (null when the note holds none)."""
    return notes.groupBy("item_name", "lang").agg(F.max("description").alias("description"))


def fill_template(template: Column, item: Column, sold: Column, description: Column, brand: str) -> Column:
    text = template
    for key, value in [("{brand_tag}", F.lit(brand.replace(" ", ""))), ("{brand}", F.lit(brand)),
                       ("{item}", item), ("{tag}", tag(item)), ("{sold}", sold),
                       ("{description}", description)]:
        text = F.replace(text, F.lit(key), F.coalesce(value, F.lit("")))
    return text


def compose_posts(requests: DataFrame, templates: DataFrame, notes: DataFrame, answers: DataFrame,
                  brand: str) -> DataFrame:
    """Post text for rows holding ``item_name``, ``lang``, ``content_type`` and ``sold``.

    Rows with a null item are left with a null text. The template, description and answer
    tables are small (menu-sized) and joined by key; Spark decides at run time whether to
    broadcast them.
    """
    desc = descriptions(notes)
    joined = (requests
              .join(templates.select("lang", "content_type", "template"), ["lang", "content_type"], "left")
              .join(desc, ["item_name", "lang"], "left")
              .join(answers, REQUEST_KEY, "left"))
    description = F.coalesce(F.col("description"), default_description(F.col("content_type")))
    filled = fill_template(F.col("template"), F.col("item_name"), F.col("sold").cast("string"), description, brand)
    return (joined
            .withColumn("from_generator", F.col("item_name").isNotNull() & F.col("answer").isNotNull())
            .withColumn("text", F.when(F.col("item_name").isNull(), F.lit(None).cast("string"))
                        .when(F.col("from_generator"), F.col("answer")).otherwise(filled))
            .drop("template", "description", "answer"))


def social_content(sales: DataFrame, stores: DataFrame, notes: DataFrame, templates: DataFrame,
                   replies: DataFrame, brand: str = "Kitchen", default_item: str = DEFAULT_ITEM) -> DataFrame:
    """Three posts for every store: daily special, top seller and weekend promotion."""
    picks = item_picks(sales)
    per_store = stores.select("store_id", store_lang(F.col("lang")).alias("lang")).join(picks, "store_id", "left")
    rows = per_store.select(
        "store_id", "lang",
        F.explode(F.array(
            F.struct(F.lit("daily_special").alias("content_type"),
                     F.coalesce("daily_special", F.lit(default_item)).alias("item_name"),
                     F.lit(None).cast("bigint").alias("sold")),
            F.struct(F.lit("top_seller").alias("content_type"), F.col("top_seller").alias("item_name"),
                     F.col("sold")),
            F.struct(F.lit("weekend_promo").alias("content_type"), F.col("weekend_promo").alias("item_name"),
                     F.lit(None).cast("bigint").alias("sold")))).alias("p"))
    requests = rows.select("store_id", "lang", "p.content_type", "p.item_name", "p.sold")
    posts = compose_posts(requests, templates, notes, latest_answers(replies), brand)
    return posts.select("store_id", "content_type", "item_name", "lang", "from_generator",
                        F.coalesce("text", F.lit(NO_DATA)).alias("text"))


def dish_descriptions(dishes: DataFrame, notes: DataFrame) -> DataFrame:
    """Per dish, language and post kind: the description posts use, and whether it was found."""
    kinds = F.array(*[F.struct(F.lit(l).alias("lang"), F.lit(c).alias("content_type"))
                      for l in LANGS for c in CONTENT_TYPES])
    expanded = (dishes.select("dish_id", "item_name", F.explode(kinds).alias("k"))
                .select("dish_id", "item_name", "k.lang", "k.content_type"))
    joined = expanded.join(descriptions(notes), ["item_name", "lang"], "left")
    found = F.col("description").isNotNull()
    return joined.select("dish_id", "lang", "content_type",
                         F.when(found, F.col("description")).otherwise(default_description(F.col("content_type")))
                         .alias("description"), found.alias("found"))


def dish_posts(dishes: DataFrame, notes: DataFrame, templates: DataFrame, replies: DataFrame,
               retired_before="2026-03-01", brand: str = "Kitchen") -> DataFrame:
    """A daily special post for every current dish in both languages."""
    current = dishes.where(F.col("retired_on").isNull() | (F.col("retired_on") >= F.lit(retired_before).cast("date")))
    requests = current.select("dish_id", "item_name", F.explode(F.array(*[F.lit(l) for l in LANGS])).alias("lang"),
                              F.lit("daily_special").alias("content_type"), F.lit(None).cast("bigint").alias("sold"))
    posts = compose_posts(requests, templates, notes, latest_answers(replies), brand)
    return posts.select("dish_id", "lang", "item_name", "from_generator", "text")


PROMPT_INTRO = {
    "daily_special": "Write a short, warm social media post announcing today's special",
    "top_seller": "Write an upbeat social media post celebrating our best-selling dish",
    "weekend_promo": "Write an inviting social media post promoting a dish for the weekend",
}


def prompt_text(content_type: Column, item: Column, description: Column, sold: Column, lang: Column,
                brand: str) -> Column:
    """The request sent to the text generator for one post."""
    intro = F.lit(None).cast("string")
    for kind, text in PROMPT_INTRO.items():
        intro = F.when(content_type == kind, F.lit(text)).otherwise(intro)
    language = F.when(lang == "sr", F.lit("Serbian")).otherwise(F.lit("English"))
    return F.concat_ws(
        " ",
        F.concat(intro, F.lit(f" at {brand}: "), item, F.lit(".")),
        F.when(description.isNotNull() & (description != ""), F.concat(F.lit("About the dish: "), description, F.lit("."))),
        F.when(sold.isNotNull(), F.concat(F.lit("Guests have ordered it "), sold.cast("string"), F.lit(" times."))),
        F.lit("Keep it under 150 words, add a few emojis and hashtags."),
        F.concat(F.lit("Write in "), language, F.lit(".")))


ANSWER_SCHEMA = T.StructType([
    T.StructField("item_name", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("content_type", T.StringType()), T.StructField("answer", T.StringType()),
])


def ask_generator(requests: DataFrame, generator: Callable[[str], Optional[str]], log: str) -> DataFrame:
    """Ask ``generator`` once per distinct request: ``item_name, lang, content_type, answer``.

    ``requests`` holds the request key and ``prompt``. Requests are sent from tasks of at most
    ``REQUESTS_PER_TASK``. As soon as a task is done, its answers are in the table ``log``, whatever becomes of the
    others, and what is there is not asked again, by this run or a later one. A failing or blank answer is null, so
    that the post falls back to its template; it is not logged, so a later run asks again.
    """
    spark = requests.sparkSession
    distinct = materialize(requests.select(*REQUEST_KEY, "prompt").dropDuplicates(REQUEST_KEY))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = []
            for prompt in pdf["prompt"]:
                try:
                    reply = generator(prompt)
                except Exception:
                    reply = None
                answers.append(reply or None)
            yield pdf[REQUEST_KEY].assign(answer=answers)

    spark.createDataFrame([], ANSWER_SCHEMA).write.mode("append").parquet(log)
    waiting = materialize(distinct.join(spark.read.schema(ANSWER_SCHEMA).parquet(log), REQUEST_KEY, "left_anti"))
    tasks = math.ceil(waiting.count() / REQUESTS_PER_TASK)
    if tasks:
        # With this version a task's file is in place when the task ends, not only when all have ended.
        (waiting.repartition(tasks).mapInPandas(call, ANSWER_SCHEMA).where("answer is not null")
         .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(log))
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(log).groupBy(*REQUEST_KEY).agg(F.min("answer").alias("answer"))
    return distinct.drop("prompt").join(answers, REQUEST_KEY, "left")


ship_by_value(__name__)
