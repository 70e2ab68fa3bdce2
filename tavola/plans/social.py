"""The posts pipeline: three posts per store, written as one text file per store and kind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators import menu, posts
from tavola.plans.documents import write_documents
from tavola.session import materialize


def run(sales: DataFrame, stores: DataFrame, notes: DataFrame, templates: DataFrame, replies: DataFrame,
        out_dir: str, brand: str = "Kitchen") -> DataFrame:
    """Compute the posts, write ``social_<kind>`` documents per store, return the posts.

    The posts are computed once (checkpointed) so the files and the returned table agree
    even though generator answers may change between reads.
    """
    content = materialize(posts.social_content(sales, stores, notes, templates, replies, brand))
    docs = content.select("store_id", F.concat(F.lit("social_"), "content_type").alias("name"), "text")
    write_documents(docs, f"{out_dir}/documents")
    return content


def refresh_answers(sales: DataFrame, stores: DataFrame, notes: DataFrame, templates: DataFrame, replies: DataFrame,
                    generator: Callable[[str], str | None], answers_path: str, out_dir: str,
                    brand: str = "Kitchen") -> DataFrame:
    """Ask ``generator`` for every post that has no recorded answer, and write the posts anew.

    Posts that share item, language and kind share one request, which is sent once. All usable
    answers, the recorded ones included, are written as a new table of replies to
    ``answers_path``, with ids above the recorded ones; the posts made from it go below ``out_dir``. Answers are logged
    beside that table while they come in, so a run that broke off asks only for the rest when it is repeated. Returns the requests:
    ``item_name, lang, content_type, stores, reply``, with a null reply where the generator
    failed or had nothing to say.
    """
    rollup = sales if "price_sum" in sales.columns else materialize(menu.sales_rollup(sales))
    waiting = posts.social_content(rollup, stores, notes, templates, replies, brand).where("item_name is not null and not from_generator")
    requests = waiting.groupBy(*posts.REQUEST_KEY).agg(F.count_distinct("store_id").alias("stores"))
    kind = F.col("content_type")
    prompt = posts.prompt_text(kind, F.col("item_name"), F.coalesce("description", posts.default_description(kind)),
                               F.lit(None).cast("bigint"), F.col("lang"), brand)
    requests = materialize(requests.join(posts.descriptions(notes), ["item_name", "lang"], "left")
                           .select(*posts.REQUEST_KEY, "stores", prompt.alias("prompt")))
    answers = materialize(posts.ask_generator(requests, generator, f"{answers_path}-log"))
    columns = ["reply_id", *posts.REQUEST_KEY, "reply"]
    highest = replies.agg(F.max("reply_id")).first()[0] or 0
    new = answers.where("answer is not null").select(
        (F.monotonically_increasing_id() + highest + 1).alias("reply_id"), *posts.REQUEST_KEY, F.col("answer").alias("reply"))
    replies.select(columns).unionByName(new.select(columns)).write.parquet(answers_path)
    run(rollup, stores, notes, templates, sales.sparkSession.read.parquet(answers_path), out_dir, brand)
    return requests.join(answers, posts.REQUEST_KEY).select(*posts.REQUEST_KEY, "stores", F.col("answer").alias("reply"))
