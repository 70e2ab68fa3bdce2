import datetime as dt
import os
import time

import pytest

from tavola.operators import posts
from tavola.plans import jobs

from .sample_sales import line, lines_df, sample_rows

STORES = "store_id bigint, store_code string, city string, country string, lang string, channel string, " \
         "opened_on date, closed_on date, seats int"


def tables(spark):
    # made-up templates, notes and recorded generator replies
    templates = spark.createDataFrame([
        (1, "en", "daily_special", "Today at {brand}: {item}! {description} #{brand_tag} #{tag}"),
        (2, "en", "top_seller", "{item}: {sold} sold. {description}#{tag}"),
        (3, "en", "weekend_promo", "Weekend: {item}. {description} #{tag}"),
        (4, "sr", "daily_special", "Danas: {item} {description} #{tag}"),
        (5, "sr", "top_seller", "{item} {sold} #{tag}"),
        (6, "sr", "weekend_promo", "Vikend {item} {description} #{tag}"),
    ], "template_id bigint, lang string, content_type string, template string")
    notes = spark.createDataFrame([("Walnut Ravioli", "en", "Thin dough."), ("Plum Soda", "en", None),
                                   ("Leek Pie", "sr", "")], "item_name string, lang string, description string")
    replies = spark.createDataFrame([
        (1, "Walnut Ravioli", "sr", "daily_special", "an answer"),
        (2, "Walnut Ravioli", "sr", "daily_special", "   "),
        (3, "Plum Soda", "sr", "top_seller", None),
        (4, "Plum Soda", "sr", "top_seller", "later answer"),
        (5, "Plum Soda", "sr", "top_seller", ""),
    ], "reply_id bigint, item_name string, lang string, content_type string, reply string")
    return templates, notes, replies


def test_picks_on_sample(spark):
    picks = posts.item_picks(lines_df(spark, sample_rows())).collect()[0]
    assert (picks.daily_special, picks.top_seller, picks.sold, picks.weekend_promo) == (
        "Walnut Ravioli", "Plum Soda", 190, "Plum Soda")


def test_posts_templates_replies_and_no_data(spark):
    templates, notes, replies = tables(spark)
    stores = spark.createDataFrame([(1, "A", "X", "RS", "en", "feed", dt.date(2020, 1, 1), None, 1),
                                    (2, "B", "X", "RS", "SR", "feed", dt.date(2020, 1, 1), None, 1),
                                    (3, "C", "X", "RS", None, "feed", dt.date(2020, 1, 1), None, 1)], STORES)
    sales = lines_df(spark, sample_rows(1) + sample_rows(2))
    out = {(r.store_id, r.content_type): r for r in
           posts.social_content(sales, stores, notes, templates, replies).collect()}
    assert len(out) == 9
    assert out[(1, "daily_special")].text == "Today at Kitchen: Walnut Ravioli! Thin dough. #Kitchen #WalnutRavioli"
    assert out[(1, "top_seller")].text == "Plum Soda: 190 sold. #PlumSoda"
    assert (out[(2, "daily_special")].text, out[(2, "daily_special")].from_generator) == ("   ", True)
    assert (out[(2, "top_seller")].text, out[(2, "top_seller")].from_generator) == ("later answer", True)
    assert out[(3, "daily_special")].item_name == "House Espresso"
    assert out[(3, "top_seller")].text == "No data available." and out[(3, "top_seller")].item_name is None
    assert out[(3, "weekend_promo")].lang == "en"


def test_weekend_fallback(spark):
    rows = []
    line(rows, 1, 1, "2026-02-16", "A", 1, 1)
    line(rows, 2, 1, "2026-02-17", "B", 5, 1)
    line(rows, 3, 2, "2026-02-21", "A", 2, 1)
    line(rows, 4, 2, "2026-02-17", "B", 9, 1)
    picks = {r.store_id: r.weekend_promo for r in posts.item_picks(lines_df(spark, rows)).collect()}
    assert picks == {1: "B", 2: "A"}


def test_description_defaults(spark, sf001):
    rows = jobs.dish_descriptions(spark, sf001)
    assert rows.count() == 6 * spark.read.parquet(f"{sf001}/menu_dishes.parquet").count()
    defaults = {(r.content_type, r.description) for r in rows.where("not found").collect()}
    assert ("daily_special", "A favourite from our kitchen.") in defaults and ("top_seller", "") in defaults


def test_generator_called_once_per_request(spark, tmp_path):
    requests = spark.createDataFrame(
        [("A", "en", "daily_special", "p1"), ("A", "en", "daily_special", "p1"), ("B", "en", "top_seller", "boom"),
         ("C", "en", "top_seller", "empty"), ("D", "en", "top_seller", " ")], "item_name string, lang string, content_type string, prompt string")

    def generator(prompt):
        if prompt == "boom":
            raise RuntimeError("made-up failure")
        return "" if prompt == "empty" else prompt.upper()

    got = {r.item_name: r.answer for r in posts.ask_generator(requests, generator, f"{tmp_path}/log").collect()}
    assert got == {"A": "P1", "B": None, "C": None, "D": " "}


def test_logged_answers_are_not_asked_again(spark, tmp_path, monkeypatch):
    """A generator that takes its worker down stops the run; what was answered before stays answered."""
    monkeypatch.setattr(posts, "REQUESTS_PER_TASK", 1)
    requests = spark.createDataFrame([(f"dish {i}", "en", "daily_special", f"prompt {i}") for i in range(30)], [*posts.REQUEST_KEY, "prompt"])
    asked, log = tmp_path / "asked", f"{tmp_path}/log"
    (asked / "first").mkdir(parents=True)
    (asked / "second").mkdir()

    def generator(run):
        def answer(prompt):
            (asked / run / prompt).touch()
            if run == "first" and prompt == "prompt 17":
                time.sleep(2)
                os._exit(1)
            return prompt.upper()
        return answer

    with pytest.raises(Exception):
        posts.ask_generator(requests, generator("first"), log)
    logged = {r.answer.lower() for r in spark.read.parquet(log).collect()}
    answers = {r.item_name: r.answer for r in posts.ask_generator(requests, generator("second"), log).collect()}
    assert answers == {f"dish {i}": f"PROMPT {i}" for i in range(30)}
    again = {f.name for f in (asked / "second").iterdir()}
    assert logged and not logged & again and logged | again == {f"prompt {i}" for i in range(30)}
