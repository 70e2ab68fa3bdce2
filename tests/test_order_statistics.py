"""Ranks and quantiles over range partitions, against windows and functions that gather a group."""

import random

import pytest
from pyspark.sql import functions as F
from tavola.operators import menu
from tavola.plans import jobs


@pytest.fixture(scope="module")
def values(spark):
    """One dominant group, ties, a group of one, a null group and null values."""
    rng = random.Random(3)
    rows = [("big", rng.randrange(-50, 400)) for _ in range(3000)] + [("big", 7)] * 900 + [(g, rng.randrange(9)) for g in ("a", "b", None) for _ in range(10)]
    return spark.createDataFrame(rows + [("one", 5), ("a", None), ("none", None)], "g string, v long").repartition(6)


def test_chain_ranks_need_no_single_task(spark, data_dir):
    """The chain as one group gives what a constant key gives, without gathering all items."""
    lines = jobs.clean_lines(spark, f"{data_dir}/odd")
    chain = menu.item_performance(lines, ())
    keyed = menu.item_performance(lines.withColumn("chain", F.lit(1)), ("chain",)).drop("chain").select(chain.columns)
    assert sorted(map(str, chain.collect())) == sorted(map(str, keyed.collect()))
    plan = chain._jdf.queryExecution().executedPlan().toString().split("\n")
    assert all("sum(equal" in below for line, below in zip(plan, plan[1:]) if "SinglePartition" in line)  # a row per partition
    advice, same = menu.menu_recommendations(lines, ()), menu.menu_recommendations(lines.withColumn("chain", F.lit(1)), ("chain",)).drop("chain")
    assert sorted(map(str, advice.collect())) == sorted(map(str, same.collect()))
