"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.joins import dealt_anew
from tavola.session import materialize


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smaller of itself and its smallest neighbour, as ``low``."""
    return dealt_anew(edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))


def _pairs(df: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """For each row one row ``a, b`` per pair of columns."""
    pairs = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns])
    return df.select(F.explode(pairs).alias("pair")).select("pair.a", "pair.b")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it: ``node, component``.

    ``links`` holds one undirected link per row in its first two columns; repeated links,
    links of a node to itself and links with a null end are harmless. Nodes without a link to
    another node are not returned.

    Stars are contracted in turn: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Edges never grow in number, a chain of n nodes takes
    about log n rounds, and each round is checkpointed, so no round depends on executors that
    held an earlier one.
    """
    left, right = links.columns[:2]
    edges = materialize(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                        .where(f"`{left}` <> `{right}`").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = _pairs(edges, ("a", "b"), ("b", "a"))
        larger = _pairs(both.join(_lowest_neighbour(both), "a").where("b > a"), ("b", "low")).distinct()
        edges = materialize(_pairs(larger.join(_lowest_neighbour(larger), "a"), ("b", "low"), ("a", "low"))
                            .where("a <> b").distinct())
    return _pairs(edges, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")
